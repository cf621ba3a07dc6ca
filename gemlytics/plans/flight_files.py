"""Flight routes and status reports from folders of JSON-lines files, with one status settled per flight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemlytics.sources.tables import read_json

ROUTE_SCHEMA = "id bigint, FL_DATE string, OP_CARRIER string, ORIGIN string, DEST string"
STATUS_SCHEMA = "id bigint, CANCELLED int"


def flight_outcomes(routes: DataFrame, status: DataFrame) -> DataFrame:
    """Each route with its number of reports, and the status they agree on.

    Reports without a status count, but settle nothing.  If the others differ, ``conflict`` is true and CANCELLED NULL.
    """
    least, most = F.min("CANCELLED"), F.max("CANCELLED")
    settled = status.groupBy("id").agg(
        F.count("*").alias("reports"), F.when(least == most, least).alias("CANCELLED"), F.coalesce(least != most, F.lit(False)).alias("conflict"))
    return routes.join(settled, "id", "left").select(
        "id", "FL_DATE", "OP_CARRIER", "ORIGIN", "DEST", F.coalesce("reports", F.lit(0)).alias("reports"), "CANCELLED",
        F.coalesce("conflict", F.lit(False)).alias("conflict"))


def load_flight_outcomes(spark: SparkSession, route_files: str, status_files: str) -> DataFrame:
    """``flight_outcomes`` over all files that match two path patterns, such as ``/in/routes/*/*.json``."""
    return flight_outcomes(read_json(spark, route_files, ROUTE_SCHEMA), read_json(spark, status_files, STATUS_SCHEMA))
