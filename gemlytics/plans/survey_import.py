"""Importing a survey export from CSV files into a typed table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from gemlytics.session import new_run_dir
from gemlytics.sources.tables import read_checked_csv

log = logging.getLogger(__name__)

ANSWERS = ["Gender", "Country", "state", "self_employed", "family_history", "treatment", "work_interfere", "no_employees", "remote_work",
           "tech_company", "benefits", "comments"]
SURVEY_SCHEMA = StructType([
    StructField("response_id", LongType()), StructField("Timestamp", TimestampType()), StructField("Age", LongType()),
    *[StructField(name, StringType()) for name in ANSWERS]])


def import_survey(spark: SparkSession, csv_path: str, table_path: str | None = None, bad_path: str | None = None) -> DataFrame:
    """Read the export, set bad rows aside with their original text, and return the typed table.

    A row is bad if a value does not fit its type, it has too many or too few values, or its time is missing or not a
    real one of the years 1 to 9999.  Both tables are new folders unless paths are given.
    """
    table_path = table_path or new_run_dir(spark, "survey")
    bad_path = bad_path or new_run_dir(spark, "survey-bad-rows")
    rows, bad = read_checked_csv(spark, csv_path, SURVEY_SCHEMA, F.year("Timestamp").between(1, 9999))
    rows.write.mode("overwrite").parquet(table_path)
    bad.write.mode("overwrite").text(bad_path, lineSep="\n")
    log.info("survey import: bad rows, if any, are in %s", bad_path)
    return spark.read.schema(SURVEY_SCHEMA).parquet(table_path)
