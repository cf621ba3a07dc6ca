"""Flight analyses: the route/status join, cancellation counts, partition
profiling, rebalancing and the Avro / partitioned-JSON export job."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemlytics.functions.dates import slashed_year
from gemlytics.session import new_run_dir
from gemlytics.sinks.files import read_avro, write_avro, write_parquet, write_partitioned_json
from gemlytics.sources.tables import read_table

log = logging.getLogger(__name__)

CANCELLED_COLUMNS = ["id", "DEST", "DEST_CITY_NAME", "FL_DATE", "ORIGIN", "ORIGIN_CITY_NAME", "CANCELLED"]
CITY_YEAR_COLUMNS = ["DEST", "DEST_CITY_NAME", "FL_DATE", "ORIGIN", "OP_CARRIER", "ORIGIN_CITY_NAME", "CANCELLED"]
EXPORT_PARTITIONS = ["OP_CARRIER", "ORIGIN"]


def flight_left_join(routes: DataFrame, status: DataFrame) -> DataFrame:
    """Every route with each of its status rows (CANCELLED NULL when it has none).

    Spark picks the strategy: a broadcast hash join when the status side is
    measured small, else a sort-merge join with skew splitting under adaptive
    execution.
    """
    return routes.join(status.select("id", "CANCELLED"), on="id", how="left")


def cancelled_flights(joined: DataFrame) -> DataFrame:
    """Cancelled rows of the join, latest date text first (text order, not date order)."""
    return joined.where(F.col("CANCELLED") == 1).select(*CANCELLED_COLUMNS).orderBy(F.desc("FL_DATE"))


def cancellations_by_dest_year(joined: DataFrame) -> DataFrame:
    """Cancelled flights per destination and year of a day-first ``d/M/yyyy`` date."""
    return (
        joined.where(F.col("CANCELLED") == 1)
        .select("DEST", slashed_year(F.col("FL_DATE")).alias("FL_YEAR"))
        .where(F.col("FL_YEAR").isNotNull())
        .groupBy("DEST", "FL_YEAR")
        .agg(F.count(F.lit(1)).alias("NUM_CANCELLED_FLIGHT"))
        .orderBy("DEST", "FL_YEAR")
    )


def cancellations_by_carrier_origin(flights: DataFrame) -> DataFrame:
    """Cancelled flights per carrier and origin airport."""
    return (
        flights.where(F.col("CANCELLED") == 1)
        .groupBy("OP_CARRIER", "ORIGIN")
        .agg(F.count(F.lit(1)).alias("NUM_CANCELLED_FLIGHT"))
        .orderBy("OP_CARRIER", "ORIGIN")
    )


def cancellations_to_city_year(flights: DataFrame, city: str = "Atlanta, GA", year: int = 2000) -> DataFrame:
    """That year's cancelled flights whose destination city contains ``city``, latest first.

    The year test is a date range, so it reaches the Parquet scan as a
    pushed filter (``year(FL_DATE) = n`` would not).
    """
    return (
        flights.where(
            (F.col("CANCELLED") == 1)
            & F.col("DEST_CITY_NAME").contains(city)
            & (F.col("FL_DATE") >= F.lit(date(year, 1, 1)))
            & (F.col("FL_DATE") < F.lit(date(year + 1, 1, 1)))
        )
        .select(*CITY_YEAR_COLUMNS)
        .orderBy(F.desc("FL_DATE"))
    )


def partition_row_profile(df: DataFrame) -> DataFrame:
    """Rows in each non-empty partition of ``df`` as it is laid out now.

    The count runs in the same stage as the scan (a partial aggregate per
    partition), so only one small row per partition is shuffled.
    """
    return df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("rows"))


def partition_count(df: DataFrame) -> int:
    """Number of partitions of ``df`` as read (for a table that is still to be shuffled, asking runs the shuffle)."""
    return df.rdd.getNumPartitions()


def rebalance(df: DataFrame, n: int = 5) -> DataFrame:
    """Spread rows round-robin over exactly ``n`` partitions, unchanged."""
    return df.repartition(n)


# ---------------------------------------------------------------- jobs


def _joined(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_left_join(read_table(spark, data_dir, "flight_routes"), read_table(spark, data_dir, "flight_status"))


def flight_left_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _joined(spark, data_dir)


def cancelled_flights_joined_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancelled_flights(_joined(spark, data_dir))


def cancellations_by_dest_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancellations_by_dest_year(_joined(spark, data_dir))


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_times")


def cancellations_by_carrier_origin_job(spark: SparkSession, data_dir: str, avro_path: str | None = None) -> DataFrame:
    """Count cancellations per carrier and origin, replace an Avro folder, return it read back."""
    avro_path = avro_path or new_run_dir(spark, "cancellations-avro")
    write_avro(cancellations_by_carrier_origin(_flights(spark, data_dir)), avro_path)
    return read_avro(spark, avro_path).orderBy("OP_CARRIER", "ORIGIN")


def cancellations_to_city_year_job(
    spark: SparkSession, data_dir: str, json_path: str | None = None, city: str = "Atlanta, GA", year: int = 2000
) -> DataFrame:
    """Write the year's cancelled flights to the city as JSON partitioned by carrier and origin;
    return the folder read back (partition columns included)."""
    json_path = json_path or new_run_dir(spark, "cancellations-json")
    rows = cancellations_to_city_year(_flights(spark, data_dir), city, year)
    write_partitioned_json(rows, json_path, EXPORT_PARTITIONS, 10_000, [F.desc("FL_DATE")])
    schema = "DEST string, DEST_CITY_NAME string, FL_DATE date, ORIGIN_CITY_NAME string, CANCELLED int, OP_CARRIER string, ORIGIN string"
    # A partition folder cannot be named by an empty code, so it comes back as NULL.
    codes = {c: F.coalesce(c, F.lit("")) for c in EXPORT_PARTITIONS}
    return spark.read.schema(schema).json(json_path).withColumns(codes).select(*CITY_YEAR_COLUMNS).orderBy(F.desc("FL_DATE"))


def partition_row_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    flights = _flights(spark, data_dir)
    log.info("flight_times is read in %d partitions", partition_count(flights))
    return partition_row_profile(flights)


def rebalance_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebalance(_flights(spark, data_dir), 5)


def flight_sink_export_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole export job.

    1. profile the table's partitions as read, and again after spreading the
       rows over five partitions (profiles are written as small tables);
    2. replace ``<out>/avro`` with cancellations per carrier and origin;
    3. replace ``<out>/json`` with the year's cancelled flights to the city,
       partitioned by carrier then origin, at most 10,000 rows per file.

    Returns the Avro folder read back.
    """
    out_dir = out_dir or new_run_dir(spark, "flight-export")
    flights = _flights(spark, data_dir)
    write_parquet(partition_row_profile(flights), f"{out_dir}/profile_as_read")
    spread = rebalance(flights, 5)
    write_parquet(partition_row_profile(spread), f"{out_dir}/profile_rebalanced")
    for profile in ("profile_as_read", "profile_rebalanced"):
        log.info("flight_times, %s: %d partitions with rows", profile, spark.read.parquet(f"{out_dir}/{profile}").count())
    write_avro(cancellations_by_carrier_origin(flights), f"{out_dir}/avro")
    write_partitioned_json(
        cancellations_to_city_year(flights), f"{out_dir}/json", EXPORT_PARTITIONS, 10_000, [F.desc("FL_DATE")]
    )
    return read_avro(spark, f"{out_dir}/avro").orderBy("OP_CARRIER", "ORIGIN")


# The same result in SQL (DuckDB dialect), used by the tests, over flight_routes, flight_status and flight_times.
FLIGHT_LEFT_JOIN_SQL = """
SELECT r.id, r.FL_DATE, r.OP_CARRIER, r.ORIGIN, r.ORIGIN_CITY_NAME, r.DEST, r.DEST_CITY_NAME, s.CANCELLED
FROM flight_routes r LEFT JOIN flight_status s ON r.id = s.id
"""

CANCELLED_FLIGHTS_JOINED_SQL = """
SELECT r.id, r.DEST, r.DEST_CITY_NAME, r.FL_DATE, r.ORIGIN, r.ORIGIN_CITY_NAME, s.CANCELLED
FROM flight_routes r LEFT JOIN flight_status s ON r.id = s.id
WHERE s.CANCELLED = 1
ORDER BY r.FL_DATE DESC
"""

CANCELLATIONS_BY_DEST_YEAR_SQL = """
WITH j AS (
  SELECT r.DEST,
         try_cast(nullif(regexp_extract(r.FL_DATE, '^([0-9]+)/([0-9]+)/([0-9]+)', 1), '') AS INTEGER) AS d,
         try_cast(nullif(regexp_extract(r.FL_DATE, '^([0-9]+)/([0-9]+)/([0-9]+)', 2), '') AS INTEGER) AS m,
         try_cast(nullif(regexp_extract(r.FL_DATE, '^([0-9]+)/([0-9]+)/([0-9]+)', 3), '') AS INTEGER) AS y
  FROM flight_routes r LEFT JOIN flight_status s ON r.id = s.id
  WHERE s.CANCELLED = 1),
p AS (SELECT DEST, CASE WHEN y >= 1 THEN CAST(year(try(make_date(y, m, d))) AS INTEGER) END AS FL_YEAR FROM j)
SELECT DEST, FL_YEAR, count(*) AS NUM_CANCELLED_FLIGHT
FROM p WHERE FL_YEAR IS NOT NULL
GROUP BY DEST, FL_YEAR
ORDER BY DEST, FL_YEAR
"""

CANCELLATIONS_BY_CARRIER_ORIGIN_SQL = """
SELECT OP_CARRIER, ORIGIN, count(*) AS NUM_CANCELLED_FLIGHT
FROM flight_times WHERE CANCELLED = 1
GROUP BY OP_CARRIER, ORIGIN
ORDER BY OP_CARRIER, ORIGIN
"""

CANCELLATIONS_TO_CITY_YEAR_SQL = """
SELECT DEST, DEST_CITY_NAME, FL_DATE, ORIGIN, OP_CARRIER, ORIGIN_CITY_NAME, CANCELLED
FROM flight_times
WHERE CANCELLED = 1 AND contains(DEST_CITY_NAME, 'Atlanta, GA') AND year(FL_DATE) = 2000
ORDER BY FL_DATE DESC
"""

REBALANCE_ROWS_SQL = "SELECT * FROM flight_times"
