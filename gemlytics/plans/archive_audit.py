"""Which records the archive of a Kafka topic has, and which it lacks.

An archive has few partitions with very many records each, so a partition's offsets are
cut into ranges.  Runs are found within each range; then only the first and the last run of every
range are looked at again, to join what a border has cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gemlytics.sources.tables import read_table

RANGE_OFFSETS = 1_000_000


def offset_runs(records: DataFrame, range_offsets: int = RANGE_OFFSETS) -> DataFrame:
    """One row per topic, partition and unbroken run of offsets, with how many offsets are missing before it.

    Offsets before a partition's first record are not missing.  A record that is archived twice counts twice.
    """
    log = ["topic", "partition"]
    cut = records.select(*log, "offset", "timestamp", F.floor(F.col("offset") / F.lit(range_offsets)).alias("range"))
    in_range = Window.partitionBy(*log, "range").orderBy("offset")
    gap = F.greatest(F.col("offset") - F.lag("offset").over(in_range) - 1, F.lit(0))
    runs = (
        cut.withColumn("gap", gap)
        .withColumn("run", F.sum(F.when(F.col("gap") > 0, 1).otherwise(0)).over(in_range))
        .groupBy(*log, "range", "run")
        .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count("*").alias("records"), F.max("gap").alias("missing_before"),
             F.min_by("timestamp", "offset").alias("first_arrival"), F.max_by("timestamp", "offset").alias("last_arrival"))
    )
    of_range = Window.partitionBy(*log, "range")
    runs = runs.withColumn("at_border", (F.col("run") == 0) | (F.col("run") == F.max("run").over(of_range)))
    columns = [*log, "first_offset", "last_offset", "records", "missing_before", "first_arrival", "last_arrival"]
    inner = runs.where("not at_border").select(*columns)

    in_order = Window.partitionBy(*log).orderBy("first_offset")
    missing = F.coalesce(F.col("first_offset") - F.lag("last_offset").over(in_order) - 1, F.lit(0))
    # A range's last run knows the gap before it; the first one's is the way to the range before.
    border = runs.where("at_border").withColumn("missing_before", F.when(F.col("run") == 0, missing).otherwise(F.col("missing_before")))
    joined = (
        border.withColumn("opens", (F.lag("last_offset").over(in_order).isNull()) | (F.col("missing_before") > 0))
        .withColumn("whole", F.sum(F.col("opens").cast("int")).over(in_order))
        .groupBy(*log, "whole")
        .agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.sum("records").alias("records"),
             F.max("missing_before").alias("missing_before"), F.min_by("first_arrival", "first_offset").alias("first_arrival"),
             F.max_by("last_arrival", "last_offset").alias("last_arrival"))
    )
    return inner.union(joined.select(*columns))


def archived_offset_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return offset_runs(read_table(spark, data_dir, "view_records"))


# The same result in SQL (DuckDB dialect), used by the tests, over the view_records table.
OFFSET_RUNS_SQL = """
WITH o AS (SELECT topic, partition, "offset", min(timestamp) AS ts, count(*) AS n FROM view_records GROUP BY ALL),
r AS (SELECT *, "offset" - row_number() OVER (PARTITION BY topic, partition ORDER BY "offset") AS run FROM o),
g AS (
  SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset, CAST(sum(n) AS BIGINT) AS records,
         arg_min(ts, "offset") AT TIME ZONE 'UTC' AS first_arrival, arg_max(ts, "offset") AT TIME ZONE 'UTC' AS last_arrival
  FROM r GROUP BY topic, partition, run)
SELECT topic, partition, first_offset, last_offset, records,
       coalesce(first_offset - lag(last_offset) OVER (PARTITION BY topic, partition ORDER BY first_offset) - 1, 0) AS missing_before,
       first_arrival, last_arrival
FROM g
"""
