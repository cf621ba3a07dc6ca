"""File exports: Avro, partitioned JSON lines, Parquet.

Every writer replaces its target folder (``overwrite``); none appends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from gemlytics.session import new_run_dir

# The Avro source ships inside Spark; naming its class avoids relying on the
# short name being registered in every deployment.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def write_avro(df: DataFrame, path: str) -> None:
    """Replace ``path`` with Avro files of ``df``."""
    df.write.format(AVRO_FORMAT).mode("overwrite").save(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).load(path)


def write_partitioned_json(
    df: DataFrame,
    path: str,
    by: Sequence[str],
    max_records_per_file: int = 10_000,
    order_within: Sequence[Column] = (),
) -> None:
    """Replace ``path`` with JSON lines in one folder per value of ``by``.

    Rows are rebalanced on ``by`` first: adaptive execution splits a hot
    partition value over several tasks and merges small ones, so one busy
    folder cannot hold up the write and quiet folders do not get many tiny
    files.  Each file is then sorted by ``by`` and ``order_within``; because
    ``by`` leads that ordering, the writer keeps it instead of re-sorting.
    """
    layout = df.hint("rebalance", *by).sortWithinPartitions(*by, *order_within)
    (
        layout.write.mode("overwrite")
        .partitionBy(*by)
        .option("maxRecordsPerFile", max_records_per_file)
        .json(path)
    )


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a new folder below the session's shared one, and read back.

    For tables that a job reads more than once: they are computed once, and a lost executor does not take them along.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
