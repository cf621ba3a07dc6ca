"""Replaying a stored table as a stream, one micro-batch per slice.

A table such as ``text_lines`` records which micro-batch each line arrived in.
To replay it faithfully, the rows are staged once (partitioned by the slice
column), then slice by slice copied into the stream's source folder, and the
stream is run with ``availableNow`` after each copy.  The file source takes
all new files of a run as one micro-batch, so each slice becomes exactly one
micro-batch, in slice order, and the checkpoint carries state between runs
just as it would across a restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stage(df: DataFrame, path: str, slice_column: str | None = None) -> None:
    writer = df.write.mode("overwrite")
    if slice_column:
        writer = writer.partitionBy(slice_column)
    writer.parquet(path)


def slice_values(staged: DataFrame, slice_column: str) -> list:
    """The distinct slice values, in order (one small row per micro-batch)."""
    return [r[0] for r in staged.select(slice_column).distinct().orderBy(slice_column).collect()]


def replay_slices(
    spark: SparkSession,
    staged_path: str,
    slice_column: str,
    source_path: str,
    run_once: Callable[[], None],
    schema: str | None = None,
) -> int:
    """Feed each slice of the staged table into ``source_path`` and run the stream once per slice.

    Rows without a slice value are one slice, the first.  Give ``schema`` where the table may
    have no rows.  Returns the number of slices replayed.
    """
    staged = (spark.read.schema(schema) if schema else spark.read).parquet(staged_path)
    values = slice_values(staged, slice_column)
    for value in values:
        # Partition pruning reads only this slice's folder.
        part = staged.where(F.col(slice_column).eqNullSafe(F.lit(value)))
        part.write.mode("append").parquet(source_path)
        run_once()
    return len(values)


def run_available_now(start_query: Callable[[], object]) -> None:
    """Start a query built with ``trigger(availableNow=True)`` and wait for it to finish."""
    query = start_query()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
