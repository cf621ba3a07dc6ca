"""Approximate most-frequent values with bounded memory.

Built on Spark's frequent-items sketch aggregates (``approx_top_k`` and its
``_accumulate`` / ``_combine`` / ``_estimate`` forms): each task keeps a sketch
of at most ``maxItemsTracked`` counters, sketches merge map-side and across the
shuffle, and the error of every estimated count is bounded by a fraction of
the rows that shrinks as the sketch grows.  Everything stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_TRACKED_LIMIT = 1_000_000
# Sketches of all tasks meet in this many groups first, and only one sketch of each group in a single task.
SKETCH_GROUPS = 256


def tracked_items_for(k: int, max_error: float) -> int:
    """Sketch size for an error of ``max_error`` x rows, with a twofold margin.

    A frequent-items sketch of ``m`` counters errs by at most about
    3.5 / m of the rows.  Raises if no sketch is large enough to keep the error.
    """
    tracked = max(k, int(8.0 / max_error))
    if tracked > MAX_TRACKED_LIMIT:
        raise ValueError(f"{k} values within {max_error} need {tracked} counters; a sketch holds {MAX_TRACKED_LIMIT}")
    return tracked


def _items(column: str) -> list[Column]:
    return [F.col("top.item").alias(column), F.col("top.count").cast("long").alias("approx_count")]


def approx_top_values(values: DataFrame, column: str, k: int, max_error: float) -> DataFrame:
    """The ``k`` values with the largest approximate counts (``column``, ``approx_count``)."""
    return top_of_sketch(accumulate_sketch(values, column, tracked_items_for(k, max_error)), column, k)


def accumulate_sketch(values: DataFrame, column: str, tracked: int) -> DataFrame:
    """One row holding the sketch of ``column`` (a struct usable by ``combine_sketches``)."""
    sketch = F.expr(f"approx_top_k_accumulate(`{column}`, {int(tracked)})").alias("sketch")
    grouped = values.withColumn("sketch_group", F.spark_partition_id() % SKETCH_GROUPS)
    # Without any values there would be no sketch to combine, so an empty one joins them.
    empty = values.where("false").agg(sketch)
    return combine_sketches(grouped.groupBy("sketch_group").agg(sketch).select("sketch").union(empty))


def combine_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the ``sketch`` rows into one."""
    return sketches.agg(F.expr("approx_top_k_combine(sketch)").alias("sketch"))


def top_of_sketch(sketch: DataFrame, column: str, k: int) -> DataFrame:
    """The ``k`` top values of a stored sketch row."""
    return (
        sketch.select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {int(k)})")).alias("top"))
        .select(*_items(column))
        .orderBy(F.desc("approx_count"), F.asc(column))
    )
