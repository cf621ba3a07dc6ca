"""Ranks over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gemlytics.sinks.files import stored


def count_below(rows: DataFrame, column: str) -> DataFrame:
    """For every distinct value of ``column``, how many rows have a smaller one: ``column, below``.

    Values are counted, then dealt into ranges.  Only the ranges' totals are added up in one place.
    """
    counts = rows.groupBy(column).agg(F.count("*").alias("n")).repartitionByRange(column)
    dealt = stored(counts.withColumn("range", F.spark_partition_id()), "ranges")
    earlier = lambda by: F.coalesce(F.sum("n").over(by.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = dealt.groupBy("range").agg(F.sum("n").alias("n")).select("range", earlier(Window.orderBy("range")).alias("base"))
    inside = dealt.withColumn("inside", earlier(Window.partitionBy("range").orderBy(column)))
    return inside.join(ranges, "range").select(column, (F.col("base") + F.col("inside")).alias("below"))
