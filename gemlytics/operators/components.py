"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemlytics.sinks.files import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every id in ``links(a, b)``; component is the smallest id reachable.

    Ids are numbers or text.  Alternates two steps until nothing changes: each node points its larger
    neighbours at its smallest one, then its smaller neighbours likewise.
    The number of rounds grows with the logarithm of the longest chain, and the
    number of links never grows.  A hub's links are aggregated before the
    shuffle and its join partition can be split, so no task holds a whole hub.
    Links with a null end or between a node and itself say nothing and are ignored.
    """
    links = stored(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct(), "links")
    state = _fingerprint(links)
    while True:
        links = stored(_to_smallest_of_lower(_to_smallest_of_all(links)), "links")
        after = _fingerprint(links)
        if after == state:
            break
        state = after
    roots = links.select(F.col("low").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def _to_smallest_of_all(links: DataFrame) -> DataFrame:
    both = links.union(links.select("low", "high")).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.min("other").alias("other")).select(
        "node", F.least("node", "other").alias("target"))
    return (
        both.where("other > node").join(smallest, "node")
        .select(F.col("other").alias("high"), F.col("target").alias("low")).distinct()
    )


def _to_smallest_of_lower(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("high").agg(F.min("low").alias("target"))
    moved = links.join(smallest, "high").where("low > target").select(F.col("low").alias("high"), F.col("target").alias("low"))
    return moved.union(smallest.select("high", F.col("target").alias("low"))).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    mark = F.xxhash64("high", "low").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(mark)).first())
