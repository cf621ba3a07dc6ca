"""Mixing sources to target weights, repeating or leaving out whole documents.

A source that needs 1.4 times its words takes each document once and 0.4 of it
on average.  Pivotal rounding makes those fractions whole: two documents trade
words at random until one of them is fully in or out, and the other goes on to
the next trade.  Trades keep a source's words exactly, so it ends within one
document of its target.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemlytics.llm.staging import staged
from gemlytics.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
DOCS_PER_LEAF = 50_000
LEAVES_PER_NODE = 64


def source_targets(sizes: dict, weights: Sequence[float], max_repeats: float) -> dict:
    """Words each source should give, from its own words.

    All words together are shared by weight, the weights repeating over the sources in
    code-point order with null last.  No target exceeds ``max_repeats`` times its source;
    what that leaves over is shared again by weight among the others.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, left, open_ = {}, float(sum(sizes.values())), list(names)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        over = [s for s in open_ if weight[s] * unit > max_repeats * sizes[s]]
        if not over:
            return targets | {s: weight[s] * unit for s in open_}
        for s in over:
            targets[s] = float(max_repeats * sizes[s])
            left -= targets[s]
        open_ = [s for s in open_ if s not in targets]
    return targets


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3, seed: int = 7) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies, n_rows`` per distinct (doc_id, source, size).

    ``size`` is a text's number of words (null: 0), ``copies`` how often the mix takes the
    document.  Rows alike in all three columns (``n_rows`` of them) are taken alike.  Any column
    may be null.  The result depends on the rows and ``seed`` only, not on how they are partitioned.
    The driver sees one row per source.
    """
    items = staged(
        docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), _size().alias("size"))
        .groupBy("doc_id", "source", "size").agg(F.count("*").alias("n_rows")), "sizes")
    totals = items.groupBy("source").agg(F.sum(F.col("size") * F.col("n_rows")).alias("words"), F.count("*").alias("n")).collect()
    sizes = {r["source"]: r["words"] for r in totals}
    targets = source_targets(sizes, weights, max_repeats)
    plan = docs.sparkSession.createDataFrame(
        [(s, sizes[s], targets[s], min(float(max_repeats), targets[s] / sizes[s]) if sizes[s] else 0.0) for s in sizes],
        "plan_source string, source_size long, target double, rate double")
    leaves = max(1, math.ceil(sum(r["n"] for r in totals) / DOCS_PER_LEAF))
    todo = (
        items.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source")
        .withColumn("copies", F.floor("rate"))
        .withColumn("part", F.col("rate") - F.col("copies")).drop("rate")
        .withColumn("node", F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.lit(leaves)))
    )
    decided = []
    while True:
        traded = staged(
            todo.repartition("node").sortWithinPartitions("node", "source", "doc_id", "size")
            .mapInArrow(partial(_trade, seed=seed), todo.schema), "traded")
        decided.append(traded.where("part = 0"))
        if leaves == 1:
            break
        leaves = math.ceil(leaves / LEAVES_PER_NODE)
        todo = traded.where("part > 0").withColumn("node", F.floor(F.col("node") / LEAVES_PER_NODE))
    # One document per source may be left with a fraction; chance decides it.
    last = traded.where("part > 0").withColumn(
        "copies", F.col("copies") + (F.xxhash64("doc_id", "source", F.lit(seed)) / F.lit(2.0**64) + 0.5 < F.col("part")).cast("long"))
    result = last
    for part in decided:
        result = result.unionByName(part)
    return result.select("doc_id", "source", "size", "source_size", "target", "copies", "n_rows")


def _size() -> F.Column:
    return F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def _trade(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    """Rows come by node and source; each of these groups ends with at most one undecided document."""
    held = []
    for batch in batches:
        rows = pa.Table.from_batches([*held, batch])
        groups = list(zip(rows["node"].to_pylist(), rows["source"].to_pylist()))
        words = np.multiply(rows["size"], rows["n_rows"]).tolist()
        ids, copies, parts = (rows[name].to_pylist() for name in ("doc_id", "copies", "part"))
        waiting = None
        for i, part in enumerate(parts):
            if part <= 0 or words[i] == 0:
                parts[i] = 0.0
            elif waiting is None or groups[waiting] != groups[i]:
                waiting = i
            else:
                chance = zlib.crc32(f"{seed} {ids[waiting]} {ids[i]} {groups[i]}".encode()) / 2**32
                parts[waiting], parts[i] = _settle(parts[waiting], words[waiting], part, words[i], chance)
                waiting = next((k for k in (waiting, i) if 0 < parts[k] < 1), None)
        whole = np.array(parts) >= 1
        rows = rows.set_column(rows.column_names.index("copies"), "copies", pa.array(np.array(copies, dtype=np.int64) + whole))
        rows = rows.set_column(rows.column_names.index("part"), "part", pa.array(np.where(whole, 0.0, parts)))
        # The last undecided document may still meet others of its group in the next batch.
        keep = np.ones(len(rows), dtype=bool)
        if waiting is not None:
            keep[waiting] = False
        held = rows.filter(~keep).to_batches()
        yield from rows.filter(keep).to_batches()
    yield from held


def _settle(p: float, p_words: int, q: float, q_words: int, chance: float) -> tuple[float, float]:
    """Move words between two fractions until one is 0 or 1; on average neither gains."""
    up = min((1 - p) * p_words, q * q_words)
    down = min(p * p_words, (1 - q) * q_words)
    move = up if chance * (up + down) < down else -down
    return _clean(p + move / p_words), _clean(q - move / q_words)


def _clean(x: float) -> float:
    return 0.0 if x < 1e-9 else 1.0 if x > 1 - 1e-9 else x


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3, seed: int = 7) -> DataFrame:
    """The mix itself: the columns of ``docs``, each row as often as the mix takes it."""
    copies = mix_sources(docs, weights, max_repeats, seed).where("copies > 0").select(
        F.struct("doc_id", "source", "size").alias("key"), F.col("copies").cast("int").alias("copies"))
    # The row travels in one column, so its own columns may have any names.
    rows = docs.select(F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), _size().alias("size")).alias("key"),
                       F.struct("*").alias("row"))
    taken = rows.join(copies, rows["key"].eqNullSafe(copies["key"])).select("row", "copies")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def mixed_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document, with its source's target."""
    mix = mix_sources(read_table(spark, data_dir, "documents"))
    return mix.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("n_rows").cast("int")))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
