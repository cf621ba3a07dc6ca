"""Near-duplicate documents by circulant MinHash.

Each document is the set of its word shingles.  A first fixed permutation
scatters the shingle hashes, and one second permutation, shifted by one place
for every further coordinate, gives the whole signature.  Coordinates are
grouped into bands; documents that agree on a band are candidates, and every
link is confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemlytics.operators.components import connected_components
from gemlytics.llm.staging import staged
from gemlytics.llm.wordhash import Words, WordHasher, list_column, mix64
from gemlytics.sources.tables import read_table

# There are as many bands of 5 coordinates as it takes to miss a pair right at the wanted
# similarity no more often than this: 28 for 0.8, 19 for 0.85.
MISSED = 1.6e-5
BAND_ROWS = 5
# One bit of each of these coordinates goes along with a document; candidates
# whose bits differ too much for the wanted similarity are not read.  Six standard deviations are
# allowed, which a pair right at the wanted similarity exceeds less than once in a million times.
MARKS = 128
MARK_DEVIATIONS = 6
# So does an odd sketch: each shingle flips one of these bits.  Two sketches never differ in
# more bits than the sets differ in shingles, so what they rule out is surely no link.
FLIPS = 512


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs(doc_id, text)``.

    Two documents are linked if their sets of ``words``-word shingles (A-Z
    lower-cased) share at least ``percent`` % of their union; a component is
    everything reachable over links, named by its smallest doc_id, and only the
    document of that id is kept.  A text with fewer words is one shingle; an
    empty, blank or null text has none and links with nothing.  Rows repeating
    a doc_id count as one document with the links of all its texts.  A row
    without doc_id links with nothing, has a null component and is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = staged(docs.mapInArrow(partial(_sketch, words=words, bands=band_count(percent)), _SKETCH), "sketches")
    # Documents with equal sets are one class; only its smallest id goes on.
    classes = staged(
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_key").agg(F.min("doc_id").alias("doc_id"),
             *[F.max(c).alias(c) for c in ("bands", *TRAITS)]), "classes")
    groups = _groups(docs, staged(_bucket_members(classes), "buckets"), words, percent)
    named = (
        classes.select("set_key", F.col("doc_id").alias("node")).join(groups, "node", "left")
        .select("set_key", F.coalesce("component", "node").alias("component"))
    )
    return (
        sketches.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
        .select("doc_id", "n_shingles",
                F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def band_count(percent: int) -> int:
    """Bands it takes for sets that share ``percent`` % of their union."""
    return max(1, math.ceil(math.log(MISSED) / math.log(1 - min(percent / 100, 1 - 1e-9) ** BAND_ROWS)))


def _bucket_members(classes: DataFrame) -> DataFrame:
    """(bucket, doc_id) for band values that more than one class has."""
    members = classes.select("doc_id", *TRAITS, F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return members.join(shared, "bucket").select("bucket", "doc_id", *TRAITS)


def _groups(docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, component) of all documents with a confirmed link.

    A bucket of thousands of copies would have millions of pairs.  Instead its
    members are compared with a few pivots, which usually joins them all.
    Members that are still in different components meet more pivots, sixteen times as
    many each time, until no bucket is left with a pair that is both
    uncompared and unconnected.
    """
    sets = staged(docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(
        partial(_shingle_sets, words=words), _SETS), "sets")
    groups = docs.sparkSession.createDataFrame([], "node long, component long")
    # The same documents come first in all of their buckets, so pairs repeat between bands.
    turn = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    waiting, pivots = members.withColumns({"turn": turn, "component": F.col("doc_id")}), 2
    while True:
        reach = waiting.groupBy("bucket").agg(F.greatest(F.min("turn"), pivots / F.count("*")).alias("reach"))
        marked = staged(waiting.join(reach, "bucket").withColumn("is_pivot", F.expr("turn <= reach")).drop("reach"), "marked")
        chosen = marked.where("is_pivot").select("bucket", F.col("doc_id").alias("pivot"), F.col("component").alias("pivot_component"),
                                                 *[F.col(c).alias(f"pivot_{c}") for c in TRAITS])
        pairs = (
            marked.join(chosen, "bucket")
            .where("component != pivot_component and (not is_pivot or doc_id > pivot)").where(_may_link(percent))
            .select(F.least("doc_id", "pivot").alias("a"), F.greatest("doc_id", "pivot").alias("b")).distinct()
        )
        groups = staged(connected_components(groups.toDF("a", "b").union(_similar(pairs, sets, percent))), "groups")
        # Whoever has been a pivot has met its whole bucket.
        left = (
            marked.where("not is_pivot").drop("component").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("bucket", "doc_id", *TRAITS, "turn", F.coalesce("component", "doc_id").alias("component"))
        )
        split = left.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        waiting = staged(left.join(split.where("low < high").select("bucket"), "bucket"), "waiting")
        if waiting.isEmpty():
            return groups
        pivots *= 16


def _may_link(percent: int) -> F.Column:
    """What a document and a pivot of the wanted similarity fulfil, from their sizes and bits alone."""
    sizes = F.expr(f"100 * least(n_shingles, pivot_n_shingles) >= {percent} * greatest(n_shingles, pivot_n_shingles)")
    all_shingles = F.col("n_shingles") + F.col("pivot_n_shingles")
    few_flips = (100 + percent) * _differing_bits("flips", FLIPS) <= (100 - percent) * all_shingles
    return sizes & few_flips & (_differing_bits("marks", MARKS) <= _most_differing(percent))


def _differing_bits(name: str, bits: int) -> F.Column:
    counts = [F.bit_count(F.get(name, F.lit(i)).bitwiseXOR(F.get(f"pivot_{name}", F.lit(i)))) for i in range(bits // 64)]
    return sum(counts[1:], counts[0])


def _most_differing(percent: int) -> int:
    """Bits that differ between sets of the wanted similarity, and some standard deviations more."""
    share = (1 - percent / 100) / 2
    return math.ceil(MARKS * share + MARK_DEVIATIONS * math.sqrt(MARKS * share * (1 - share)))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    return (
        pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
        .withColumn("common", F.size(F.array_intersect("set_a", "set_b")))
        .where(f"100 * common >= {percent} * (size(set_a) + size(set_b) - common)")
        .select("a", "b").distinct()
    )


_SKETCH = "doc_id long, n_shingles long, set_key binary, bands array<long>, marks array<long>, flips array<long>"
TRAITS = ("n_shingles", "marks", "flips")  # what candidates are compared by before their sets are read
_SETS = "doc_id long, shingles array<long>"


def _row_sets(chunk: Words, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row, ascending, and the rows' bounds."""
    shingles, bounds = chunk.windows(words)
    whole, counts = chunk.whole(), np.diff(chunk.bounds)
    rows = []
    for i in range(chunk.rows):
        if bounds[i + 1] > bounds[i]:
            rows.append(np.unique(shingles[bounds[i] : bounds[i + 1]]))
        else:
            rows.append(whole[i : i + 1] if counts[i] else whole[:0])
    sizes = np.fromiter(map(len, rows), dtype=np.int64, count=len(rows))
    return np.concatenate(rows), np.concatenate(([0], np.cumsum(sizes)))


def _sketch(batches: Iterator[pa.RecordBatch], words: int, bands: int) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(lower=True)
    for batch in batches:
        for chunk in hasher.chunks(batch.column(1)):
            sets, bounds = _row_sets(chunk, words)
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            keys, buckets, marks, flips = (np.zeros((chunk.rows, n), dtype=np.uint64) for n in (2, bands, MARKS // 64, FLIPS // 64))
            if len(full):
                # Equal sets have equal sums, in whatever order they are added.
                keys[full, 0] = np.add.reduceat(mix64(sets), bounds[full])
                keys[full, 1] = np.add.reduceat(mix64(sets + np.uint64(1)), bounds[full]) + sizes[full].astype(np.uint64)
                found = signatures(sets, bounds[full], max(bands * BAND_ROWS, MARKS))
                buckets[full] = band_values(found[:, : bands * BAND_ROWS])
                marks[full] = np.packbits(found[:, :MARKS] & 1, axis=1).astype(np.uint8).view(np.uint64)
                flips[full] = odd_sketches(sets, sizes[full])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(chunk.first_row, chunk.rows),
                    pa.array(sizes),
                    pa.FixedSizeBinaryArray.from_buffers(
                        pa.binary(16), chunk.rows, [None, pa.py_buffer(keys.tobytes())]).cast(pa.binary()),
                    list_column(buckets.view(np.int64).ravel(), np.arange(chunk.rows + 1) * bands, pa.int64()),
                    list_column(marks.view(np.int64).ravel(), np.arange(chunk.rows + 1) * (MARKS // 64), pa.int64()),
                    list_column(flips.view(np.int64).ravel(), np.arange(chunk.rows + 1) * (FLIPS // 64), pa.int64()),
                ],
                names=["doc_id", "n_shingles", "set_key", "bands", "marks", "flips"],
            )


def _permuted(x: np.ndarray, odd: int) -> np.ndarray:
    """A permutation of the 32-bit numbers: each step can be undone."""
    x = x * np.uint32(odd)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x2C1B3C6D)
    x ^= x >> np.uint32(13)
    return x


def signatures(sets: np.ndarray, starts: np.ndarray, coordinates: int) -> np.ndarray:
    """Circulant MinHash signatures, one row per set beginning at ``starts``."""
    places = _permuted((sets >> np.uint64(32)).astype(np.uint32), 0x85EBCA6B)
    out = np.empty((len(starts), coordinates), dtype=np.uint32)
    for shift in range(coordinates):
        out[:, shift] = np.minimum.reduceat(_permuted(places + np.uint32(shift), 0x9E3779B1), starts)
    return out


def band_values(found: np.ndarray) -> np.ndarray:
    """One 64-bit value per band; equal only for the same band and coordinates."""
    found = found.astype(np.uint64).reshape(len(found), -1, BAND_ROWS)
    value = np.broadcast_to(np.arange(1, found.shape[1] + 1, dtype=np.uint64), found.shape[:2])
    for k in range(BAND_ROWS):
        value = mix64(value * np.uint64(0x9E3779B97F4A7C15) + found[:, :, k])
    return value


def odd_sketches(sets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each set, ``FLIPS`` bits: whether an odd number of its shingles fell on them."""
    place = np.repeat(np.arange(len(sizes)) * FLIPS, sizes) + (sets % np.uint64(FLIPS)).astype(np.int64)
    odd = np.bincount(place, minlength=len(sizes) * FLIPS).astype(np.uint8) & 1
    return np.packbits(odd.reshape(len(sizes), FLIPS), axis=1).view(np.uint64)


def _shingle_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(lower=True)
    for batch in batches:
        for chunk in hasher.chunks(batch.column(1)):
            sets, bounds = _row_sets(chunk, words)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(chunk.first_row, chunk.rows), list_column(sets.view(np.int64), bounds, pa.int64())],
                names=["doc_id", "shingles"],
            )


def without_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near copies, that with the smallest doc_id, with all columns of ``docs``.

    Rows that repeat a doc_id stay or go together.
    """
    gone = near_copies(docs, words, percent).where("not kept").select("doc_id").distinct()
    whole = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("row"))
    return whole.join(gone, "doc_id", "left_anti").select("row.*")


def near_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree by 85 % or more."""
    return near_copies(read_table(spark, data_dir, "documents"), words=3, percent=85)
