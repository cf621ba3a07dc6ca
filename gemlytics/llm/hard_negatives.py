"""Hard negatives: vectors of another label that come close to an anchor, but not as close as its own kind.

Every anchor is compared with every vector, exactly.  To score few of them in full, each
vector is rotated at random and stored as one-bit codes: the signs of its coordinates,
the signs of what these leave, and so on, each with how far the vector goes along the code (its
alignment), and the length of the rest.  Bits in common with an anchor, counted over the
bits of its own coordinates, estimate the score.  What the codes leave out changes it by no more than the product
of two lengths (Cauchy and Schwarz), which gives a sure interval.  Only vectors whose interval
reaches the best ones are scored in integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gemlytics.llm.staging import staged
from gemlytics.llm.wordhash import list_column

STEPS = 256  # components become whole numbers of such parts
LIMIT = 1 << 22  # with larger components, percentages of a score could overflow 64 bits
CODES = 6  # one-bit codes per vector
PLANES = 6  # bits of an anchor's coordinates
SHARD_BYTES = 64 << 20  # vectors that are searched together
MIN_SHARDS = 12

_NO_SCORE = np.iinfo(np.int64).min
_CODED = "vec_id long, label string, size int, vector array<long>, signs binary, alignments array<double>, rest double"


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, embedding, label``; ``is_anchor`` is a condition on ``vec_id``.  Scores are inner products
    of components in whole 256ths, rounded down; higher is closer, and of equal scores the smaller vec_id comes first.
    For each anchor and each of its ``positives`` closest vectors of the same label, the result has the
    ``negatives`` closest vectors of other labels that score from ``low`` to ``high`` per cent of the positive.

    Rows without vec_id, label or embedding take no part, nor do embeddings that are empty, hold a null or non-finite
    component, or one beyond 16,384.  Vectors of different lengths are not compared.  Of rows
    that repeat a vec_id, the one with the smallest label, then the smallest vector, counts.
    """
    coded = staged(_whole_numbers(vectors).mapInArrow(_encode, _CODED), "codes")
    size = coded.agg(F.sum(F.col("size").cast("long") * 8)).first()[0] or 0
    shards = max(MIN_SHARDS, -(-size // SHARD_BYTES))
    anchors = coded.where(is_anchor).select("vec_id", "label", "size", "vector")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "found_id")
    found = _searched(coded, anchors.withColumn("wanted", F.expr("array(struct(0L as id, 0L as score))")), shards, partial(_closest_alike, count=positives))
    alike = staged(found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives), "positives")
    wanted = alike.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("found_id").alias("id"), "score")).alias("wanted"))
    found = _searched(coded, anchors.join(wanted, "vec_id"), shards, partial(_closest_others, count=negatives, low=low, high=high))
    best = Window.partitionBy("anchor_id", "wanted_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", F.col("wanted_id").alias("positive_id"), "rank", F.col("found_id").alias("negative_id"),
        F.col("wanted_score").alias("positive_score"), F.col("score").alias("negative_score"))


def _whole_numbers(vectors: DataFrame) -> DataFrame:
    part = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.transform(part, lambda x: F.floor(x * STEPS)).alias("vector"), part.alias("part"))
    finite = F.forall("part", lambda x: F.coalesce(F.abs(x) <= LIMIT / STEPS, F.lit(False)))
    rows = rows.where("vec_id is not null and label is not null and size(part) > 0").where(finite)
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("first")).select("vec_id", "first.label", "first.vector")


@cache
def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def _matrix(lists: pa.Array, kind: type) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1).astype(kind, copy=False)


def _packed(bits: np.ndarray) -> np.ndarray:
    """Bits along the last axis as unsigned 64-bit numbers."""
    packed = np.packbits(bits, axis=-1)
    room = -packed.shape[-1] % 8
    return np.ascontiguousarray(np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, room)])).view(np.uint64)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch.column(2).value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
            left = _matrix(rows.column(2), float) @ _rotation(int(size))
            signs, alignments = [], []
            for _ in range(CODES):
                bits = left >= 0
                along = np.abs(left).mean(axis=1)  # for a code of length one, this times the root of the size
                left = left - np.where(bits, 1, -1) * along[:, None]
                signs.append(_packed(bits))
                alignments.append(along)
            packed = np.stack(signs, axis=1).reshape(len(left), -1)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array(np.full(len(left), size, dtype=np.int32)), rows.column(2), pa.array([r.tobytes() for r in packed], type=pa.binary()),
                 list_column(np.stack(alignments, axis=1).ravel(), np.arange(len(left) + 1) * CODES, pa.float64()),
                 pa.array(np.linalg.norm(left, axis=1))],
                names=["vec_id", "label", "size", "vector", "signs", "alignments", "rest"])


@dataclass
class _Shard:
    """Vectors of one length in the order of their labels, and their codes."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    signs: np.ndarray  # a row for each vector, code and 64 coordinates
    alignments: np.ndarray
    rest: np.ndarray

    def __post_init__(self):
        self.ones = self._count(self.signs)
        self.coded = np.sqrt((self.alignments**2).sum(axis=1) * self.vectors.shape[1] * CODES)  # at least as long as all codes together

    @staticmethod
    def _count(bits: np.ndarray) -> np.ndarray:
        counts = np.bitwise_count(bits)
        return counts[:, :, 0] if counts.shape[2] == 1 else counts.sum(axis=2, dtype=np.int32)

    def labelled(self, label: str) -> slice:
        """Where the vectors of a label stand."""
        return slice(*(int(np.searchsorted(self.labels, label, side=side)) for side in ("left", "right")))

    def interval(self, anchor: np.ndarray, of: slice = slice(None)) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of the vectors' scores."""
        size = len(anchor)
        turned = anchor.astype(float) @ _rotation(size)
        low, step = turned.min(), max(np.ptp(turned), 1e-9) / ((1 << PLANES) - 1)
        levels = np.rint((turned - low) / step).astype(np.int64)
        signs, ones, alignments, coded, rest = (x[of] for x in (self.signs, self.ones, self.alignments, self.coded, self.rest))
        common = np.zeros(ones.shape, dtype=np.int32)
        for weight, plane in enumerate(_packed(levels >> np.arange(PLANES)[:, None] & 1)):
            common += self._count(signs & plane) * np.int32(1 << weight)
        # Signs are one or minus one: twice what falls on the ones, less the whole.
        along = 2 * (low * ones + step * common) - (low * size + step * levels.sum())
        score = np.einsum("nc,nc->n", along, alignments)
        length = np.linalg.norm(turned)
        off = np.linalg.norm(turned - low - step * levels) * coded + length * rest
        off += 1e-9 * length * (coded + rest) + 1e-6  # what rounding can do
        return score - off, score + off

    def scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        return self.vectors[rows] @ anchor


def _best(shard: _Shard, rows: np.ndarray, scores: np.ndarray, count: int) -> list[tuple[int, int]]:
    order = np.lexsort((shard.ids[rows], -scores))[:count]
    return list(zip(shard.ids[rows[order]].tolist(), scores[order].tolist()))


def _reaching(low: np.ndarray, high: np.ndarray, sure: np.ndarray, count: int) -> np.ndarray:
    """Which upper bounds reach the ``count`` best of the lower bounds of ``sure`` rows."""
    low = low[sure]
    return high >= np.partition(low, -count)[-count] if len(low) >= count else np.ones(len(high), dtype=bool)


def _closest_alike(shard: _Shard, anchor_id: int, label: str, anchor: np.ndarray, wanted: list[dict], count: int) -> Iterator[tuple]:
    own = shard.labelled(label)
    low, high = shard.interval(anchor, own)
    other = shard.ids[own] != anchor_id
    rows = own.start + np.flatnonzero(other & _reaching(low, high, other, count))
    for found in _best(shard, rows, shard.scores(rows, anchor), count):
        yield 0, 0, *found


def _closest_others(shard: _Shard, anchor_id: int, label: str, anchor: np.ndarray, wanted: list[dict], count: int, low: int, high: int) -> Iterator[tuple]:
    least, most = shard.interval(anchor)
    other = np.ones(len(least), dtype=bool)
    other[shard.labelled(label)] = False
    scores = np.full(len(least), _NO_SCORE)
    for positive in wanted:
        bottom, top = low * positive["score"], high * positive["score"]
        may = other & (100 * most >= bottom) & (100 * least <= top)
        rows = np.flatnonzero(may & _reaching(least, most, other & (100 * least >= bottom) & (100 * most <= top), count))
        new = rows[scores[rows] == _NO_SCORE]
        scores[new] = shard.scores(new, anchor)
        rows = rows[(100 * scores[rows] >= bottom) & (100 * scores[rows] <= top)]
        for found in _best(shard, rows, scores[rows], count):
            yield positive["id"], positive["score"], *found


def _searched(coded: DataFrame, anchors: DataFrame, shards: int, search: Callable) -> DataFrame:
    """What ``search`` finds for every anchor in every shard.

    A shard's vectors come first in their partition and are held in memory; the anchors stream past them.
    """
    nothing = {"wanted": "array<struct<id:long,score:long>>"}
    rest = {"signs": "binary", "alignments": "array<double>", "rest": "double"}
    empty = lambda columns: [F.lit(None).cast(kind).alias(name) for name, kind in columns.items()]
    held = coded.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"), "size", "vec_id", "label", "vector", *rest, *empty(nothing))
    asking = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"), "size", "vec_id", "label", "vector", *empty(rest), "wanted")
    return held.union(asking).repartitionById(shards, "shard").sortWithinPartitions("shard", "size", "asks").mapInArrow(
        partial(_answers, search=search), "anchor_id long, wanted_id long, wanted_score long, found_id long, score long")


def _answers(batches: Iterator[pa.RecordBatch], search: Callable) -> Iterator[pa.RecordBatch]:
    group, held, shard = None, [], None
    for batch in batches:
        keys = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns[:3]], axis=1)
        edges = [0, *(np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1)) + 1).tolist(), len(keys)]
        for first, last in zip(edges[:-1], edges[1:]):
            rows = batch.slice(first, last - first)
            number, asks, size = keys[first].tolist()
            if (number, size) != group:
                group, held, shard = (number, size), [], None
            if not asks:
                held.append(rows)
                continue
            if shard is None and held:
                shard, held = _shard_of(held, size), []
            if shard is not None:
                yield _found(shard, rows, search)


def _shard_of(batches: list[pa.RecordBatch], size: int) -> _Shard:
    rows = pa.Table.from_batches(batches)
    rows = rows.take(pa.array(np.argsort(np.array(rows["label"].to_pylist()), kind="stable")))
    column = lambda name: rows[name].combine_chunks()
    signs = np.frombuffer(b"".join(rows["signs"].to_pylist()), dtype=np.uint64).reshape(rows.num_rows, CODES, -1)
    return _Shard(column("vec_id").to_numpy(), np.array(rows["label"].to_pylist()), _matrix(column("vector"), np.int64), signs,
                  _matrix(column("alignments"), float), column("rest").to_numpy())


def _found(shard: _Shard, anchors: pa.RecordBatch, search: Callable) -> pa.RecordBatch:
    names = ["anchor_id", "wanted_id", "wanted_score", "found_id", "score"]
    found = []
    vectors = _matrix(anchors.column(5), np.int64)
    for anchor_id, label, vector, wanted in zip(anchors.column(3).to_pylist(), anchors.column(4).to_pylist(), vectors, anchors.column(9).to_pylist()):
        found += [(anchor_id, *f) for f in search(shard, anchor_id, label, vector, wanted)]
    return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], type=pa.int64()) for i in range(5)], names=names)
