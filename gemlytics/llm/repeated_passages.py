"""Removing passages that stood in the corpus before.

A passage counts from ``window`` words on.  Suffix automata find it: one is built
over the texts of a reference shard, documents are streamed through it, and at
every word it knows how much of what was just read occurs in the shard, and
where first.

Most text occurs once, and an automaton takes much more memory than its text.
So anchors come first: a rule that looks at words alone picks a few places in
every window, equal windows share their anchor, and only the surroundings of
anchors that occur twice enter an automaton, next to their like.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemlytics.llm.staging import staged
from gemlytics.llm.wordhash import Words, WordHasher, list_column, mix64
from gemlytics.sources.tables import read_table

ANCHOR_WORDS = 6
SEGMENT = 128  # words of a first document whose repetitions share a shard
SHARD_PIECES = 1024  # texts in one automaton; larger groups are spread over several
# Per-document lists of places go to every executor up to this many places
# (about 100 MB); a larger list is joined by shuffling the texts.
MAX_BROADCAST_PLACES = 4_000_000


def without_repetitions(docs: DataFrame, window: int = 20) -> DataFrame:
    """``doc_id, text, n_words, n_removed, removed`` for every row of ``docs(doc_id, text)``.

    A word goes if a run of ``window`` words around it also starts earlier: in a document with
    a smaller doc_id, or before it in the same one.  All runs are judged on the input.
    ``text`` is what is left, joined by single spaces; ``removed`` lists word ranges
    (start, stop).  A null text has no words.  Rows without a doc_id are left as they are,
    and rows that repeat one are told apart by their text; of equal rows each is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_key"))
    known = docs.where("doc_id is not null and text is not null")
    places = staged(known.mapInArrow(partial(_anchors, window=window), "doc_id long, text_key long, at int, anchor long"), "anchors")
    repeated = places.groupBy("anchor").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("first_doc"), F.min_by("at", "doc_id").alias("first_at")
    ).where("n > 1").select("anchor", F.xxhash64("first_doc", F.floor(F.col("first_at") / SEGMENT)).alias("shard"))
    marked = staged(places.join(repeated, "anchor").groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("shard", "at")).alias("places")), "marked")
    pieces = staged(known.join(marked, ["doc_id", "text_key"]).select("doc_id", "text_key", "text", "places").mapInArrow(
        partial(_pieces, window=window), f"{_PLACE}, piece long, words array<long>"), "pieces")
    # Of equal pieces the first goes into an automaton; all words of the others are repeated.
    firsts = staged(pieces.groupBy("shard", "piece").agg(
        F.min(F.struct("doc_id", "text_key", "start")).alias("first"), F.min("words").alias("words")), "firsts")
    copies = pieces.drop("words").join(firsts.select("shard", "piece", "first"), ["shard", "piece"]).where(
        "struct(doc_id, text_key, start) != first").select("doc_id", "text_key", "start", "stop")
    ranges = staged(copies.union(_found_earlier(firsts, window)), "ranges").groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("removed"))
    return _with_places(docs, staged(ranges, "removed"), "removed", "left").mapInArrow(
        _cut, "doc_id long, text string, n_words long, n_removed long, removed array<struct<start:int,stop:int>>, kept_sha256 string")


_PLACE = "shard long, doc_id long, text_key long, start int, stop int"


def _with_places(docs: DataFrame, lists: DataFrame, column: str, how: str) -> DataFrame:
    """``docs`` with the list of places of each document."""
    size = lists.agg(F.sum(F.size(column) + 1)).first()[0] or 0
    lists = F.broadcast(lists) if size <= MAX_BROADCAST_PLACES else lists
    return docs.join(lists, ["doc_id", "text_key"], how).select("doc_id", "text_key", "text", column)


def _found_earlier(firsts: DataFrame, window: int) -> DataFrame:
    """Ranges of each piece that occur earlier in any piece of its shard.

    A shard with many pieces becomes several automata, and every piece is streamed through all of them.
    """
    sizes = firsts.groupBy("shard").agg(F.ceil(F.count("*") / SHARD_PIECES).cast("int").alias("parts"))
    spread = firsts.join(sizes, "shard").withColumn("part", F.pmod(F.xxhash64("piece"), F.col("parts")).cast("int"))
    each = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    columns = ["shard", "built", "read", "is_reference", "first.doc_id", "first.text_key", "first.start", "words"]
    references = spread.withColumn("built", F.col("part")).withColumn("read", each).withColumn("is_reference", F.lit(True))
    readers = spread.withColumn("read", F.col("part")).withColumn("built", each).withColumn("is_reference", F.lit(False))
    rows = references.select(*columns).union(readers.where("parts > 1").select(*columns))
    return (
        rows.repartition("shard", "built", "read")
        .sortWithinPartitions("shard", "built", "read", F.desc("is_reference"), "doc_id", "text_key", "start")
        .mapInArrow(partial(_match, window=window), "doc_id long, text_key long, start int, stop int")
    )


def _anchors(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        for chunk in hasher.chunks(batch.column(1)):
            at, anchors = anchor_places(chunk, window)
            rows = np.searchsorted(chunk.bounds, at, side="right") - 1
            owners = pa.array(rows + chunk.first_row)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(owners), batch.column(2).take(owners), pa.array((at - chunk.bounds[rows]).astype(np.int32)),
                 pa.array(anchors.view(np.int64))],
                names=["doc_id", "text_key", "at", "anchor"])


def anchor_places(chunk: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors: in every window, the short run of words with the smallest hash."""
    size = min(ANCHOR_WORDS, window)
    hashes, bounds = chunk.windows(size)
    if not len(hashes):
        return np.zeros(0, dtype=np.int64), hashes
    bits = np.uint64(max(1, int(len(hashes)).bit_length()))
    # The place fills the low bits, so of equal runs the leftmost is chosen.
    least = (mix64(hashes) >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    reach, span = window - size + 1, 1
    while span < reach:
        step = min(span, reach - span)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        span += step
    counts = np.maximum(np.diff(bounds) - reach + 1, 0)
    starts = np.arange(counts.sum()) + np.repeat(bounds[:-1] - np.cumsum(counts) + counts, counts)
    chosen = np.unique(least[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    rows = np.searchsorted(bounds, chosen, side="right") - 1
    return chosen - bounds[rows] + chunk.bounds[rows], hashes[chosen]


def _pieces(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The surroundings of each document's repeated anchors, for each shard they belong to."""
    hasher = WordHasher()
    before = window - min(ANCHOR_WORDS, window)
    for batch in batches:
        places = batch.column(3)
        for chunk in hasher.chunks(batch.column(2)):
            found = []
            for i in range(chunk.rows):
                words = chunk.hashes[chunk.bounds[i] : chunk.bounds[i + 1]]
                shards: dict[int, list[list[int]]] = {}
                own = places[chunk.first_row + i].values
                for at, shard in sorted(zip(own.field("at").to_pylist(), own.field("shard").to_pylist())):
                    runs, start, stop = shards.setdefault(shard, []), max(0, at - before), min(len(words), at + window)
                    if runs and start <= runs[-1][1]:
                        runs[-1][1] = stop
                    else:
                        runs.append([start, stop])
                found += [(shard, chunk.first_row + i, start, stop, words[start:stop]) for shard, runs in shards.items() for start, stop in runs]
            if found:
                shard, row, start, stop, words = zip(*found)
                bounds = np.concatenate(([0], np.cumsum([len(w) for w in words])))
                flat = Words(0, bounds, np.concatenate(words))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard), batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(start, type=pa.int32()),
                     pa.array(stop, type=pa.int32()), pa.array(flat.whole().view(np.int64)), list_column(flat.hashes.view(np.int64), bounds, pa.int64())],
                    names=["shard", "doc_id", "text_key", "start", "stop", "piece", "words"])


class SuffixAutomaton:
    """All runs of words of some texts, and where each occurs first.  Texts are added in their order."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.first = [-1], [0], [None]

    def _new(self, moves: dict[int, int], link: int, length: int, first: tuple) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.first.append(first)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """A state for the runs that reach ``target`` by way of ``state``; they have an end more than the rest."""
        copy = self._new(dict(self.next[target]), self.link[target], self.length[state] + 1, self.first[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[int], text: tuple, start: int) -> None:
        last = 0
        for at, word in enumerate(words, start + 1):
            target = self.next[last].get(word)
            if target is not None:
                last = target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
                continue
            new, state = self._new({}, 0, self.length[last] + 1, (*text, at)), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                target = self.next[state][word]
                self.link[new] = target if self.length[target] == self.length[state] + 1 else self._split(state, word, target)
            last = new

    def earlier(self, words: list[int], text: tuple, start: int, window: int) -> list[tuple[int, int]]:
        """Ranges of ``words`` covered by runs of ``window`` words that also end earlier."""
        ranges: list[tuple[int, int]] = []
        state = matched = 0
        for at, word in enumerate(words, start + 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            state = self.next[state].get(word, 0)
            matched = matched + 1 if state else 0
            if matched >= window:
                while self.length[self.link[state]] >= window:
                    state = self.link[state]
                matched = min(matched, self.length[state])
                if self.first[state] < (*text, at):
                    if ranges and at - window <= ranges[-1][1]:
                        ranges[-1] = (ranges[-1][0], at)
                    else:
                        ranges.append((at - window, at))
        return ranges


def _match(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Rows come by automaton: its references in order, then further texts to read."""
    group, automaton, references = None, None, []

    def read(rows: list) -> list[tuple]:
        return [(*text, *r) for text, start, words in rows for r in automaton.earlier(words, text, start, window)]

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], type=k) for i, k in enumerate(kinds)],
                                          names=["doc_id", "text_key", "start", "stop"])

    for batch in batches:
        found = []
        lists = batch.column(7)
        for i, (shard, built, reader, is_reference, doc_id, text_key, start) in enumerate(zip(*[c.to_pylist() for c in batch.columns[:7]])):
            if (shard, built, reader) != group:
                found += read(references)
                group, automaton, references = (shard, built, reader), SuffixAutomaton(), []
            row = ((doc_id, text_key), start, lists[i].values.to_pylist())
            if is_reference:
                automaton.add(row[2], row[0], start)
                # Where an automaton reads other texts than its own, those follow as rows.
                if built == reader:
                    references.append(row)
            elif built != reader:
                found += read([row])
        yield batch_of(found)
    yield batch_of(read(references))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, sizes, gone, removed, sums = [], [], [], [], []
        for text, ranges in zip(batch.column(2), batch.column(3).to_pylist()):
            words = (text.as_py() or "").encode().split()
            merged: list[list[int]] = []
            for r in ranges or ():
                if merged and r["start"] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], r["stop"])
                else:
                    merged.append([r["start"], r["stop"]])
            sizes.append(len(words))
            gone.append(sum(stop - start for start, stop in merged))
            removed.append([{"start": start, "stop": stop} for start, stop in merged])
            for start, stop in reversed(merged):
                del words[start:stop]
            left = b" ".join(words)
            kept.append(left)
            sums.append(hashlib.sha256(left).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(kept, type=pa.binary()).cast(pa.string()), pa.array(sizes, type=pa.int64()), pa.array(gone, type=pa.int64()),
             pa.array(removed, type=pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))), pa.array(sums, type=pa.string())],
            names=["doc_id", "text", "n_words", "n_removed", "removed", "kept_sha256"])


def without_repetitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps when passages of twenty words and more that stood earlier are removed."""
    return without_repetitions(read_table(spark, data_dir, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256")
