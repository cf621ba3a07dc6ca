"""Token files: documents as ids, compressed by a grammar that still allows random access.

Ids are written in ascending doc_id order and cut into shards.  Each shard has
its own grammar: frequent pairs of neighbouring ids are replaced by a new
symbol, again and again.  Besides the rules, a shard stores how many ids each
symbol stands for, so any range of ids can be decoded without the rest.

A file is a Parquet file with one row per shard (see ``SHARD``), so it can live
in any store that Spark reaches.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gemlytics.llm.wordhash import Words, WordHasher, list_column, text_buffers
from gemlytics.session import new_run_dir
from gemlytics.sources.tables import read_table

SHARD = (
    "part int, shard int, doc_ids array<long>, lengths array<long>, "  # place in the order; ids per document
    "first_symbol int, rules array<int>, expansions array<int>, "  # two symbols per rule; ids that each rule stands for
    "symbol_bytes int, symbols binary"  # little-endian symbols of that width
)
SHARD_TOKENS = 1 << 21
ROUNDS = 6
MAX_RULES = 16_000
MIN_PAIRS = 8
SLOT_BITS = 20
CACHED_WORDS = 400_000
JOINED_WORDS = 200
# Signs that begin a new word after a letter, so that a word is remembered once and not with each sign that may follow it.
# "'" is part of endings such as "'s", and "|" of special tokens.
MARKS = b",.!?;:%&#$*()/\"-+=<>@~^_[]{}"
BORDER = " \x1e "  # a control character that hardly any text has


@dataclass
class Grammar:
    """Symbols below ``first_symbol`` are ids; symbol ``first_symbol + i`` stands for the pair ``rules[i]``."""

    first_symbol: int
    rules: np.ndarray
    expansions: np.ndarray
    symbols: np.ndarray

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids from ``start`` up to ``stop``; only the symbols that cover them are expanded."""
        sizes = np.concatenate((np.ones(self.first_symbol, dtype=np.int64), self.expansions))[self.symbols]
        ends = np.cumsum(sizes)
        stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
        if start >= stop:
            return np.zeros(0, dtype=np.uint32)
        low, high = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
        ids = self._expand(self.symbols[low:high], sizes[low:high])
        skipped = start - int(ends[low] - sizes[low])
        return ids[skipped : skipped + stop - start]

    def _expand(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        texts: list[np.ndarray] = []
        single = lambda s: np.array([s], dtype=np.uint32) if s < self.first_symbol else texts[s - self.first_symbol]
        for left, right in self.rules.tolist():
            texts.append(np.concatenate((single(left), single(right))))
        table = np.concatenate([np.arange(self.first_symbol, dtype=np.uint32), *texts])
        begins = np.concatenate((np.arange(self.first_symbol), self.first_symbol + np.cumsum(self.expansions) - self.expansions))
        starts = np.cumsum(sizes) - sizes
        return table[np.repeat(begins[symbols] - starts, sizes) + np.arange(sizes.sum())]


def build_grammar(ids: np.ndarray, first_symbol: int) -> Grammar:
    """Replace frequent pairs, in at most ``ROUNDS`` rounds, until rules run out or no pair is left often enough.

    Every round counts all pairs and replaces the most frequent ones together; where two
    of them overlap, the left one wins.
    """
    symbols, rules, sizes = ids.astype(np.uint32), [], np.ones(first_symbol, dtype=np.int64)
    # Two symbols of up to 16 bits make a number of 32, which sorts in half the time.
    bits, kind = (16, np.uint32) if first_symbol + MAX_RULES <= 1 << 16 else (32, np.uint64)
    for turn in range(ROUNDS):
        if len(symbols) < 2:
            break
        pairs = symbols[:-1].astype(kind) << kind(bits) | symbols[1:]
        ordered = np.sort(pairs)
        edges = np.concatenate(([0], np.flatnonzero(ordered[1:] != ordered[:-1]) + 1, [len(ordered)]))
        counts = np.diff(edges)
        often = np.flatnonzero(counts >= MIN_PAIRS)
        room = (MAX_RULES - len(sizes) + first_symbol) // (ROUNDS - turn)
        often = np.sort(often[np.argsort(-counts[often], kind="stable")[:room]])
        if not len(often):
            break
        chosen = ordered[edges[often]]
        new = np.stack((chosen >> kind(bits), chosen & kind((1 << bits) - 1)), axis=1).astype(np.int64)
        # Most pairs are ruled out by one of their symbols alone.
        opens, closes = np.zeros(len(sizes), dtype=bool), np.zeros(len(sizes), dtype=bool)
        opens[new[:, 0]], closes[new[:, 1]] = True, True
        at = np.flatnonzero(opens[symbols[:-1]] & closes[symbols[1:]])
        rule = _places_in(chosen, pairs[at])
        found = chosen[rule] == pairs[at]
        at, rule = at[found], rule[found]
        # In a run of overlapping pairs, every other one is replaced.
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
        even = (np.arange(len(at)) - run) % 2 == 0
        symbols[at[even]] = len(sizes) + rule[even]
        symbols = np.delete(symbols, at[even] + 1)
        rules.append(new)
        sizes = np.concatenate((sizes, sizes[new[:, 0]] + sizes[new[:, 1]]))
    found = np.concatenate(rules) if rules else np.zeros((0, 2), dtype=np.int64)
    return Grammar(first_symbol, found, sizes[first_symbol:], symbols)


def _places_in(chosen: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Where each pair stands in ``chosen``, and anything for one that does not.

    Chosen pairs have a slot by their hash.  Only where several share one is a search needed.
    """
    slot = lambda x: (x.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)
    taken = slot(chosen)
    table, shared = np.zeros(1 << SLOT_BITS, dtype=np.int32), np.bincount(taken, minlength=1 << SLOT_BITS) > 1
    table[taken] = np.arange(len(chosen))
    own = slot(pairs)
    place = table[own]
    unsure = np.flatnonzero(shared[own])
    place[unsure] = np.minimum(np.searchsorted(chosen, pairs[unsure]), len(chosen) - 1)
    return place


class _Encoder:
    """Texts to ids; with ``by_word``, words are encoded one by one and remembered by their hash."""

    def __init__(self, tokenizer_file: str, by_word: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        if by_word:
            # A word of nothing but a to z is a single piece; looking for signs and accents in it takes as long as finding its ids.
            self.plain = Tokenizer.from_file(tokenizer_file)
            self.plain.normalizer = None
            self.plain.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        border = _encode_all(self.tokenizer, [BORDER])[0]
        self.border_id = border[0] if len(border) == 1 else None
        self.by_word, self.hasher = by_word, WordHasher(lower=True, marks=MARKS)
        self._forget()

    def _forget(self) -> None:
        """Word ``i`` has the ids from ``bounds[i]`` to ``bounds[i + 1]``; ``places`` finds it by its hash."""
        self.places: dict[int, int] = {}
        self.ids, self.bounds = np.zeros(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For some rows at a time: the first one, how many ids each row has, and the ids."""
        if self.by_word:
            data = text_buffers(texts)[1]
            for chunk in self.hasher.chunks(texts):
                yield chunk.first_row, *self._encode_words(chunk, data)
        else:
            for row, text in enumerate(texts):
                ids = np.array(_encode_all(self.tokenizer, [text.as_py() or ""])[0], dtype=np.uint32)
                yield row, np.array([len(ids)]), ids

    def _encode_each(self, tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after another, and how many each has.

        A call for every word costs more than its ids, so many are encoded as one text, with a sign between them that shows where each ends.
        """
        size = 1 if self.border_id is None else JOINED_WORDS
        groups = [words[i : i + size] for i in range(0, len(words), size)]
        ids, counts = [], []
        for group, found in zip(groups, _encode_all(tokenizer, [BORDER.join(group) for group in groups])):
            found = np.array(found, dtype=np.uint32)
            borders = np.flatnonzero(found == self.border_id) if len(group) > 1 else found[:0]
            if len(borders) != len(group) - 1:  # a word holds the sign itself
                lists = _encode_all(tokenizer, group)
                found, sizes = np.fromiter(chain.from_iterable(lists), dtype=np.uint32), np.fromiter(map(len, lists), dtype=np.int64)
            elif len(group) > 1:
                sizes = np.diff(borders, prepend=-1, append=len(found)) - 1
                found = np.delete(found, borders)
            else:
                sizes = np.array([len(found)])
            ids.append(found)
            counts.append(sizes)
        return np.concatenate(ids), np.concatenate(counts)

    def _encode_words(self, chunk: Words, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distinct, seen_at, which = np.unique(chunk.hashes, return_index=True, return_inverse=True)
        place = np.fromiter(map(self.places.get, distinct.tolist(), repeat(-1)), dtype=np.int64, count=len(distinct))
        new = np.flatnonzero(place < 0)
        if len(self.places) + len(new) > CACHED_WORDS:
            self._forget()
            new = np.arange(len(distinct))
        spans = zip(chunk.starts[seen_at[new]].tolist(), chunk.ends[seen_at[new]].tolist())
        words = [data[start:end].tobytes().decode() for start, end in spans]
        plain = np.fromiter((word.isascii() and word.isalpha() for word in words), dtype=bool, count=len(words))
        if plain.any():
            self._remember(distinct, place, new[plain], self.plain, [word.lower() for word, alone in zip(words, plain) if alone])
        if not plain.all():
            self._remember(distinct, place, new[~plain], self.tokenizer, [word for word, alone in zip(words, plain) if not alone])
        place = place[which]
        begins, sizes = self.bounds[place], self.bounds[place + 1] - self.bounds[place]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.repeat(begins - ends[:-1], sizes) + np.arange(ends[-1])]
        return np.diff(ends[chunk.bounds]), ids

    def _remember(self, distinct: np.ndarray, place: np.ndarray, new: np.ndarray, tokenizer, words: list[str]) -> None:
        """Encode ``words``, whose hashes are ``distinct[new]``, and set their places."""
        found, counts = self._encode_each(tokenizer, words)
        place[new] = np.arange(len(self.places), len(self.places) + len(new))
        self.places.update(zip(distinct[new].tolist(), place[new].tolist()))
        self.ids = np.concatenate((self.ids, found))
        self.bounds = np.concatenate((self.bounds, self.bounds[-1] + np.cumsum(counts)))


def _encode_all(tokenizer, texts: list[str]) -> list[list[int]]:
    return [found.ids for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@cache
def _encoder(tokenizer_file: str, by_word: bool) -> _Encoder:
    """One for each Python worker, so its later tasks find the words of earlier ones."""
    return _Encoder(tokenizer_file, by_word)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, by_word: bool = False) -> None:
    """Encode every whole text of ``docs(doc_id, text)`` and append ``end_id`` to each.

    A null text is encoded as an empty one.  Documents come in ascending doc_id order, null
    first, equal ids by text.  Set ``by_word`` for tokenizers that lower-case, take white space as
    nothing but a break, and take letters from a to z as one piece that never joins a following sign of
    ``MARKS``; results are the same and repeated words cost little.
    """
    ordered = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(
        partial(_shards, tokenizer_file=tokenizer_file, end_id=end_id, by_word=by_word), SHARD).write.parquet(path)


def _shards(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int, by_word: bool) -> Iterator[pa.RecordBatch]:
    encoder, part, shard = _encoder(tokenizer_file, by_word), TaskContext.get().partitionId(), 0
    first_symbol = max(encoder.size, end_id + 1)
    waiting, size = [], 0
    for batch in batches:
        for row, lengths, ids in encoder.encode(batch.column(1)):
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            waiting.append((batch.column(0).slice(row, len(lengths)), lengths + 1, ids))
            size += len(ids)
            if size >= SHARD_TOKENS:
                yield _shard_row(part, shard, waiting, first_symbol)
                waiting, size, shard = [], 0, shard + 1
    if waiting:
        yield _shard_row(part, shard, waiting, first_symbol)


def _shard_row(part: int, shard: int, documents: list[tuple[pa.Array, np.ndarray, np.ndarray]], first_symbol: int) -> pa.RecordBatch:
    doc_ids, lengths, ids = zip(*documents)
    grammar = build_grammar(np.concatenate(ids), first_symbol)
    width = 2 if first_symbol + len(grammar.rules) <= 1 << 16 else 4
    row = {
        "part": part, "shard": shard, "doc_ids": pa.concat_arrays(doc_ids), "lengths": np.concatenate(lengths), "first_symbol": first_symbol,
        "rules": grammar.rules.ravel(), "expansions": grammar.expansions, "symbol_bytes": width,
        "symbols": grammar.symbols.astype(f"<u{width}").tobytes(),
    }
    kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32()),
             pa.int32(), pa.binary()]
    return pa.RecordBatch.from_arrays(
        [list_column(v, np.array([0, len(v)]), k.value_type) if pa.types.is_list(k) else pa.array([v], type=k)
         for v, k in zip(row.values(), kinds)], names=list(row))


def read_shard(row: dict) -> Grammar:
    """The grammar stored in one row of a token file."""
    return Grammar(
        row["first_symbol"], np.array(row["rules"], dtype=np.int64).reshape(-1, 2), np.array(row["expansions"], dtype=np.int64),
        np.frombuffer(row["symbols"], dtype=f"<u{row['symbol_bytes']}"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` per document, decoded from the files below ``path``.

    ``start`` counts the ids of all documents before it; the checksum is the CRC-32 of the
    document's ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(SHARD).parquet(path)
    sizes = shards.select("part", "shard", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("size"))
    before = lambda w: F.coalesce(F.sum("size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size")).select("part", before(Window.orderBy("part")).alias("base"))
    starts = sizes.withColumn("inside", before(Window.partitionBy("part").orderBy("shard"))).join(parts, "part").select(
        "part", "shard", (F.col("base") + F.col("inside")).alias("base"))
    decoded = shards.mapInArrow(_decoded, "part int, shard int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return decoded.join(starts, ["part", "shard"]).select("doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids_crc32")


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            ids = read_shard(row).decode().astype("<u4")
            lengths = np.array(row["lengths"], dtype=np.int64)
            ends = np.cumsum(lengths)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(ends), row["part"], dtype=np.int32)), pa.array(np.full(len(ends), row["shard"], dtype=np.int32)),
                    pa.array(row["doc_ids"], type=pa.int64()), pa.array(ends - lengths), pa.array(lengths),
                    pa.array([zlib.crc32(ids[e - n : e].data) for e, n in zip(ends, lengths)], type=pa.int64()),
                ],
                names=["part", "shard", "doc_id", "start", "n_tokens", "ids_crc32"])


def tokenized(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` written as token files with the lower-case word vocabulary, and read back."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = new_run_dir(docs.sparkSession, "tokens")
    write_token_files(docs, path, os.path.join(folder, "word_bpe_49k.json"), end_id=2, by_word=True)
    return read_token_files(docs.sparkSession, path)


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, as read back from the token files."""
    return tokenized(read_table(spark, data_dir, "documents"))
