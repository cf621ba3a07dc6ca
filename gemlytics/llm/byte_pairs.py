"""Byte-level BPE: whole texts to token ids and back, with the ranks of a public vocabulary.

Merging pairs one by one is slow on long words.  Here an Aho-Corasick automaton
finds the longest token at every byte of a word, and tokens are laid one after
another.  Two neighbours are accepted only if merging would have left them
apart, which their own merges tell; where nothing fits, the last token is taken
back for a shorter one.  No place is given up twice, so a word takes time in
proportion to its length, and the ids are those that merging gives.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemlytics.sources.tables import read_table

# The split pattern that belongs to the vocabulary: contractions, words, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART_CHARS = 1 << 18  # characters of a text that are split into words at a time
REMEMBERED_WORDS = 200_000
REMEMBERED_CHARS = 40  # longer words are rare and not kept
REMEMBERED_PAIRS = 1_000_000


class BytePairs:
    """The tokens of a rank table.  A token's rank is its id; lower ranks are merged first, equal ones from the left."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.texts = {rank: text for text, rank in ranks.items()}
        self.parts: dict[int, tuple[int, int]] = {}  # the two tokens whose merge makes a token
        self.merged: dict[tuple[int, int], int] = {}
        self.known: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for rank, text in sorted(self.texts.items()):
            if len(text) == 1 or self._find_parts(rank, text):
                # The automaton takes strings, so each byte becomes the character with its number.
                self.automaton.add_word(text.decode("latin-1"), (rank, len(text)))
        self.automaton.make_automaton()
        self.shorter = {rank: self._prefix(text) for rank, text in self.texts.items()}

    def _reachable(self, text: bytes) -> int | None:
        rank = self.ranks.get(text)
        return rank if len(text) == 1 or rank in self.parts else None

    def _find_parts(self, rank: int, text: bytes) -> bool:
        """False for a token that merging never makes; it can only stand for a whole word."""
        for cut in range(1, len(text)):
            left, right = self._reachable(text[:cut]), self._reachable(text[cut:])
            if left is not None and right is not None and self._stay_apart(left, right):
                self.parts[rank] = left, right
                self.merged[left, right] = rank
                return True
        return False

    def _prefix(self, text: bytes) -> int | None:
        return next((rank for end in range(len(text) - 1, 0, -1) if (rank := self._reachable(text[:end])) is not None), None)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two tokens gives just these two.

        Their merges are undone, the latest first.  Whenever the parts that then touch could
        merge with each other earlier than the merge just undone, merging would have done that.
        """
        before = float("inf")
        while True:
            across = self.merged.get((left, right))
            if across is not None and across < before:
                return False
            if left > right and left in self.parts:
                before, left = left, self.parts[left][1]
            elif right in self.parts:
                # Of equal merges the left one comes first, and a merge across the border lies left of this one.
                before, right = right + 1, self.parts[right][0]
            elif left in self.parts:
                before, left = left, self.parts[left][1]
            else:
                return True

    def _fit(self, left: int, right: int) -> bool:
        fit = self.known.get((left, right))
        if fit is None:
            if len(self.known) >= REMEMBERED_PAIRS:
                self.known.clear()
            fit = self.known[left, right] = self._stay_apart(left, right)
        return fit

    def encode(self, word: bytes) -> list[int]:
        """The ids of one word, as merging its bytes gives them."""
        if (whole := self.ranks.get(word)) is not None:
            return [whole]
        longest = array("i", [0]) * len(word)
        for end, (rank, size) in self.automaton.iter(word.decode("latin-1")):
            longest[end + 1 - size] = rank  # ends come in order, so the longest is written last
        ids: list[int] = []
        given_up, at = bytearray(len(word) + 1), 0
        token: int | None = longest[0] if word else None
        while at < len(word):
            end = at + len(self.texts[token])
            if not given_up[end] and (not ids or self._fit(ids[-1], token)):
                ids.append(token)
                at, token = end, longest[end] if end < len(word) else None
            elif self.shorter[token] is not None:
                token = self.shorter[token]
            else:
                given_up[at] = 1
                token = ids.pop()
                at -= len(self.texts[token])
        return ids


class _Words(dict):
    """Words and their ids as little-endian unsigned 32-bit integers, encoded when first asked for."""

    def __init__(self, pairs: BytePairs):
        super().__init__()
        self.pairs = pairs

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.pairs.encode(word.encode()), dtype="<u4").tobytes()
        if len(word) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids


@cache
def _words(rank_file: str) -> _Words:
    """One for each Python worker."""
    with open(rank_file, "rb") as lines:
        return _Words(BytePairs({base64.b64decode(text): int(rank) for text, rank in map(bytes.split, lines)}))


def parts_of(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, cut before white space that follows something else, where no word goes on."""
    start, cut = 0, regex.compile(r"(?<=\S)\s")
    while len(text) - start > size and (found := cut.search(text, start + size)):
        yield text[start : found.start()]
        start = found.start()
    yield text[start:]


def encoded(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` for every row of ``docs(doc_id, text)``; the other columns are left out.

    ``ids`` holds the text's token ids as little-endian unsigned 32-bit integers
    (``numpy.frombuffer(ids, "<u4")``).  The whole text is ordinary text; no special token is
    read or added.  A null text is encoded as an empty one, which has no ids.  Rows with a null or repeated
    doc_id are encoded like any other.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        partial(_encode, rank_file=rank_file), "doc_id long, n_tokens long, ids binary")


def _encode(batches: Iterator[pa.RecordBatch], rank_file: str) -> Iterator[pa.RecordBatch]:
    word_ids, split = _words(rank_file).__getitem__, regex.compile(PATTERN).findall
    for batch in batches:
        for rows in _slices(batch):
            ids = [b"".join(b"".join(map(word_ids, split(part))) for part in parts_of(text.as_py() or "")) for text in rows.column(1)]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([len(i) // 4 for i in ids], type=pa.int64()), pa.array(ids, type=pa.binary())],
                names=["doc_id", "n_tokens", "ids"])


def decoded(tokens: DataFrame, rank_file: str) -> DataFrame:
    """``tokens`` (with ``ids`` as ``encoded`` gives them) as ``doc_id, n_tokens, ids, content``; ``content`` holds the text's bytes."""
    return tokens.select("doc_id", "n_tokens", "ids").mapInArrow(
        partial(_decode, rank_file=rank_file), "doc_id long, n_tokens long, ids binary, content binary")


def _decode(batches: Iterator[pa.RecordBatch], rank_file: str) -> Iterator[pa.RecordBatch]:
    text_of = _words(rank_file).pairs.texts.__getitem__
    for batch in batches:
        for rows in _slices(batch):
            contents = [b"".join(map(text_of, np.frombuffer(ids.as_py(), dtype="<u4").tolist())) for ids in rows.column(2)]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(contents, type=pa.binary())], names=["doc_id", "n_tokens", "ids", "content"])


def _slices(batch: pa.RecordBatch, size: int = 256) -> Iterator[pa.RecordBatch]:
    """A few rows at a time, so that results do not pile up."""
    return (batch.slice(row, size) for row in range(0, batch.num_rows, size))


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: checksums of each text's ids, and of what they decode to."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return decoded(encoded(docs, rank_file), rank_file).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("content", 256).alias("decoded_sha256"))


def token_digests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and checksum of every document's byte-level token ids, and the checksum of the text they decode to."""
    return token_digests(read_table(spark, data_dir, "documents"))
