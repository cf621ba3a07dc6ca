"""Hashing the words of many texts at once.

A task receives Arrow batches of texts.  Splitting them into Python strings
would cost a Python object per word, so words are found and hashed directly on
the UTF-8 bytes with numpy: a word's hash is a polynomial over random byte
codes, read off two running sums.  Hashes are 64 bits wide and depend only on
the word's bytes, so they agree between tasks, executors and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

# Words are runs of bytes other than the space and the control characters
# tab to carriage return.
SPACE_BYTES = (0x20, *range(0x09, 0x0E))

_ODD = np.uint64(0x9E3779B97F4A7C15)
_GOLDEN = int(_ODD)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers, so that close inputs spread out."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of an odd base and of its inverse, modulo 2**64, as far as asked for."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES + 1)
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))


_BYTE_POWERS = _Powers(_GOLDEN)
_WORD_POWERS = _Powers(0xC2B2AE3D27D4EB4F)


def _range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """A hash of ``codes[start:end]`` for each range, equal for equal content."""
    powers.reach(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * powers.up[: len(codes)], out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * powers.down[starts])


@dataclass
class Words:
    """Word hashes of consecutive rows; row ``i`` owns ``hashes[bounds[i]:bounds[i + 1]]``."""

    first_row: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray | None = None  # where the words begin and end in the column's bytes
    ends: np.ndarray | None = None

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``length`` words within a row, and the bounds of each row's runs."""
        counts = np.maximum(np.diff(self.bounds) - length + 1, 0)
        bounds = np.concatenate(([0], np.cumsum(counts)))
        starts = np.arange(bounds[-1]) + np.repeat(self.bounds[:-1] - bounds[:-1], counts)
        return _range_hashes(self.hashes, starts, starts + length, _WORD_POWERS), bounds

    def whole(self) -> np.ndarray:
        """One hash per row, over all of its words."""
        return _range_hashes(self.hashes, self.bounds[:-1], self.bounds[1:], _WORD_POWERS)


class WordHasher:
    """Finds and hashes words; ``lower`` treats A-Z as a-z, and a byte of ``marks`` right after one of them starts a new word."""

    def __init__(self, lower: bool = False, marks: bytes = b""):
        codes = mix64(np.arange(1, 257, dtype=np.uint64) * _ODD)
        if lower:
            codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
        self.codes = codes
        self.inside = np.ones(256, dtype=bool)
        self.inside[list(SPACE_BYTES)] = False
        self.letter, self.mark = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
        self.letter[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
        self.mark[list(marks)] = True

    def chunks(self, texts: pa.Array) -> Iterator[Words]:
        """Words of every row in order, about a megabyte of text at a time (a longer row is one chunk)."""
        offsets, data = text_buffers(texts)
        row = 0
        while row < len(texts):
            stop = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
            stop = min(max(stop, row + 1), len(texts))
            yield self._hash(row, offsets[row : stop + 1], data)
            row = stop

    def _hash(self, row: int, offsets: np.ndarray, data: np.ndarray) -> Words:
        text = data[offsets[0] : offsets[-1]]
        edges = offsets - offsets[0]
        inside = np.zeros(len(text) + 2, dtype=bool)
        inside[1:-1] = self.inside[text]
        starts = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        if self.mark.any():
            apart = self.letter[text[:-1]] & self.mark[text[1:]]
            starts[1:] |= apart
            ends[:-1] |= apart
        # A word never runs on into the next row.
        first, last = edges[:-1][np.diff(edges) > 0], edges[1:][np.diff(edges) > 0] - 1
        starts[first] = inside[first + 1]
        ends[last] = inside[last + 1]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        hashes = _range_hashes(self.codes[text], starts, ends, _BYTE_POWERS)
        return Words(row, np.searchsorted(starts, edges), hashes, starts + offsets[0], ends + offsets[0])


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets of each row and the bytes themselves; a null row is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if offsets is None or len(texts) == 0:
        return np.zeros(len(texts) + 1, dtype=np.int64), np.zeros(0, dtype=np.uint8)
    offsets = np.frombuffer(offsets, dtype=width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return offsets, data


def list_column(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, type=pa.int32()), pa.array(values, type=kind))
