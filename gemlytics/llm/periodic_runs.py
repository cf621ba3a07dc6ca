"""Runs: stretches of a text in which the same few words come again and again.

A run has a smallest period, counted in words, and holds it at least four times.
Comparing every word with all earlier ones would find runs, but takes quadratic
time.  Instead a hash picks a few places at each scale 4, 8, 16 ... by looking at
the words around them only, so equal surroundings are picked alike.  Within a run
of a period from ``scale`` up to twice that, some place is picked in every period,
and the distance to the next place with equal surroundings is the period.
Where a text repeats with a period of up to three words, places would lie dense; such
regions are found by comparing neighbours directly, and no scale picks places there.

Texts of a batch are searched together, with a word between them that occurs only there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemlytics.llm.wordhash import WordHasher, mix64, text_buffers

LEAST_REPEATS = 4  # a run of fewer repeats may have no two picked places at its period
DIRECT_PERIODS = 3
_ODD = np.uint64(0xC2B2AE3D27D4EB4F)
_NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


def periodic_runs(docs: DataFrame, min_words: int = 6, min_repeats: int = LEAST_REPEATS) -> DataFrame:
    """``doc_id, n_words, runs, text`` for every row of ``docs(doc_id, text)``; other columns are left out.

    ``runs`` lists every longest stretch of words with a smallest period ``period`` and at least
    ``min_words`` words and ``min_repeats`` periods, by start, then period.  ``text`` is what is left when each
    run keeps its first period only, joined by single spaces.  A null text has no words and
    an empty ``text``; rows with a null or repeated doc_id are treated like any other.
    """
    if min_repeats < LEAST_REPEATS:
        raise ValueError(f"runs are found from {LEAST_REPEATS} repeats on, not {min_repeats}")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        partial(_search, min_words=min_words, min_repeats=min_repeats),
        "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, text string")


def _search(batches: Iterator[pa.RecordBatch], min_words: int, min_repeats: int) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        offsets, data = text_buffers(batch.column(1))
        for chunk in hasher.chunks(batch.column(1)):
            sizes = np.diff(chunk.bounds)
            # Text i starts i places later here than in the chunk, as a border follows every text.
            borders = chunk.bounds[1:] + np.arange(chunk.rows)
            words = np.insert(chunk.hashes, chunk.bounds[1:], mix64(np.arange(1, chunk.rows + 1, dtype=np.uint64) * _ODD))
            start, length, period = find_runs(words, min_words, min_repeats, int(sizes.max(initial=0)))
            row = np.searchsorted(borders, start)
            start = start - chunk.bounds[row] - row
            runs: list[list[dict]] = [[] for _ in range(chunk.rows)]
            for r, *run in zip(row.tolist(), start.tolist(), length.tolist(), period.tolist()):
                runs[r].append(dict(zip(("start", "length", "period"), run)))
            texts = []
            for i, own in enumerate(runs, chunk.first_row):
                split = data[offsets[i] : offsets[i + 1]].tobytes().split()
                for first, last in reversed(_dropped(own)):
                    del split[first:last]
                texts.append(b" ".join(split))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(chunk.first_row, chunk.rows), pa.array(sizes, type=pa.int64()),
                 pa.array(runs, type=pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))),
                 pa.array(texts, type=pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "runs", "text"])


def _dropped(runs: list[dict]) -> list[list[int]]:
    """Ranges of words that repeat an earlier period of their run, without overlaps."""
    merged: list[list[int]] = []
    for first, last in sorted((r["start"] + r["period"], r["start"] + r["length"]) for r in runs):
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    return merged


def find_runs(words: np.ndarray, min_words: int, min_repeats: int, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run of ``words`` (unsigned 64-bit), by start, then period; no run is over ``longest`` words."""
    found = [np.zeros((0, 3), dtype=np.int64)]
    reach = []  # for each direct period, how far it holds from every word on
    for period in range(1, DIRECT_PERIODS + 1):
        starts, stops = _stretches(words[period:] == words[:-period])
        reach.append(_reach(starts, stops, period, len(words)))
        runs = np.stack((starts, stops - starts + period, np.full(len(starts), period)), axis=1)
        runs = runs[runs[:, 1] >= max(min_words, min_repeats * period)]
        # One and the same word has the period one only.
        alike = np.all([words[runs[:, 0]] == words[runs[:, 0] + i] for i in range(1, period)], axis=0) if period > 1 else np.zeros(len(runs), dtype=bool)
        found.append(runs[~alike])
    hashes, scale = words, 1
    while min_repeats * scale <= longest:
        if scale > DIRECT_PERIODS:
            found.append(_runs_at(scale, words, hashes, reach, min_words, min_repeats))
        if len(hashes) <= scale:
            break
        hashes, scale = _doubled(hashes, scale), 2 * scale
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))].T


def _doubled(hashes: np.ndarray, size: int) -> np.ndarray:
    """From hashes of all windows of ``size`` words, those of twice the size."""
    return mix64(hashes[:-size] * _ODD + hashes[size:])


def _stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(same.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def _reach(starts: np.ndarray, stops: np.ndarray, period: int, size: int) -> np.ndarray:
    reach = np.zeros(size, dtype=np.int64)
    long = stops - starts > 1
    starts, lengths = starts[long], (stops - starts)[long]
    inside = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    reach[inside] = np.repeat(starts + lengths, lengths) - inside + period
    return reach


def _runs_at(scale: int, words: np.ndarray, hashes: np.ndarray, reach: list[np.ndarray], min_words: int, min_repeats: int) -> np.ndarray:
    """Runs with a period from ``scale`` up to twice that; ``hashes`` has one for each window of ``scale`` words."""
    if len(hashes) <= scale:
        return np.zeros((0, 3), dtype=np.int64)
    weights = mix64(hashes ^ _ODD)
    for period in range(1, min(DIRECT_PERIODS, scale // 3) + 1):
        weights[reach[period - 1][: len(weights)] >= scale] = _NEVER
    # A place is picked if its window, or the one a scale later, is the lightest of all from the one to the other.
    least, span = weights, 1
    while span < scale + 1:
        step = min(span, scale + 1 - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    picked = np.flatnonzero(((weights[: len(least)] == least) | (weights[scale:] == least)) & (least != _NEVER))
    around = _doubled(hashes, scale)
    picked = picked[picked < len(around)]
    around = around[picked]
    order = np.argsort(around, kind="stable")
    here, following = picked[order[:-1]], picked[order[1:]]
    period = following - here
    fits = (around[order[:-1]] == around[order[1:]]) & (period >= scale) & (period < 2 * scale)
    here, period = here[fits], period[fits]
    # Places of one run follow closely on each other; one of them is enough.
    order = np.lexsort((here, period))
    here, period = here[order], period[order]
    opens = np.ones(len(here), dtype=bool)
    opens[1:] = (np.diff(period) != 0) | (np.diff(here) > 2 * scale)
    runs = [(*_stretch(words, at, p), p) for at, p in zip(here[opens].tolist(), period[opens].tolist())]
    runs = [r for r in runs if r[1] >= max(min_words, min_repeats * r[2])]
    return np.array(runs, dtype=np.int64).reshape(-1, 3)


def _stretch(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """Start and length of the longest stretch with this period around a place in it."""
    last, first, step = at, at, 64
    while last + period < len(words):
        differs = np.flatnonzero(words[last : last + step][: len(words) - period - last] != words[last + period : last + period + step])
        if len(differs):
            last += int(differs[0])
            break
        last, step = min(last + step, len(words) - period), 2 * step
    step = 64
    while first > 0:
        low = max(0, first - step)
        differs = np.flatnonzero(words[low:first] != words[low + period : first + period])
        if len(differs):
            first = low + int(differs[-1]) + 1
            break
        first, step = low, 2 * step
    return first, last - first + period


def run_digests(docs: DataFrame) -> DataFrame:
    """What ``periodic_runs`` finds in each text, in numbers and checksums.

    ``start, length, period`` and ``exponent_milli`` (thousandths of length by period, rounded down) are those of
    the run with the most repeats; of equal ones the first, then that of the smaller period.  They are
    null without a run.  ``runs_sha256`` is taken over a line ``start,length,period`` per run, ``collapsed_sha256``
    over the words that are left.
    """
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    most = F.aggregate("runs", none, lambda best, run: F.when(best.isNull() | more(run, best), run).otherwise(best))
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    found = periodic_runs(docs).withColumn("most", most)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))
