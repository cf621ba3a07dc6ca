"""Runs of repeated words against a comparison of all words (texts made up for the test)."""

import hashlib
import random

import numpy as np
import pytest

from gemlytics.llm.periodic_runs import find_runs, periodic_runs, run_digests


def every_run(words: list, min_words: int = 6, min_repeats: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, period), by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            if stop > start and length >= max(min_words, min_repeats * period):
                found.setdefault((start, length), period)  # smaller periods come first
            start = max(stop, start) + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def made_up(rng: random.Random) -> list[str]:
    words: list[str] = []
    for _ in range(rng.randint(1, 6)):
        letters = "abcd"[: rng.randint(1, 4)]
        phrase = [rng.choice(letters) for _ in range(rng.choice([1, 2, 3, 4, 5, 7, 8, 9, 15, 16, 17, 31, 33]))]
        words += (phrase * 7)[: rng.randint(1, 6 * len(phrase))]
        words += [rng.choice("abcdefgh") for _ in range(rng.randint(0, 5))]
    return words


def test_every_run_is_found():
    rng = random.Random(1)
    for _ in range(1500):
        words = made_up(rng)
        codes = np.array([ord(w) * 0x9E3779B97F4A7C15 % (1 << 64) for w in words], dtype=np.uint64)
        got = list(zip(*(x.tolist() for x in find_runs(codes, 6, 4, len(words)))))
        assert got == every_run(words), words


def test_highly_periodic_parts_of_longer_periods():
    # Periods that themselves consist of repeats, where the places to compare are few.
    rng = random.Random(2)
    for _ in range(400):
        small = [rng.choice("ab") for _ in range(rng.randint(1, 6))]
        phrase = small * rng.randint(2, 30) + [rng.choice("abc")] * rng.randint(0, 3)
        words = [*rng.choices("ab", k=rng.randint(0, 4)), *(phrase * 5)[: 4 * len(phrase) + rng.randint(-2, 3)], *rng.choices("ab", k=rng.randint(0, 4))]
        codes = np.array([ord(w) * 0x9E3779B97F4A7C15 % (1 << 64) for w in words], dtype=np.uint64)
        assert list(zip(*(x.tolist() for x in find_runs(codes, 6, 4, len(words))))) == every_run(words), words


def expected(doc_id: int | None, text: str | None) -> tuple:
    words = (text or "").encode().split()
    runs = every_run(words)
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    most = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
    sha = lambda b: hashlib.sha256(b).hexdigest()
    return (doc_id, len(runs), *(most or (None,) * 3), 1000 * most[1] // most[2] if most else None,
            sha("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()), sha(b" ".join(w for i, w in enumerate(words) if i not in gone)))


def test_digests_of_odd_rows(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice([" ", "\n", " \t", "\x0b"]).join(made_up(rng)), 1) for i in range(300)]
    rows += [(-1, None, 1), (-2, "", 1), (-3, " \n", 1), (-4, "é " * 9000 + "x", None), (None, "a b " * 8, 1), (0, rows[0][1], 1), (-5, "a\xa0a " * 5, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int").repartition(4)
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted((tuple(r) for r in run_digests(docs).collect()), key=key) == sorted((expected(d, t) for d, t, _ in rows), key=key)
    assert run_digests(docs.limit(0)).count() == 0


def test_a_run_keeps_its_first_period(spark):
    text = "start la la la la la la end one two one two one two one two one"
    row = periodic_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.text == "start la end one two" and row.n_words == 17
    assert [tuple(r) for r in row.runs] == [(1, 6, 1), (8, 9, 2)]
    with pytest.raises(ValueError):
        periodic_runs(spark.createDataFrame([(1, text)], "doc_id long, text string"), min_repeats=3)
