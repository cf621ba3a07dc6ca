"""Removal of repeated passages against a plain window table (texts made up for the test)."""

import hashlib
import random

import pytest

from gemlytics.llm import repeated_passages
from gemlytics.llm.repeated_passages import SuffixAutomaton, without_repetitions, without_repetitions_job


def plain(rows, window):
    first, out = {}, {}
    for doc_id, text in sorted(rows):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            if first.setdefault(tuple(words[i : i + window]), (doc_id, i)) != (doc_id, i):
                gone.update(range(i, i + window))
        left = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out[doc_id] = (len(words), len(gone), hashlib.sha256(left).hexdigest())
    return out


@pytest.mark.parametrize(("window", "pieces"), [(20, 256), (20, 7), (5, 50)])
def test_matches_a_plain_window_table(spark, monkeypatch, window, pieces):
    monkeypatch.setattr(repeated_passages, "SHARD_PIECES", pieces)
    monkeypatch.setattr(repeated_passages, "SEGMENT", 40)
    rng = random.Random(window)
    some = lambda n, words=2000: [f"w{rng.randrange(words)}" for _ in range(n)]
    passages = [some(rng.choice([10, 19, 20, 21, 60, 200])) for _ in range(15)]
    texts = []
    for i in range(150):
        text = some(rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            passage = list(rng.choice(passages))
            if rng.random() < 0.5 and passage:
                passage[rng.randrange(len(passage))] = "edited"
            text += passage + some(rng.randint(0, 5))
        texts.append(rng.choice([" ", "\n", "\t "]).join(text))
    texts += ["la " * 100, "a b " * 50, "a b c " * 40, texts[3], texts[3], "", None, " ", "é" * 5, " ".join(some(3000, 3))]
    rows = list(zip(rng.sample(range(-50, 5000), len(texts)), texts))
    got = without_repetitions(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == plain(rows, window)
    assert all(hashlib.sha256(r.text.encode()).hexdigest() == r.kept_sha256 for r in got)


def test_first_occurrences_in_the_automaton():
    rng = random.Random(0)
    texts = [[rng.randrange(3) for _ in range(60)] for _ in range(5)]
    automaton = SuffixAutomaton()
    for i, words in enumerate(texts):
        automaton.add(words, (i,), 0)
    runs = {}
    for i, words in enumerate(texts):
        gone = set()
        for at in range(len(words) - 5):
            if runs.setdefault(tuple(words[at : at + 6]), (i, at)) != (i, at):
                gone.update(range(at, at + 6))
        assert {w for start, stop in automaton.earlier(words, (i,), 0, 6) for w in range(start, stop)} == gone


def test_odd_rows_and_the_data_folder(spark, sf0001):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in without_repetitions(docs).collect())
    assert got == [(0, 0), (1, 0), (1, 0), (2, 30)]
    assert without_repetitions(docs.limit(0)).count() == 0
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    assert {r.doc_id: tuple(r)[1:] for r in without_repetitions_job(spark, sf0001).collect()} == plain(rows, 20)
