"""Source targets and whole-document rounding, on sizes made up for the test."""

import random

import pytest

from gemlytics.llm import mixing
from gemlytics.llm.mixing import mix_sources, mixed_documents, source_targets


def test_targets_share_by_weight_and_reshare_the_excess():
    assert source_targets({"a": 100, "b": 100, None: 100}, (1, 2, 3), 3) == {"a": 50.0, "b": 100.0, None: 150.0}
    # c may take 30 at most; the rest goes to a and b by 1 : 2.
    assert source_targets({"a": 500, "b": 500, "c": 10}, (1, 2, 3), 3) == pytest.approx({"c": 30.0, "a": 980 / 3, "b": 1960 / 3})
    assert source_targets({"a": 0}, (1, 2, 3), 3) == {"a": 0.0}
    assert source_targets({}, (1, 2, 3), 3) == {}


def made_up_docs(spark, n=3000):
    rng = random.Random(3)
    rows = [(i, " ".join("w" * 1 for _ in range(rng.choice([0, 1, 5, 40, 300]))), rng.choice(["a", "b", "é", "z", "zz", None]))
            for i in range(n)]
    rows += [(5, None, "a"), (None, "one two", "b"), (None, "one two", "b"), (7, "x", None), (7, "x", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_sources_end_within_one_document_of_their_target(spark, monkeypatch):
    monkeypatch.setattr(mixing, "DOCS_PER_LEAF", 100)
    monkeypatch.setattr(mixing, "LEAVES_PER_NODE", 4)
    docs = made_up_docs(spark)
    rows = mix_sources(docs).collect()
    assert sum(r.n_rows for r in rows) == docs.count()
    taken = {}
    for r in rows:
        assert 0 <= r.copies <= 3
        total, target = taken.get(r.source, (0, r.target))
        taken[r.source] = (total + r.copies * r.size * r.n_rows, target)
    assert len(taken) == 6
    for total, target in taken.values():
        assert abs(total - target) <= 300
    again = mix_sources(docs.repartition(13)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_mixed_documents_repeat_rows(spark):
    docs = made_up_docs(spark, 200).withColumnRenamed("source", "source")
    mix = {(r.doc_id, r.source, r.size): r.copies * r.n_rows for r in mix_sources(docs).collect()}
    got = mixed_documents(docs)
    assert got.columns == docs.columns
    assert got.count() == sum(mix.values())
    assert mixed_documents(docs.limit(0)).count() == 0
