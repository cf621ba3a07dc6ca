"""Shopper identities, erasure, survey associations and ranks against plain-Python versions."""

import math
import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from gemlytics.operators.ranking import count_below
from gemlytics.plans import shoppers
from gemlytics.sources.tables import read_table
from tests import bruteforce as bf


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, bf.load_records(path)


def test_shopper_identities(spark, dataset):
    path, rows = dataset
    parent, records = {}, Counter()

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for r in rows:
        own = [(kind, r["event"][kind]) for kind in shoppers.IDENTIFIERS if r["event"][kind]]
        records.update(own)
        for x in own:
            parent.setdefault(x, x)
            low, high = sorted((root(own[0]), root(x)), key=lambda n: (n[0], n[1].encode()))
            parent[high] = low
    want = {(kind, text, ":".join(root((kind, text))), n) for (kind, text), n in records.items()}
    got = [tuple(r) for r in shoppers.shopper_identities_job(spark, path).collect()]
    assert len(got) == len(want) and set(got) == want


def test_erasure_leaves_no_payload(spark, dataset, scratch):
    path, rows = dataset
    emails = sorted({r["event"]["email_address"] for r in rows if r["event"]["email_address"]})[::7]
    asked = [r["event"] for r in rows if r["event"]["email_address"] in emails]
    known = {kind: {e[kind] for e in asked} - {None, ""} for kind in shoppers.IDENTIFIERS}
    want = {}
    for r in rows:
        gone = any(r["event"][kind] in known[kind] for kind in shoppers.IDENTIFIERS)
        unreadable = r["value"] and all(v is None for v in r["event"].values())
        want[r["partition"], r["offset"]] = ("erased", None) if gone else ("unreadable" if unreadable else "kept", r["value"])
    read_table(spark, path, "view_records").write.parquet(scratch)
    requests = spark.createDataFrame([(e,) for e in [*emails, None, ""]], "email_address string")
    for outcome in ("erased", "kept"):  # done again, it changes no value
        got = {(r.partition, r.offset): (r.outcome, r.value and bytes(r.value)) for r in shoppers.erase_from_archive(spark, scratch, requests).collect()}
        assert {k: v[1] for k, v in got.items()} == {k: v[1] for k, v in want.items()}
        assert outcome == "kept" or got == want
    stored = pq.read_table(scratch.removeprefix("file:")).to_pylist()
    assert {(r["partition"], r["offset"]): r["value"] for r in stored} == {k: v[1] for k, v in want.items()}


def test_outcomes_of_odd_payloads(spark):
    # Payloads made up for the test.
    values = [b'{"email_address":"a"}', b"{bad", b"{}", b"", None, b'{"device_id":"d"}', b'{"email_address":"a","device_id":"d"}', b'{"user_id_db":"d"}', b'{"email_address":""}']
    records = spark.createDataFrame(list(enumerate(values)), "offset long, value binary")
    got = {r.offset: r.outcome for r in shoppers.erased(records, spark.createDataFrame([("a",), ("a",)], "email_address string")).collect()}
    assert [got[i] for i in range(9)] == ["erased", "unreadable", "kept", "kept", "kept", "erased", "erased", "kept", "kept"]


def test_count_below(spark):
    rng = random.Random(1)
    values = [rng.choice([rng.randint(0, 50), rng.randint(0, 5000)]) for _ in range(3000)]
    got = [tuple(r) for r in count_below(spark.createDataFrame([(v,) for v in values], "v int"), "v").collect()]
    assert sorted(got) == [(v, sum(x < v for x in values)) for v in sorted(set(values))]
