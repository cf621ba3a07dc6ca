"""Analyses of the cleaned events against plain-Python versions, over stored tables and rows made up for the test."""

import datetime as dt
import json
import os
import random
from collections import defaultdict
from itertools import combinations
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from gemlytics.operators.asof import latest_up_to
from gemlytics.plans import cleaning, recommendations, referrals
from gemlytics.sources.tables import read_table
from tests import bruteforce as bf


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, bf.clean_rows(bf.load_records(path))


def utc(t):
    return t and t.astimezone(dt.timezone.utc)


def row_of(r) -> tuple:
    return tuple(utc(v) if isinstance(v, dt.datetime) else v for v in r)


def test_clean_events(spark, dataset, scratch):
    path, rows = dataset
    want = sorted((tuple(r[c] for c in cleaning.CLEAN_COLUMNS) for r in rows), key=lambda r: r[:2])
    for _ in range(2):  # the second time replaces the table
        got = cleaning.clean_view_events_job(spark, path, scratch)
        assert got.columns == cleaning.CLEAN_COLUMNS
        assert sorted(map(row_of, got.collect()), key=lambda r: r[:2]) == want
    dates = {r.event_date for r in spark.read.parquet(scratch).select("event_date").distinct().collect()}
    assert dates == {r["event_time"].date() for r in rows}


def test_prices(spark):
    texts = ["1.234,56", "1234.56", "1,234", "1.2", " 12 ", "12\n", "", " ", None, "1..2", ".5", "5.", "1.234.567", "1,2,3", "€5", "-1", "٣", "1.234", "12.345,6", "0,00"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(cleaning.parse_price(F.col("t"))).collect()
    assert [r[0] for r in got] == [bf.price(t) for t in texts]
    assert [r[0] for r in got[:5]] == [1234.56, 1234.56, 1234.0, 1.2, 12.0]


def referrers(rows: list[dict]) -> list[tuple]:
    def site(url):
        try:
            return urlsplit(url or "").netloc.lower()
        except ValueError:
            return ""

    place = lambda r: (r["event_time"], r["partition"], r["offset"])
    orders, sent = {}, defaultdict(list)
    for r in rows:
        if r["order_id"]:
            orders[r["order_id"]] = min(orders.get(r["order_id"], r), r, key=place)
        if site(r["referrer_url"]) not in ("", site(r["current_url"])):
            sent[r["device_id"]].append(r)
    out = []
    for order_id, o in orders.items():
        before = [r for r in sent[o["device_id"]] if r["event_time"] <= o["event_time"]] if o["device_id"] else []
        last = max(before, key=place, default=None)
        out.append((order_id, o["device_id"], o["event_time"], o["price"], o["currency"],
                    last and site(last["referrer_url"]), last and last["event_time"]))
    return sorted(out)


def test_order_referrers(spark, dataset):
    path, rows = dataset
    want = referrers(rows)
    assert sorted(map(row_of, referrals.order_referrers_job(spark, path).collect())) == want
    assert any(r[5] for r in want)


def test_latest_event_up_to_a_moment(spark):
    rng = random.Random(1)
    key = lambda: rng.choice(["busy"] * 6 + ["b", "c", None])
    events = [(key(), rng.randint(-500, 500), rng.randint(0, 9)) for _ in range(400)] + [("b", None, 1)]
    asked = [(key(), rng.randint(-600, 600)) for _ in range(300)] + [("new", 3), ("b", None)]
    want = set()
    for k, t in asked:
        found = [(at, e) for name, at, e in events if k is not None and name == k and None not in (t, at) and at <= t]
        if found:
            want.add((k, t, max(found)[1]))
    frames = spark.createDataFrame(asked, "key string, ts long"), spark.createDataFrame(events, "key string, ts long, event int")
    for chunk in (1, 7, 100, 10_000):
        got = [tuple(r) for r in latest_up_to(*frames, chunk).collect()]
        assert len(got) == len(want) and set(got) == want


def together(viewed: set[tuple], top: int = 10) -> list[tuple]:
    devices, products = defaultdict(set), defaultdict(set)
    for device, product in viewed:
        devices[product].add(device)
        products[device].add(product)
    counts = defaultdict(int)
    for own in products.values():
        for a, b in combinations(sorted(own), 2):
            counts[a, b] += 1
    related = defaultdict(list)
    for (a, b), n in counts.items():
        if n >= 2:
            share = n / (len(devices[a]) + len(devices[b]) - n)
            related[a].append((-share, -n, b.encode(), b))
            related[b].append((-share, -n, a.encode(), a))
    return sorted((p, r[3], -r[1], -r[0], i) for p, found in related.items() for i, r in enumerate(sorted(found)[:top], 1))


def test_products_viewed_together(spark, dataset):
    path, rows = dataset
    viewed = {(r["device_id"], r["product_id"]) for r in rows if r["collection"] == "product_page_view" and r["product_id"] and r["device_id"]}
    want = together(viewed)
    assert want and sorted(tuple(r) for r in recommendations.products_viewed_together_job(spark, path).collect()) == want


def test_a_device_that_views_everything(spark):
    rng = random.Random(2)
    viewed = {("bot", f"p{i}") for i in range(300)} | {(f"d{rng.randint(0, 60)}", f"p{rng.randint(0, 400)}") for _ in range(900)}
    counts = defaultdict(int)
    products = defaultdict(set)
    for device, product in viewed:
        products[device].add(product)
    for own in products.values():
        for pair in combinations(sorted(own), 2):
            counts[pair] += 1
    frame = spark.createDataFrame(sorted(viewed), "device_id string, product_id string")
    for size in (1000, 40, 7):
        got = recommendations.shared_devices(frame, 2, size).collect()
        assert {(r.a, r.b): r.devices for r in got} == {p: n for p, n in counts.items() if n >= 2} and len({(r.a, r.b) for r in got}) == len(got)


def test_repeated_deliveries_and_missing_ids(spark):
    # Events made up for the test: one delivered three times, two without an id.
    event = lambda **fields: json.dumps({"time_stamp": 1_700_000_000, **fields}).encode()
    at = lambda s: dt.datetime(2024, 1, 1, 0, 0, s)
    rows = [(0, 5, at(2), event(_id="a", price="2")), (1, 1, at(1), event(_id="a", price="1,5")), (0, 9, at(1), event(_id="a", price="1")),
            (0, 1, at(3), event(currency="€")), (0, 2, at(3), event(currency="")), (0, 3, at(0), b'{"_id":"a"}')]
    got = cleaning.clean_events(spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, value binary")).collect()
    assert sorted((r["partition"], r["offset"], r["_id"], r["price"], r["currency"]) for r in got) == [
        (0, 1, None, None, "EUR"), (0, 2, None, None, None), (0, 9, "a", 1.0, None)]
