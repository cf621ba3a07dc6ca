"""Open carts and the view forecast against plain-Python versions, over stored tables and rows made up for the test."""

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gemlytics.functions.events import RECORD_SCHEMA
from gemlytics.operators.decode import decode_records
from gemlytics.plans.forecast import store_view_forecast
from gemlytics.sources.tables import read_table
from gemlytics.streaming import carts
from gemlytics.streaming.carts import open_carts_job, read_open_carts, start_open_carts
from tests import bruteforce as bf

HOUR = dt.timedelta(hours=1)


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def utc(t):
    return t and t.astimezone(dt.timezone.utc)


def carts_of(records: list[dict]) -> dict:
    emails = {(r["partition"], r["offset"]): r["event"]["email_address"] for r in records}
    devices = defaultdict(list)
    for r in bf.clean_rows(records):
        if r["device_id"]:
            devices[r["device_id"]].append(r)
    out = {}
    for device, rows in devices.items():
        paid = max((r["event_time"] for r in rows if r["collection"] == "checkout_step"), default=None)
        added = [r for r in rows if r["collection"] == "cart_add" and (paid is None or r["event_time"] > paid)]
        given = [(r["event_time"], r["partition"], r["offset"], emails[r["partition"], r["offset"]]) for r in rows if emails[r["partition"], r["offset"]]]
        if added:
            times = [r["event_time"] for r in added]
            products = sorted({r["product_id"] for r in added if r["product_id"]}, key=str.encode)
            out[device] = (max(given)[3] if given else None, len(added), min(times), max(times), products)
    return out


def found(carts) -> dict:
    rows = carts.collect()
    out = {r[0]: (r[1], r[2], utc(r[3]), utc(r[4]), r[5]) for r in rows}
    assert len(out) == len(rows)
    return out


def test_open_carts(spark, data_dir):
    want = carts_of(bf.load_records(data_dir))
    assert want and found(open_carts_job(spark, data_dir)) == want


def test_carts_stay_current_over_batches_and_restarts(spark, scratch):
    # Made-up events: (batch, _id, device, collection, event second, arrival second, e-mail).
    events = [
        (0, "a", "d1", "cart_add", 100, 200, "x@example.com"), (0, "b", "d2", "cart_add", 100, 210, None), (0, "c", "d3", "cart_add", 100, 220, None),
        (1, "a", "d1", "cart_add", 100, 300, None),  # sent again
        (1, "d", "d2", "checkout_step", 100, 310, None), (1, "e", "d1", "view", 150, 320, "y@example.com"),
        (2, "c", "d4", "cart_add", 90, 150, None),  # the first delivery of c comes last, and was on another device
        (2, "d", "d2", "view", 100, 160, None),  # so was no checkout
        (2, None, "", "cart_add", 100, 400, None), (2, None, "d1", "cart_add", 170, 410, None),
    ]
    rows = [(b, None, json.dumps({"_id": i, "device_id": d, "collection": c, "time_stamp": t, "email_address": e, "product_id": " p1 "}).encode(),
             "product_views", 0, n, dt.datetime.fromtimestamp(at, dt.timezone.utc), 0) for n, (b, i, d, c, t, at, e) in enumerate(events)]
    source = {"format": "parquet", "path": f"{scratch}/in"}
    expected = [{"d1": 1, "d2": 1, "d3": 1}, {"d1": 1, "d3": 1}, {"d1": 2, "d2": 1, "d4": 1}]
    for batch, want in enumerate(expected):
        spark.createDataFrame([r[1:] for r in rows if r[0] == batch], RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(source["path"])
        start_open_carts(spark, source, f"{scratch}/out", f"{scratch}/checkpoint", {"availableNow": True}).awaitTermination()
        got = found(read_open_carts(spark, f"{scratch}/out"))
        assert {d: cart[1] for d, cart in got.items()} == want
    assert got["d1"][0] == "y@example.com" and got["d1"][4] == ["p1"]
    assert read_open_carts(spark, f"{scratch}/nothing").count() == 0


def test_batches_and_log_files_stay_few(spark, scratch, monkeypatch):
    # Events made up for the test, in more files than there may be batches.
    monkeypatch.setattr(carts, "new_run_dir", lambda spark, label: f"{scratch}/run")
    monkeypatch.setattr(carts, "files_per_trigger", lambda spark: 2)
    value = F.to_json(F.struct(F.col("id").cast("string").alias("_id"), F.concat(F.lit("d"), F.col("id") % 50).alias("device_id"),
                               F.lit("cart_add").alias("collection"), (F.col("id") + 100).alias("time_stamp")))
    records = spark.range(0, 400, 1, 40).select(
        F.lit(None).cast("binary").alias("key"), value.cast("binary").alias("value"), F.lit("product_views").alias("topic"),
        F.lit(0).alias("partition"), F.col("id").alias("offset"), F.timestamp_seconds("id").alias("timestamp"), F.lit(0).alias("timestampType"))
    records.write.parquet(f"{scratch}/data/view_records.parquet")
    assert {d: cart[1] for d, cart in found(open_carts_job(spark, f"{scratch}/data")).items()} == {f"d{i}": 8 for i in range(50)}
    files = Counter(os.path.dirname(f) for f in spark.read.parquet(f"{scratch}/run/log").inputFiles())
    assert 1 < len(files) <= carts.BACKLOG_BATCHES and max(files.values()) <= 2


def test_forecast(spark, data_dir):
    views, last_day = Counter(), dt.date.min
    for r in bf.load_records(data_dir):
        if (t := r["labels"]["time"]) is not None:
            views[r["event"]["store_id"], t.replace(minute=0, second=0)] += 1
            arrived = r["timestamp"] if r["timestamp"].tzinfo else r["timestamp"].replace(tzinfo=dt.timezone.utc)
            if t <= arrived:
                last_day = max(last_day, t.date())
    start = dt.datetime.combine(last_day, dt.time(), dt.timezone.utc)
    stores = {s for s, t in views if t < start}
    records = read_table(spark, data_dir, "view_records")
    got = {(r.store_id, utc(r.hour_start)): r for r in store_view_forecast(records).collect()}
    assert set(got) == {(s, start + h * HOUR) for s in stores for h in range(192)}
    ours = repeated = 0
    for (store, hour), r in got.items():
        assert r.expected_views >= 0
        if hour < start + 24 * HOUR:
            assert r.views == views[store, hour]
            ours += abs(r.expected_views - r.views)
            repeated += abs(views[store, hour - 24 * HOUR] - r.views)
        else:
            assert r.views is None
    assert ours < repeated
    # With three times the views on the last day, its forecast stays the same.
    timed = decode_records(records, keep=records.columns, fields=["time_stamp"])
    copies = F.when(F.col("time_stamp").between(int(start.timestamp()), int(start.timestamp()) + 86_399), 3).otherwise(1)
    busy = timed.select(*records.columns, F.explode(F.array_repeat(F.lit(0), copies))).drop("col")
    again = {(r.store_id, utc(r.hour_start)): r for r in store_view_forecast(busy).where("views is not null").collect()}
    assert all(r.expected_views == got[k].expected_views and r.views == 3 * got[k].views for k, r in again.items())


def test_forecast_of_no_records(spark):
    assert store_view_forecast(spark.createDataFrame([], RECORD_SCHEMA)).count() == 0
