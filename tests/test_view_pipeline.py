"""The view pipeline against the row-by-row versions in tests/bruteforce.py,
over every record of the stored tables (clean scale and odd copy)."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gemlytics.operators.decode import decode_records
from gemlytics.operators.enrich import enrich_views, view_events
from gemlytics.plans import views
from gemlytics.plans.views import REPORTS, all_reports_long, long_to_report, report_counts
from gemlytics.sources.tables import read_table
from tests import bruteforce as bf


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    import os

    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, bf.load_records(path)


def _utc(t):
    if t is None:
        return None
    return t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t.astimezone(dt.timezone.utc)


def test_decode_matches_row_by_row(spark, dataset):
    path, rows = dataset
    got = {
        (r["partition"], r["offset"]): r
        for r in decode_records(read_table(spark, path, "view_records")).collect()
    }
    assert len(got) == len(rows)
    for row in rows:
        g = got[(row["partition"], row["offset"])].asDict(recursive=True)
        for field in bf.FIELDS:
            want = row["event"][field]
            have = g[field]
            if field == "option" and have is not None:
                have = [None if e is None else tuple(e[k] for k in bf.OPTION_FIELDS) for e in have]
            assert have == want, (row["partition"], row["offset"], field, have, want)


def test_labels_match_row_by_row(spark, dataset):
    path, rows = dataset
    got = {(r["partition"], r["offset"]): r for r in enrich_views(read_table(spark, path, "view_records")).collect()}
    for row in rows:
        g = got[(row["partition"], row["offset"])]
        lab = row["labels"]
        assert g["country"] == lab["country"], (row["event"]["current_url"], g["country"], lab["country"])
        assert g["browser"] == lab["browser"]
        assert g["os"] == lab["os"]
        assert _utc(g["time_stamp_convert"]) == lab["time"]
        for k in ("local_time_convert", "hour", "day", "month"):
            assert g[k] == lab[k], (k, g[k], lab[k])


def test_six_reports_match_row_by_row(spark, dataset):
    path, rows = dataset
    events = view_events(read_table(spark, path, "view_records"))
    for report in REPORTS:
        want = bf.report_counts(rows, report.table)
        df = report_counts(events, report)
        have = {tuple(r[k] for k in report.keys): r[report.count_column] for r in df.collect()}
        assert have == dict(want), report.table


def test_one_pass_reports_equal_separate_reports(spark, sf001):
    events = view_events(read_table(spark, sf001, "view_records"))
    long_rows = all_reports_long(events).cache()
    for report in REPORTS:
        a = Counter(tuple(r) for r in long_to_report(report, long_rows).collect())
        b = Counter(tuple(r) for r in report_counts(events, report).collect())
        assert a == b, report.table
    long_rows.unpersist()


def test_narrow_decode_equals_full_decode(spark, odd_dir):
    records = read_table(spark, odd_dir, "view_records")
    full = decode_records(records).select("partition", "offset", "product_id", "store_id", "time_stamp")
    narrow = decode_records(records, fields=["product_id", "store_id", "time_stamp"]).select(*full.columns)
    assert Counter(tuple(r) for r in full.collect()) == Counter(tuple(r) for r in narrow.collect())


def test_report_totals(spark, dataset):
    path, rows = dataset
    timed = sum(1 for r in rows if r["labels"]["time"] is not None)
    with_product = sum(1 for r in rows if r["labels"]["time"] is not None and r["event"]["product_id"] is not None)
    events = view_events(read_table(spark, path, "view_records"))
    totals = {r["report"]: r["v"] for r in all_reports_long(events).groupBy("report").agg(F.sum("views").alias("v")).collect()}
    for name in ("view_country_today", "view_referrer_today", "store_view_in_country", "browser_os_view_to_hour"):
        assert totals[name] == timed
    for name in ("view_product_today", "product_id_view_to_hour"):
        assert totals[name] == with_product


def test_hourly_fact_and_windows(spark, dataset):
    path, rows = dataset
    events = view_events(read_table(spark, path, "view_records"))
    fact = views.hourly_view_fact(events)
    assert [f.name for f in fact.schema.fields] == [
        "product_id", "store_id", "local_time_convert", "month", "day", "hour", "browser", "os", "country",
        "referrer", "time_window", "view_count", "time_stamp",
    ]
    bad = fact.where(
        (F.col("time_stamp") != F.col("time_window.start"))
        | (F.unix_seconds("time_window.end") - F.unix_seconds("time_window.start") != 3600)
        | (F.unix_seconds("time_window.start") % 3600 != 0)
    )
    assert bad.count() == 0
    timed = [r for r in rows if r["labels"]["time"] is not None]
    assert fact.agg(F.sum("view_count")).first()[0] == len(timed)
    want = {}
    for r in timed:
        t = r["labels"]["time"]
        start = t.replace(minute=0, second=0, microsecond=0)
        want[start] = want.get(start, 0) + 1
    have = {_utc(r["window_start"]): r["views"] for r in views.hourly_view_windows(events).collect()}
    assert have == want


def test_views_by_collection_hour(spark, dataset):
    path, rows = dataset
    want = Counter()
    for r in rows:
        lab = r["labels"]
        if lab["time"] is None:
            continue
        want[(r["event"]["collection"], lab["month"], lab["day"], lab["hour"], lab["local_time_convert"])] += 1
    got = {tuple(r[:5]): r["views"] for r in views.views_by_collection_hour(read_table(spark, path, "view_records")).collect()}
    assert got == dict(want)


def test_late_view_share_by_hour(spark, dataset):
    path, rows = dataset
    want = {}
    for r in rows:
        lab = r["labels"]
        if lab["time"] is None:
            continue
        arrival = _utc(r["timestamp"])
        key = (lab["local_time_convert"], lab["hour"])
        views_, late = want.get(key, (0, 0))
        want[key] = (views_ + 1, late + (1 if arrival - lab["time"] > dt.timedelta(minutes=10) else 0))
    got = {(r[0], r[1]): (r["views"], r["late_views"]) for r in views.late_view_share_by_hour(read_table(spark, path, "view_records")).collect()}
    assert got == want


def test_store_conversion_funnel(spark, dataset):
    from gemlytics.plans.funnel import store_conversion_funnel

    path, rows = dataset
    stages = {}
    for r in rows:
        ev, lab = r["event"], r["labels"]
        if ev["device_id"] is None or lab["time"] is None:
            continue
        key = (ev["store_id"], lab["local_time_convert"])
        flags = stages.setdefault(key, {}).setdefault(ev["device_id"], set())
        flags.add(ev["collection"])
    want = {}
    for key, devices in stages.items():
        viewed = sum(1 for f in devices.values() if "product_page_view" in f)
        added = sum(1 for f in devices.values() if "cart_add" in f)
        checked = sum(1 for f in devices.values() if "checkout_step" in f)
        full = sum(1 for f in devices.values() if {"product_page_view", "cart_add", "checkout_step"} <= f)
        want[key] = (len(devices), viewed, added, checked, full)
    got = {(r[0], r[1]): tuple(r[2:]) for r in store_conversion_funnel(read_table(spark, path, "view_records")).collect()}
    assert got == want


def test_option_value_popularity(spark, dataset):
    path, rows = dataset
    want = Counter()
    for r in rows:
        if r["labels"]["time"] is None or r["event"]["option"] is None:
            continue
        for entry in r["event"]["option"]:
            if entry is not None:
                want[(entry[0], entry[2])] += 1
    got = {(r[0], r[1]): r[2] for r in views.option_value_popularity(read_table(spark, path, "view_records")).collect()}
    assert got == dict(want)


def test_referrer_host_daily(spark, dataset):
    path, rows = dataset
    want = Counter()
    for r in rows:
        if r["labels"]["time"] is None:
            continue
        want[(bf.host(r["event"]["referrer_url"]), r["labels"]["local_time_convert"])] += 1
    got = {(r[0], r[1]): r[2] for r in views.referrer_host_daily(read_table(spark, path, "view_records")).collect()}
    assert got == dict(want)


def test_store_hourly_peak(spark, dataset):
    folder, rows = dataset
    counts = Counter()
    for r in rows:
        e = bf.flat(r)
        if e["time"] is not None:
            t = e["time"]
            counts[e["store_id"], t.isoweekday(), t.hour] += 1
    want = {}
    for (store, weekday, hour), views_ in counts.items():
        want[store] = min(want.get(store, (0, 0, 0)), (-views_, weekday, hour))
    got = views.store_hourly_peak_job(spark, folder).collect()
    assert {r.store_id: (-r.views, r.weekday, r.hour) for r in got} == want
