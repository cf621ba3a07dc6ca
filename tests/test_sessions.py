"""Sessions against a per-device sort in plain Python."""

import random
from collections import Counter

from pyspark.sql import functions as F

from gemlytics.plans.sessions import device_events, device_sessions
from gemlytics.sources.tables import read_table
from tests import bruteforce as bf


def _python_sessions(pairs, gap):
    by_device = {}
    for device, ts in pairs:
        by_device.setdefault(device, []).append(ts)
    out = Counter()
    for device, stamps in by_device.items():
        stamps.sort()
        start = prev = stamps[0]
        n = 1
        for ts in stamps[1:]:
            if ts - prev > gap:
                out[(device, start, prev, n)] += 1
                start, n = ts, 0
            prev = ts
            n += 1
        out[(device, start, prev, n)] += 1
    return out


def _spark_sessions(df):
    rows = df.select("device_id", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "events",
                     "duration_seconds").collect()
    assert all(r[4] == r[2] - r[1] for r in rows)
    return Counter((r[0], r[1], r[2], r[3]) for r in rows)


def test_sessions_cross_hour_boundaries(spark):
    # Made-up devices: one event every 20 minutes for a day (one long session across hours),
    # a bot-like device with many events, and gaps exactly at and just over the limit.
    rnd = random.Random(7)
    pairs = [("steady", 1_700_000_000 + i * 1200) for i in range(72)]
    pairs += [("bot", 1_700_000_000 + rnd.randrange(0, 86400)) for _ in range(3000)]
    pairs += [("edge", 1_700_003_000), ("edge", 1_700_004_800), ("edge", 1_700_006_601), ("edge", 1_700_006_601)]
    pairs += [("lone", 1_700_000_000)]
    df = spark.createDataFrame(pairs, "device_id string, ts bigint")
    for chunk in (3600, 600, 86400):
        assert _spark_sessions(device_sessions(df, 1800, chunk)) == _python_sessions(pairs, 1800), chunk


def test_sessions_on_stored_records(spark, sf001):
    rows = bf.load_records(sf001)
    pairs = [(r["event"]["device_id"], r["event"]["time_stamp"]) for r in rows
             if r["event"]["device_id"] is not None and r["labels"]["time"] is not None]
    got = _spark_sessions(device_sessions(device_events(read_table(spark, sf001, "view_records"))))
    assert got == _python_sessions(pairs, 1800)
