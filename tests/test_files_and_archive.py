"""File imports, the archive audit and pseudonyms (rows made up for the test)."""

import datetime as dt
import hashlib
import hmac
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from gemlytics.operators.decode import decode_records
from gemlytics.plans.archive_audit import offset_runs
from gemlytics.plans.flight_files import load_flight_outcomes
from gemlytics.plans.pseudonyms import SHOPPER_FIELDS, pseudonymize_view_events_job
from gemlytics.plans.punctuality import arrival_delay
from gemlytics.sources.tables import read_checked_csv, read_table


def test_runs_of_offsets_across_ranges(spark):
    rng = random.Random(1)
    start = dt.datetime(2024, 1, 1)
    rows, want = [], set()
    for partition in range(40):
        kept = sorted(o for o in range(200) if rng.random() < [0.3, 0.9, 0.99, 1.0][partition % 4])
        runs = []
        for o in kept:
            copies = rng.choice([1, 1, 1, 2])
            rows += [("t", partition, o, start + dt.timedelta(seconds=o))] * copies
            if runs and runs[-1][1] == o - 1:
                runs[-1][1:] = [o, runs[-1][2] + copies]
            else:
                runs.append([o, o, copies])
        last = None
        for first, end, n in runs:
            want.add(("t", partition, first, end, n, first - last - 1 if last is not None else 0, *(start + dt.timedelta(seconds=s) for s in (first, end))))
            last = end
    frame = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp").repartition(3)
    for size in (1, 7, 50, 1_000_000):
        got = [tuple(r) for r in offset_runs(frame, size).collect()]
        assert len(got) == len(want) and set(got) == want, size


def test_csv_rows_that_do_not_fit_are_set_aside(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,n,text\n1,2,"a\nb ""c"""\n2,,\n3,1,""\nx,1,y\n4,1\n5,1,z,extra\n6,-1,"low"\n7,1, \\ \n')
    schema = StructType([StructField("id", LongType()), StructField("n", LongType()), StructField("text", StringType())])
    rows, bad = read_checked_csv(spark, str(tmp_path), schema, F.col("n").isNull() | (F.col("n") > 0))
    assert sorted(tuple(r) for r in rows.collect()) == [(1, 2, 'a\nb "c"'), (2, None, None), (3, 1, ""), (7, 1, " \\ ")]
    assert sorted(r[0].strip() for r in bad.collect()) == ["4,1", "5,1,z,extra", "6,-1,low", "x,1,y"]
    assert bad.count() == 4 and rows.select("text").count() == 4


@pytest.mark.parametrize("mask", [None, lambda text: text[::-1] + "!"])
def test_pseudonyms(spark, odd_dir, mask):
    events = decode_records(read_table(spark, odd_dir, "view_records"))
    known = mask or (lambda text: hmac.new(b"demo-key", text.encode(), hashlib.sha256).hexdigest())
    key = lambda r: (r["partition"], r["offset"], str(r))
    want = []
    for r in events.collect():
        row = r.asDict()
        row |= {f: known(row[f]) if row[f] else row[f] for f in SHOPPER_FIELDS}
        want.append(row)
    got = pseudonymize_view_events_job(spark, odd_dir, mask)
    assert got.columns == events.columns
    assert sorted((r.asDict() for r in got.collect()), key=key) == sorted(want, key=key)


def test_flight_reports_from_many_files(spark, tmp_path):
    routes, status = tmp_path / "routes", tmp_path / "status"
    for folder, lines in ((routes, ['{"id":1,"FL_DATE":"1/2/2000","OP_CARRIER":"AA","ORIGIN":"X","DEST":"Y","more":1}', '{"id":2}', '{"id":3}', '{"id":4}']),
                          (status, ['{"id":1,"CANCELLED":1}', '{"id":1,"CANCELLED":1}', '{"id":1,"CANCELLED":null}', '{"id":2,"CANCELLED":0}', '{"id":2,"CANCELLED":1}', '{"id":3}', '{"id":9,"CANCELLED":1}'])):
        folder.mkdir()
        for i, line in enumerate(lines):
            (folder / f"part{i}.json").write_text(line + "\n")
        (folder / "notes.txt").write_text("not json")
    got = load_flight_outcomes(spark, f"{routes}/part*.json", f"{status}/part*.json").collect()
    assert sorted((r.id, r.reports, r.CANCELLED, r.conflict) for r in got) == [(1, 3, 1, False), (2, 2, None, True), (3, 1, None, False), (4, 0, None, False)]
    assert next(r for r in got if r.id == 1).FL_DATE == "1/2/2000"


def test_delays_across_midnight(spark):
    times = [(10, 2350, 20), (2350, 10, -20), (2400, 2355, 5), (1200, 0, -720), (1159, 0, 719), (905, 905, 0), (960, 900, None), (2401, 900, None), (-5, 900, None), (None, 900, None)]
    got = spark.createDataFrame([t[:2] for t in times], "a long, s long").select(arrival_delay(F.col("a"), F.col("s"))).collect()
    assert [r[0] for r in got] == [t[2] for t in times]
