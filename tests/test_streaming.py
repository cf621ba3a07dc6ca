"""Streaming jobs replayed over several micro-batches, restarted and re-run."""

import shutil
import time
from collections import Counter

from pyspark.sql import functions as F

from gemlytics.operators.decode import decode_records
from gemlytics.operators.enrich import view_events
from gemlytics.plans.view_reports import read_reports_long
from gemlytics.plans.views import REPORTS_BY_TABLE, all_reports_long, report_counts
from gemlytics.plans.words import batch_word_counts, running_word_counts
from gemlytics.sinks.reports import ParquetReportStore
from gemlytics.sources.tables import read_table
from gemlytics.streaming import views as sv
from gemlytics.streaming import words as sw
from gemlytics.streaming.replay import run_available_now


def _stage_slices(spark, df, path, n, start=0, modulus=None):
    """Write ``n`` slices (offset residues ``start``..``start+n-1``) as separate single-file appends."""
    modulus = modulus or n
    for i in range(start, start + n):
        df.where(F.pmod(F.col("offset"), F.lit(modulus)) == i).coalesce(1).write.mode("append").parquet(path)
        time.sleep(0.05)


def _long_counter(df):
    return Counter(tuple(r) for r in df.collect())


def _config(scratch, source_path):
    return {
        "source": {"format": "parquet", "path": source_path, "options": {"maxFilesPerTrigger": "1"}},
        "sink": {"kind": "parquet", "path": f"{scratch}/reports"},
        "checkpoint": f"{scratch}/checkpoint",
        "trigger": {"availableNow": True},
    }


def test_report_stream_sums_equal_batch_and_survive_restart(spark, sf001, scratch):
    records = read_table(spark, sf001, "view_records")
    source = f"{scratch}/source"
    _stage_slices(spark, records, source, 2, 0, 4)
    sv.run_report_stream(spark, _config(scratch, source))
    store = ParquetReportStore(spark, f"{scratch}/reports")
    batches = store.read("view_country_today").select("batch_id").distinct().count()
    assert batches == 2
    # New records arrive; the restarted stream resumes from its checkpoint.
    _stage_slices(spark, records, source, 2, 2, 4)
    sv.run_report_stream(spark, _config(scratch, source))
    assert store.read("view_country_today").select("batch_id").distinct().count() == 4
    got = _long_counter(read_reports_long(store, summed=True))
    want = _long_counter(all_reports_long(view_events(records)))
    assert got == want


def test_replayed_batch_replaces_its_rows(spark, sf001, scratch):
    records = read_table(spark, sf001, "view_records")
    store = ParquetReportStore(spark, scratch)
    writer = sv.report_batch_writer(store)
    batch = view_events(records)
    writer(batch, 0)
    writer(batch, 0)
    got = _long_counter(read_reports_long(store, summed=True))
    assert got == _long_counter(all_reports_long(batch))


def test_totals_upsert_is_idempotent(spark, sf001, scratch):
    events = view_events(read_table(spark, sf001, "view_records"))
    report = REPORTS_BY_TABLE["view_product_today"]
    parts = [events.where(F.col("day") % 3 == i) for i in range(3)]
    path = f"{scratch}/totals"
    sv.merge_into_totals(spark, report_counts(parts[0], report), path, 0)
    sv.merge_into_totals(spark, report_counts(parts[1], report), path, 1)
    sv.merge_into_totals(spark, report_counts(parts[1], report), path, 1)
    sv.merge_into_totals(spark, report_counts(parts[2].union(parts[0]), report), path, 2)
    got = Counter(tuple(r) for r in sv.read_totals(spark, path).collect())
    doubled = report_counts(events.union(parts[0]), report)
    want = Counter(tuple(r) for r in doubled.collect())
    assert got == want


def test_totals_survive_a_stop_while_a_date_is_replaced(spark, scratch):
    path = f"{scratch}/totals"
    schema = "product_id string, month int, day int, hour int, local_time_convert string, view_product_today long"
    counts = spark.createDataFrame([("p", 5, 4, 1, "2026-05-04", 2), ("q", 5, 5, 1, "2026-05-05", 1)], schema)
    totals = lambda: sorted((r.product_id, r.view_product_today) for r in sv.read_totals(spark, path).collect())
    for batch in (0, 1):
        sv.merge_into_totals(spark, counts, path, batch)
    # Replacing a date first removes its older version; here the writer stops right after that.
    oldest = sv._read_totals_table(spark, path).orderBy("applied_batch").first()
    shutil.rmtree(f"{path}/local_time_convert=2026-05-04/slot={oldest.slot}")
    assert totals() == [("p", 4), ("q", 2)]
    sv.merge_into_totals(spark, counts, path, 2)
    assert totals() == [("p", 6), ("q", 3)]


def test_report_stream_without_products(spark, scratch):
    # Made-up records: one view without a product, one payload that is no JSON.
    rows = [(b'{"time_stamp":1777909084,"store_id":"1"}',), (b"{bad",)]
    spark.createDataFrame(rows, "value binary").write.parquet(f"{scratch}/source")
    conf = {"source": {"format": "parquet", "path": f"{scratch}/source"}, "sink": {"kind": "parquet", "path": f"{scratch}/reports"},
            "checkpoint": f"{scratch}/ck", "trigger": {"availableNow": True}}
    sv.run_report_stream(spark, conf)
    got = read_reports_long(ParquetReportStore(spark, f"{scratch}/reports"), summed=True).collect()
    assert sorted(r.report for r in got) == ["browser_os_view_to_hour", "store_view_in_country", "view_country_today", "view_referrer_today"]
    assert all(r.views == 1 for r in got)


def test_view_count_upsert_stream(spark, sf001, scratch):
    records = read_table(spark, sf001, "view_records")
    source = f"{scratch}/source"
    _stage_slices(spark, records, source, 3)
    src = {"format": "parquet", "path": source, "options": {"maxFilesPerTrigger": "1"}}
    run_available_now(lambda: sv.start_view_count_upsert(spark, src, f"{scratch}/totals", f"{scratch}/ck",
                                                         {"availableNow": True}))
    got = Counter(tuple(r) for r in sv.read_totals(spark, f"{scratch}/totals").collect())
    want = Counter(tuple(r) for r in report_counts(view_events(records), REPORTS_BY_TABLE["view_product_today"]).collect())
    assert got == want


def test_decode_stream_emits_every_record(spark, sf001, scratch):
    records = read_table(spark, sf001, "view_records")
    source = f"{scratch}/source"
    _stage_slices(spark, records, source, 2)
    src = {"format": "parquet", "path": source, "options": {"maxFilesPerTrigger": "1"}}
    run_available_now(lambda: sv.start_decode_stream(spark, src, f"{scratch}/out", f"{scratch}/ck",
                                                     {"availableNow": True}))
    got = spark.read.parquet(f"{scratch}/out")
    want = decode_records(records, keep=[])
    assert got.columns == want.columns
    key = ["_id", "time_stamp", "user_agent", "product_id"]
    assert Counter(tuple(r) for r in got.select(*key).collect()) == Counter(tuple(r) for r in want.select(*key).collect())


def test_running_streams_equal_batch_counts(spark, sf0001):
    outputs = sw.run_running_counts(spark, sf0001, list(sw.RUNNING_QUERIES))
    lines = read_table(spark, sf0001, "text_lines")
    counts = running_word_counts(lines)
    for name, select in sw.RUNNING_QUERIES.items():
        assert Counter(map(tuple, outputs[name].collect())) == Counter(map(tuple, select(counts).collect())), name


def test_per_batch_stream_restarts_counts_each_batch(spark, sf0001):
    got = sw.batch_word_count_stream_job(spark, sf0001)
    counts = batch_word_counts(read_table(spark, sf0001, "text_lines"))
    for name, condition in sw.BATCH_OUTPUTS.items():
        mine = got.where(F.col("output") == name).drop("output")
        assert Counter(map(tuple, mine.collect())) == Counter(map(tuple, counts.where(condition()).collect())), name


def test_batch_counts_do_not_carry_state(spark):
    # Two batches of the same line: per batch 1 and 1, running 2.
    lines = spark.createDataFrame([(1, 0, "aa"), (2, 1, "aa")], "line_id bigint, batch_no int, value string")
    per_batch = sorted(tuple(r) for r in batch_word_counts(lines).collect())
    assert per_batch == [(0, "aa", 1), (1, "aa", 1)]
    assert [tuple(r) for r in running_word_counts(lines).collect()] == [("aa", 2)]


def test_watermark_drops_rows_behind_it(spark, scratch):
    # Made-up records: an on-time event, one 3 hours late after the watermark moved on.
    def rec(offset, event_s, arrival_s):
        value = ('{"time_stamp":%d}' % event_s).encode()
        return (None, value, "product_views", 0, offset, arrival_s, 0)

    base = 1_777_900_000 - 1_777_900_000 % 3600
    first = [rec(1, base + 60, base + 70), rec(2, base + 4 * 3600, base + 4 * 3600 + 5)]
    second = [rec(3, base + 120, base + 4 * 3600 + 30), rec(4, base + 5 * 3600, base + 5 * 3600 + 1)]
    schema = "key binary, value binary, topic string, partition int, offset bigint, ts bigint, timestampType int"
    source = f"{scratch}/source"
    for rows in (first, second):
        df = spark.createDataFrame(rows, schema).withColumn("timestamp", F.timestamp_seconds("ts")).drop("ts")
        df.coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(df.schema).parquet(source)
        run_available_now(
            lambda: sv.watermarked_hourly_counts(sv.timed_arrivals(stream)).writeStream.outputMode("append").format("parquet")
            .option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/ck")
            .trigger(availableNow=True).start()
        )
    got = {r["window_start"].timestamp(): r["views"] for r in spark.read.parquet(f"{scratch}/out").collect()}
    # The first hour is final with one view: its late event arrived after the
    # watermark had passed and was dropped.  Later hours are still open.
    assert got == {float(base): 1}


def test_bounded_word_summary_over_batches(spark, sf001, scratch):
    from gemlytics.operators.heavy_hitters import tracked_items_for

    lines = read_table(spark, sf001, "text_lines")
    writer = sw.summary_batch_writer(spark, f"{scratch}/summary", tracked_items_for(20, 0.01))
    batches = [lines.where(F.col("batch_no") % 3 == i) for i in range(3)]
    for batch_id, batch in enumerate(batches):
        writer(batch, batch_id)
    writer(batches[2], 2)  # a replayed batch must not count twice
    stored = spark.read.parquet(f"{scratch}/summary")
    assert stored.groupBy("version").count().agg(F.max("count")).first()[0] == 1
    exact = {r["word"]: r["count"] for r in running_word_counts(lines).collect()}
    n = sum(exact.values())
    c20 = sorted(exact.values(), reverse=True)[19]
    got = {r["word"]: r["approx_count"] for r in sw.top_of_summary(spark, f"{scratch}/summary", 20).collect()}
    assert len(got) == 20
    for word, approx in got.items():
        assert abs(approx - exact[word]) <= 0.01 * n
        assert exact[word] >= c20 - 0.02 * n
    for word, count in exact.items():
        if count > c20 + 0.02 * n:
            assert word in got


def test_approx_top_words_stream_job(spark, sf001):
    lines = read_table(spark, sf001, "text_lines")
    exact = {r["word"]: r["count"] for r in running_word_counts(lines).collect()}
    n = sum(exact.values())
    got = {r["word"]: r["approx_count"] for r in sw.approx_top_words_stream_job(spark, sf001).collect()}
    assert len(got) == 20
    for word, approx in got.items():
        assert abs(approx - exact[word]) <= 0.001 * n


def test_running_queries_resume_without_recounting(spark, sf0001, scratch):
    from gemlytics.sources.streams import read_line_stream

    lines = read_table(spark, sf0001, "text_lines")
    source = f"{scratch}/source"
    for part in (lines.where(F.col("batch_no") < 6), lines.where(F.col("batch_no") >= 6)):
        part.coalesce(1).write.mode("append").parquet(source)
        stream = read_line_stream(spark, "parquet", {}, source)
        queries = sw.start_running_queries(stream, f"{scratch}/out", f"{scratch}/ck", {"availableNow": True})
        sw.await_any(spark, queries)
    counts = running_word_counts(lines)
    for name, select in sw.RUNNING_QUERIES.items():
        got = Counter(map(tuple, spark.read.parquet(f"{scratch}/out/{name}").collect()))
        assert got == Counter(map(tuple, select(counts).collect())), name


def test_report_stream_and_rebuild_into_jdbc_tables(spark, sf0001, scratch):
    from gemlytics.plans.view_reports import rebuild_reports
    from gemlytics.sinks.reports import report_store

    # An in-process Derby database, visible only to this JVM.
    sink = {"kind": "jdbc", "url": "jdbc:derby:memory:stream_reports;create=true",
            "driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    records = read_table(spark, sf0001, "view_records")
    source = f"{scratch}/source"
    _stage_slices(spark, records, source, 2)
    conf = {"source": {"format": "parquet", "path": source, "options": {"maxFilesPerTrigger": "1"}},
            "sink": sink, "checkpoint": f"{scratch}/ck", "trigger": {"availableNow": True}}
    sv.run_report_stream(spark, conf)
    store = report_store(spark, sink)
    want = _long_counter(all_reports_long(view_events(records)))
    assert _long_counter(read_reports_long(store, summed=True)) == want
    rebuild_reports(view_events(records), store)
    assert _long_counter(read_reports_long(store)) == want


def test_write_error_fails_the_stream_without_overwriting(spark, sf0001, scratch):
    import pytest

    records = read_table(spark, sf0001, "view_records")
    source = f"{scratch}/source"
    _stage_slices(spark, records, source, 2)
    sv.run_report_stream(spark, _config(scratch, source))
    store = ParquetReportStore(spark, f"{scratch}/reports")
    before = _long_counter(read_reports_long(store))

    class FailingStore(ParquetReportStore):
        def replace_batch(self, table, df, batch_id):
            raise OSError("report database unavailable")  # made-up failure for the test

    original = sv.report_store
    sv.report_store = lambda spark_, conf: FailingStore(spark_, conf["path"])
    try:
        conf = _config(scratch, source)
        conf["checkpoint"] = f"{scratch}/checkpoint-second-run"
        with pytest.raises(Exception):
            sv.run_report_stream(spark, conf)
    finally:
        sv.report_store = original
    assert _long_counter(read_reports_long(store)) == before


def test_report_stream_over_a_table_folder_in_waves(spark, sf001, scratch):
    from gemlytics.sources.streams import files_per_trigger

    records = read_table(spark, sf001, "view_records")
    data_dir = f"{scratch}/data"
    # The table stored as a folder of ten files, as a production export would be.
    records.repartition(10).write.parquet(f"{data_dir}/view_records.parquet")
    conf = sv._replay_config(spark, data_dir, f"{scratch}/run")
    sv.run_report_stream(spark, conf)
    store = ParquetReportStore(spark, conf["sink"]["path"])
    waves = -(-10 // files_per_trigger(spark))
    assert store.read("view_country_today").select("batch_id").distinct().count() == waves
    got = _long_counter(read_reports_long(store, summed=True))
    assert got == _long_counter(all_reports_long(view_events(records)))


def test_watermarked_replay_only_drops_rows(spark, sf0001):
    from gemlytics.plans.views import hourly_view_windows

    got = {r["window_start"]: r["views"] for r in sv.watermarked_hourly_views_job(spark, sf0001).collect()}
    full = {r["window_start"]: r["views"]
            for r in hourly_view_windows(view_events(read_table(spark, sf0001, "view_records"))).collect()}
    assert got
    for start, views in got.items():
        assert 0 < views <= full[start]


def test_events_with_clocks_ahead_are_counted_apart(spark, scratch):
    # Made-up records: day one, a clock a week ahead, a late event, an event that stays in an open window.
    base = 1_777_852_800
    times = [(base + 60, base + 70), (base + 7 * 86400, base + 80), (base + 90_000, base + 90_001), (base + 120, base + 180_000),
             (base + 180_000, base + 180_001)]
    rows = [(('{"time_stamp":%d}' % event).encode(), i, arrival) for i, (event, arrival) in enumerate(times)]
    records = spark.createDataFrame(rows, "value binary, offset long, arrival long").withColumn("timestamp", F.timestamp_seconds("arrival"))
    records.write.parquet(f"{scratch}/view_records.parquet")
    found = {(r["window_start"].timestamp(), r["views"], r["clock_ahead"]) for r in sv.watermarked_hourly_views_job(spark, scratch).collect()}
    ahead = (float(base + 7 * 86400), 1, True)
    # The late event may still meet its window in the batch that closes it, never after.
    assert ahead in found and (float(base), 1, False) in found
    assert sum(views for _, views, _ in found) + 2 == len(times)


def test_watermarked_replay_of_no_records(spark, scratch):
    spark.createDataFrame([], "value binary, offset long, timestamp timestamp").write.parquet(f"{scratch}/view_records.parquet")
    assert sv.watermarked_hourly_views_job(spark, scratch).count() == 0
