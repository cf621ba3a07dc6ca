"""Streaming product-view jobs.

``run_report_stream`` is the flagship: it reads tracking records, decodes them
with the declared event schema, labels them, and for every micro-batch
appends the six hourly reports to their report tables, each row tagged with
the batch id.  Readers sum the partial counts per key.  The job:

* takes source, sink, checkpoint and trigger from one configuration dict;
* keeps a checkpoint, so after a stop it resumes with no record lost or
  counted twice;
* replaces a replayed batch's rows instead of adding them (see
  ``gemlytics.sinks.reports``);
* lets a write error fail the batch; it never overwrites a report table.

The other jobs here: a decoding stream that emits every record's fields, an
upsert that merges per-batch product counts into one totals table, and
watermarked hourly window counts.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gemlytics.functions.timeparts import epoch_to_timestamp, time_columns
from gemlytics.operators.decode import decode_records
from gemlytics.operators.enrich import enrich_events
from gemlytics.plans.view_reports import read_reports_long
from gemlytics.plans.views import (
    REPORTS,
    REPORTS_BY_TABLE,
    all_reports_long,
    long_to_report,
    persist_for_reuse,
    report_counts,
)
from gemlytics.session import new_run_dir
from gemlytics.sinks.parallel import run_concurrently
from gemlytics.sinks.reports import ParquetReportStore, report_store
from gemlytics.sinks.streams import emit_stream
from gemlytics.sources.streams import files_per_trigger, path_exists, read_event_stream, table_stream_source
from gemlytics.sources.tables import read_table
from gemlytics.streaming.replay import replay_slices, run_available_now, stage

log = logging.getLogger(__name__)

DEFAULT_TRIGGER = {"processingTime": "30 seconds"}
WATERMARK_DELAY = "10 minutes"


@dataclass
class StreamConfig:
    """Where a streaming job reads, writes and keeps its checkpoint.

    ``source``: ``{"format": "kafka", "options": {...}}`` or
    ``{"format": "parquet", "path": ..., "options": {"maxFilesPerTrigger": "64"}}``.
    ``sink``: a report store configuration (``gemlytics.sinks.reports.report_store``).
    ``trigger``: keyword arguments of ``DataStreamWriter.trigger``.
    """

    source: dict
    sink: dict
    checkpoint: str
    trigger: dict = field(default_factory=lambda: dict(DEFAULT_TRIGGER))

    @classmethod
    def from_dict(cls, conf: dict) -> "StreamConfig":
        return cls(conf["source"], conf["sink"], conf["checkpoint"], conf.get("trigger", dict(DEFAULT_TRIGGER)))

    @classmethod
    def from_json_file(cls, path: str) -> "StreamConfig":
        """Read the configuration from a JSON file on the submitting machine.

        String values may name environment variables as ``${NAME}`` (for
        passwords and broker addresses kept out of the file).
        """
        import json
        import os

        with open(path, encoding="utf-8") as fh:
            text = os.path.expandvars(fh.read())
        return cls.from_dict(json.loads(text))


def _records_stream(spark: SparkSession, source: dict) -> DataFrame:
    return read_event_stream(spark, source.get("format", "kafka"), source.get("options"), source.get("path"))


def labelled_view_stream(records: DataFrame) -> DataFrame:
    """Decode with the declared schema, label, and declare event-time lateness.

    The watermark documents the expected lateness; the reports aggregate per
    micro-batch, so it drops nothing there.
    """
    events = enrich_events(decode_records(records, keep=[]))
    views = events.withColumnRenamed("referrer_url", "referrer")
    return views.withWatermark("time_stamp_convert", WATERMARK_DELAY)


def report_batch_writer(store):
    """foreachBatch handler writing the six reports of one micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        long_rows = persist_for_reuse(all_reports_long(batch))
        try:
            run_concurrently(
                [
                    lambda r=report: store.replace_batch(r.table, long_to_report(r, long_rows), batch_id)
                    for report in REPORTS
                ]
            )
        finally:
            long_rows.unpersist()
        log.info("report batch %d written", batch_id)

    return write


def start_report_stream(spark: SparkSession, config: dict | StreamConfig):
    """Start the report stream; returns the running query."""
    conf = config if isinstance(config, StreamConfig) else StreamConfig.from_dict(config)
    store = report_store(spark, conf.sink)
    views = labelled_view_stream(_records_stream(spark, conf.source))
    return (
        views.writeStream.queryName("productViewReports")
        .outputMode("append")
        .option("checkpointLocation", conf.checkpoint)
        .trigger(**conf.trigger)
        .foreachBatch(report_batch_writer(store))
        .start()
    )


def run_report_stream(spark: SparkSession, config: dict | StreamConfig) -> None:
    """Start the report stream and block until it stops (raising its error, if any)."""
    run_available_now(lambda: start_report_stream(spark, config))


def _replay_config(spark: SparkSession, data_dir: str, run: str) -> dict:
    return {
        "source": table_stream_source(spark, data_dir, "view_records", {"maxFilesPerTrigger": str(files_per_trigger(spark))}),
        "sink": {"kind": "parquet", "path": f"{run}/reports"},
        "checkpoint": f"{run}/checkpoint",
        "trigger": {"availableNow": True},
    }


def product_view_report_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report stream over every stored record; return the report tables,
    partial counts summed per report and key."""
    run = new_run_dir(spark, "report-stream")
    conf = _replay_config(spark, data_dir, run)
    run_report_stream(spark, conf)
    return read_reports_long(ParquetReportStore(spark, conf["sink"]["path"]), summed=True)


# ---------------------------------------------------------------- decoding stream


def start_decode_stream(spark: SparkSession, source: dict, out_path: str | None, checkpoint: str,
                        trigger: dict | None = None, fmt: str = "parquet"):
    """Emit every record's 26 decoded fields each micro-batch, in append mode.

    ``fmt`` ``parquet`` appends to ``out_path``; ``console`` prints each batch.
    """
    events = decode_records(_records_stream(spark, source), keep=[])
    options = {"path": out_path} if out_path else {}
    return emit_stream(events, "viewRecordDecoder", "append", fmt, options, trigger or DEFAULT_TRIGGER, checkpoint)


def view_record_decode_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "decode-stream")
    source = table_stream_source(spark, data_dir, "view_records", {"maxFilesPerTrigger": str(files_per_trigger(spark))})
    run_available_now(lambda: start_decode_stream(spark, source, f"{run}/events", f"{run}/checkpoint",
                                                  {"availableNow": True}))
    return spark.read.parquet(f"{run}/events")


# ---------------------------------------------------------------- totals upsert

TOTALS_KEYS = ["product_id", "month", "day", "hour", "local_time_convert"]
TOTALS_COUNT = "view_product_today"
APPLIED_BATCH = "applied_batch"
# A date has room for two versions of its totals; a new one replaces the older.
SLOT = "slot"
# Read with this schema: partition discovery would otherwise turn the date
# text of local_time_convert into a DATE.
TOTALS_SCHEMA = (
    "product_id string, month int, day int, hour int, view_product_today bigint, "
    "applied_batch bigint, local_time_convert string, slot int"
)


def _read_totals_table(spark: SparkSession, totals_path: str) -> DataFrame:
    return spark.read.schema(TOTALS_SCHEMA).parquet(totals_path)


def totals_of_dates(spark: SparkSession, totals_path: str, dates: list[str]) -> DataFrame:
    """All versions of the totals of ``dates``; no other date's files are read."""
    if not path_exists(spark, totals_path):
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return _read_totals_table(spark, totals_path).where(F.col("local_time_convert").isin(dates))


def _latest_versions(totals: DataFrame) -> DataFrame:
    """One row per date: the batch and slot of its newest version."""
    newest = F.max(F.struct(APPLIED_BATCH, SLOT)).alias("newest")
    return totals.groupBy("local_time_convert").agg(newest).select("local_time_convert", "newest.*")


def merged_totals(counts: DataFrame, existing: DataFrame, batch_id: int) -> DataFrame:
    """New versions of the dates in ``counts``, from their newest totals in ``existing`` and one batch's counts.

    Dates that this batch or a later one has already rewritten are left out.
    """
    latest = _latest_versions(existing)
    done = latest.where(F.col(APPLIED_BATCH) >= batch_id)
    fresh = counts.join(done, "local_time_convert", "left_anti").select(*TOTALS_KEYS, TOTALS_COUNT)
    carried = existing.join(latest.where(F.col(APPLIED_BATCH) < batch_id), ["local_time_convert", APPLIED_BATCH, SLOT], "left_semi")
    merged = (
        carried.select(*TOTALS_KEYS, TOTALS_COUNT).unionByName(fresh)
        .groupBy(*TOTALS_KEYS).agg(F.sum(TOTALS_COUNT).alias(TOTALS_COUNT))
    )
    return (
        merged.join(latest.select("local_time_convert", SLOT), "local_time_convert", "left")
        .withColumn(SLOT, 1 - F.coalesce(SLOT, F.lit(1)))
        .withColumn(APPLIED_BATCH, F.lit(batch_id).cast("long"))
    )


def merge_into_totals(spark: SparkSession, counts: DataFrame, totals_path: str, batch_id: int) -> None:
    """Add one batch's counts to the totals table, reading and rewriting only the dates it touches.

    The table is partitioned by date and slot.  A date's new version goes to the slot that
    does not hold its newest one, so a stop at any moment leaves complete totals.  Every version
    carries the id of its batch: a replayed batch skips the dates it had finished.
    """
    counts = persist_for_reuse(counts)
    try:
        dates = [r[0] for r in counts.select("local_time_convert").distinct().collect()]
        (
            merged_totals(counts, totals_of_dates(spark, totals_path, dates), int(batch_id)).hint("rebalance", "local_time_convert")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("local_time_convert", SLOT)
            .parquet(totals_path)
        )
    finally:
        counts.unpersist()


def totals_batch_writer(spark: SparkSession, totals_path: str):
    report = REPORTS_BY_TABLE["view_product_today"]

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_into_totals(spark, report_counts(batch, report), totals_path, batch_id)

    return write


def start_view_count_upsert(spark: SparkSession, source: dict, totals_path: str, checkpoint: str,
                            trigger: dict | None = None):
    # Only the product and the event time are needed, so only they are parsed.
    events = decode_records(_records_stream(spark, source), keep=[], fields=["time_stamp", "product_id"])
    views = events.withColumns(time_columns(F.col("time_stamp"))).withWatermark("time_stamp_convert", WATERMARK_DELAY)
    return (
        views.writeStream.queryName("viewCountUpsert")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .foreachBatch(totals_batch_writer(spark, totals_path))
        .start()
    )


def read_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """The newest totals of every date."""
    totals = _read_totals_table(spark, totals_path)
    newest = totals.join(_latest_versions(totals), ["local_time_convert", APPLIED_BATCH, SLOT], "left_semi")
    return newest.select(*TOTALS_KEYS, TOTALS_COUNT)


def view_count_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "view-totals")
    source = table_stream_source(spark, data_dir, "view_records", {"maxFilesPerTrigger": str(files_per_trigger(spark))})
    run_available_now(lambda: start_view_count_upsert(spark, source, f"{run}/totals", f"{run}/checkpoint",
                                                      {"availableNow": True}))
    return read_totals(spark, f"{run}/totals")


# ---------------------------------------------------------------- watermarked windows

# Events claiming a time later than this after the broker received them have
# a broken clock; letting them through would push the watermark into the
# future and make every later event "late".  They are counted apart.
MAX_CLOCK_AHEAD = "1 day"


def timed_arrivals(records: DataFrame) -> DataFrame:
    """When each event with an event time arrived (``timestamp``) and happened (``time_stamp_convert``)."""
    events = decode_records(records, keep=["timestamp"], fields=["time_stamp"])
    timed = events.select("timestamp", epoch_to_timestamp(F.col("time_stamp")).alias("time_stamp_convert"))
    return timed.where("time_stamp_convert is not null")


def clock_ahead(max_clock_ahead: str = MAX_CLOCK_AHEAD) -> Column:
    """Whether an event claims to be from long after its arrival; never so without an arrival time."""
    limit = F.col("timestamp") + F.expr(f"INTERVAL {max_clock_ahead}")
    return F.coalesce(F.col("time_stamp_convert") > limit, F.lit(False))


def hourly_counts(arrivals: DataFrame) -> DataFrame:
    """Views per one-hour event-time window."""
    return (
        arrivals.groupBy(F.window("time_stamp_convert", "1 hour")).agg(F.count(F.lit(1)).alias("views"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "views")
    )


def watermarked_hourly_counts(arrivals: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Views per window of a stream of ``timed_arrivals``; windows are final once the watermark passes them."""
    return hourly_counts(arrivals.where(~clock_ahead()).withWatermark("time_stamp_convert", delay))


def watermarked_hourly_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the records in arrival order, one arrival day per micro-batch; return the
    windows emitted once closed (rows behind the watermark are dropped).

    Events whose clock runs ahead follow in windows of their own, marked ``clock_ahead``.
    """
    run = new_run_dir(spark, "watermarked-views")
    arrivals = timed_arrivals(read_table(spark, data_dir, "view_records")).withColumn("arrival_day", F.to_date("timestamp"))
    stage(arrivals.hint("rebalance", "arrival_day"), f"{run}/staged", "arrival_day")
    source = f"{run}/source"

    def run_once() -> None:
        stream = spark.readStream.schema("timestamp timestamp, time_stamp_convert timestamp").parquet(source)
        run_available_now(
            lambda: watermarked_hourly_counts(stream)
            .writeStream.queryName("watermarkedHourlyViews")
            .outputMode("append")
            .format("parquet")
            .option("path", f"{run}/windows")
            .option("checkpointLocation", f"{run}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )

    if replay_slices(spark, f"{run}/staged", "arrival_day", source, run_once, "timestamp timestamp, time_stamp_convert timestamp, arrival_day date"):
        closed = spark.read.schema(_WINDOWS).parquet(f"{run}/windows")
    else:
        closed = spark.createDataFrame([], _WINDOWS)
    ahead = hourly_counts(spark.read.schema("timestamp timestamp, time_stamp_convert timestamp").parquet(f"{run}/staged").where(clock_ahead()))
    return closed.withColumn("clock_ahead", F.lit(False)).union(ahead.withColumn("clock_ahead", F.lit(True)))


_WINDOWS = "window_start timestamp, window_end timestamp, views long"


def main(argv: list[str] | None = None) -> None:
    """``spark-submit gemlytics/streaming/views.py config.json``: run the report stream."""
    import sys

    args = sys.argv[1:] if argv is None else argv
    if len(args) != 1:
        raise SystemExit("usage: views.py <stream-config.json>")
    spark = SparkSession.builder.appName("product-view-reports").getOrCreate()
    run_report_stream(spark, StreamConfig.from_json_file(args[0]))


if __name__ == "__main__":
    main()
