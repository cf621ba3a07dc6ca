"""Browsing sessions per device from product-view events.

A session is a run of one device's events with no gap longer than
``gap_seconds`` (30 minutes) between consecutive events.  Events without an
event time or a device id are left out; repeated deliveries count.

A window over each device's whole event history would put a bot or shared
device holding a large share of all events into one task.  Instead:

1. events are counted per device and second, so an hour of any device has at
   most 3,600 rows;
2. these are split into one-hour chunks per device and sessionised inside
   each chunk (a window per device and hour), giving local sessions;
3. a device's local sessions, ordered by start, are merged where the gap
   between one's end and the next one's start is within the limit (a window
   per device).

A device has at most one session per ``gap_seconds`` of its time span, plus
one local session per chunk, so step 3 sees a bounded number of rows per
device however many events the device sends.  All steps are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gemlytics.functions.timeparts import valid_epoch
from gemlytics.operators.decode import decode_records
from gemlytics.sources.tables import read_table

SESSION_GAP_SECONDS = 30 * 60
CHUNK_SECONDS = 3600


def device_events(records: DataFrame) -> DataFrame:
    events = decode_records(records, keep=[], fields=["time_stamp", "device_id"])
    return events.where(F.col("device_id").isNotNull() & valid_epoch(F.col("time_stamp"))).select(
        "device_id", F.col("time_stamp").alias("ts")
    )


def device_sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                    chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Sessions from ``device_id, ts`` (epoch seconds) rows."""
    if chunk_seconds <= 0 or gap_seconds < 0:
        raise ValueError("chunk_seconds must be positive and gap_seconds non-negative")
    # 1. a busy device's events become one row a second before they meet in a window
    seconds = events.groupBy("device_id", "ts").agg(F.count(F.lit(1)).alias("events"))
    chunked = seconds.withColumn("chunk", F.call_function("div", F.col("ts") - F.pmod("ts", F.lit(chunk_seconds)),
                                                         F.lit(chunk_seconds)))
    # 2. local sessions inside each device-hour
    in_chunk = Window.partitionBy("device_id", "chunk").orderBy("ts")
    breaks = chunked.withColumn(
        "brk", F.when(F.col("ts") - F.lag("ts").over(in_chunk) > gap_seconds, 1).otherwise(0)
    ).withColumn("local_id", F.sum("brk").over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    local = breaks.groupBy("device_id", "chunk", "local_id").agg(
        F.min("ts").alias("start_s"), F.max("ts").alias("end_s"), F.sum("events").alias("events")
    )
    # 3. merge a device's consecutive local sessions that are no more than the gap apart
    by_device = Window.partitionBy("device_id").orderBy("start_s")
    gap_before = F.col("start_s") - F.lag("end_s").over(by_device)
    numbered = local.withColumn("brk", F.when(gap_before <= gap_seconds, 0).otherwise(1)).withColumn(
        "session", F.sum("brk").over(by_device.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    sessions = numbered.groupBy("device_id", "session").agg(
        F.min("start_s").alias("start_s"), F.max("end_s").alias("end_s"), F.sum("events").alias("events")
    )
    return sessions.select(
        "device_id",
        F.timestamp_seconds("start_s").alias("session_start"),
        F.timestamp_seconds("end_s").alias("session_end"),
        F.col("events").cast("long").alias("events"),
        (F.col("end_s") - F.col("start_s")).alias("duration_seconds"),
    )


def view_sessions_by_device_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_sessions(device_events(read_table(spark, data_dir, "view_records")))
