"""Which outside site sent the buyer of each shop order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gemlytics.functions.urls import valid_authority
from gemlytics.operators.asof import latest_up_to
from gemlytics.plans.cleaning import clean_events
from gemlytics.sinks.files import stored
from gemlytics.sources.tables import read_table


def site(url: Column) -> Column:
    """Lower-cased host and port of ``url``; empty if it has none or is no valid URL."""
    return F.lower(F.coalesce(valid_authority(url), F.lit("")))


def order_referrers(events: DataFrame) -> DataFrame:
    """One row per order of cleaned ``events`` (with ``current_url`` and ``referrer_url``).

    An order's first event tells the device and the time.  The referral is the device's latest event up to
    then that came from another site; the order's own event can be it.
    """
    events = stored(events.select(
        "partition", "offset", "device_id", "order_id", "price", "currency", "event_time",
        F.when((site(F.col("referrer_url")) != "") & (site(F.col("referrer_url")) != site(F.col("current_url"))), site(F.col("referrer_url"))).alias("referrer_host"),
    ).where("nullif(order_id, '') is not null or referrer_host is not null"), "order-events")
    orders = events.where("nullif(order_id, '') is not null").groupBy("order_id").agg(
        F.min(F.struct("event_time", "partition", "offset", "device_id", "price", "currency")).alias("first")
    ).select("order_id", "first.device_id", F.col("first.event_time").alias("ordered_at"), "first.price", "first.currency")
    key, ts = F.nullif("device_id", F.lit("")).alias("key"), F.unix_seconds("event_time").alias("ts")
    referrals = events.where("referrer_host is not null").select(key, ts, F.struct("event_time", "partition", "offset", "referrer_host").alias("event"))
    orders = orders.withColumns({"key": F.nullif("device_id", F.lit("")), "ts": F.unix_seconds("ordered_at")})
    found = latest_up_to(orders.select("key", "ts"), referrals)
    return orders.join(found, ["key", "ts"], "left").select(
        "order_id", "device_id", "ordered_at", "price", "currency", "event.referrer_host", F.col("event.event_time").alias("referred_at"))


def order_referrers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_referrers(clean_events(read_table(spark, data_dir, "view_records"), ["current_url", "referrer_url"]))
