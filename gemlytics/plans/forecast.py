"""How many views each store can expect in every hour of the coming week, to plan chat staff and servers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gemlytics.functions.timeparts import MIN_EPOCH_SECONDS, SECONDS_PER_DAY, epoch_to_timestamp, valid_epoch
from gemlytics.operators.decode import decode_records
from gemlytics.sinks.files import stored
from gemlytics.sources.tables import read_table

DAYS_LEARNED = 14
DAYS_AHEAD = 7
# A store's own hours are mixed with what the hours of all stores suggest, as if that were seen on so many days.
SHARED_DAYS = 7


def hourly_store_views(records: DataFrame) -> DataFrame:
    """``store_id, day, hour, views, on_time``: views per store and UTC hour, ``day`` counted from 1970.

    ``on_time`` says whether any of them happened no later than it arrived; other clocks run ahead.
    """
    events = decode_records(records, keep=["timestamp"], fields=["time_stamp", "store_id"]).where(valid_epoch(F.col("time_stamp")))
    day = F.floor(F.col("time_stamp") / F.lit(SECONDS_PER_DAY)).cast("int").alias("day")
    hour = F.floor(F.pmod("time_stamp", F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int").alias("hour")
    return events.groupBy("store_id", day, hour).agg(
        F.count(F.lit(1)).alias("views"), F.bool_or(epoch_to_timestamp(F.col("time_stamp")) <= F.col("timestamp")).alias("on_time"))


def shop_pattern(totals: dict[tuple[int, int], int], first_day: int) -> tuple[int, list[float], list[float]]:
    """From views by (day, hour): days to learn from, each hour's share of a day, and each weekday's level (1: as usual).

    A day with less than a tenth of the busiest day's views is an outage or a few wrong clocks, and not counted.
    Weekdays are drawn towards 1, as each was seen only once or twice.
    """
    span = range(first_day, first_day + DAYS_LEARNED)
    daily = {d: sum(totals.get((d, h), 0) for h in range(24)) for d in span}
    daily = {d: n for d, n in daily.items() if n and n * 10 >= max(daily.values())}
    if not daily:
        return 1, [1 / 24] * 24, [1.0] * 7
    mean = sum(daily.values()) / len(daily)
    hours = [sum(totals.get((d, h), 0) for d in daily) / (mean * len(daily)) for h in range(24)]
    seen = [[n for d, n in daily.items() if d % 7 == w] for w in range(7)]
    return len(daily), hours, [(sum(s) + 2 * mean) / ((len(s) + 2) * mean) for s in seen]


def usual_count(rate: Column) -> Column:
    """The median of a Poisson count: of all forecasts it has the least absolute error."""
    return F.when(rate < 0.6931, 0.0).otherwise(F.floor(rate + 1 / 3 - 0.02 / rate).cast("double"))


def store_view_forecast(records: DataFrame) -> DataFrame:
    """``store_id, hour_start, expected_views, views`` for the last known day and the seven days after it.

    The last known day is the latest with an event no later than its arrival.  Its forecast rests on the
    days before and stands beside the true ``views``, as a check; later hours have none yet.  Every store seen before that day
    has all 192 hours; a NULL store is a store of its own.  The driver sees one number per hour of two weeks.
    """
    hourly = stored(hourly_store_views(records), "hourly-store-views")
    last_day = hourly.where("on_time").agg(F.max("day")).first()[0]
    if last_day is None:
        last_day = MIN_EPOCH_SECONDS // SECONDS_PER_DAY  # no store was seen before
    learned = hourly.where(F.col("day").between(last_day - DAYS_LEARNED, last_day))
    totals = {(r["day"], r["hour"]): r["n"] for r in learned.groupBy("day", "hour").agg(F.sum("views").alias("n")).collect()}

    def views_on(first: int, last: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("day").between(first, last), F.col("views"))), F.lit(0))

    by_hour = hourly.where(F.col("day") <= last_day).groupBy("store_id", "hour").agg(
        views_on(last_day - DAYS_LEARNED, last_day - 1).alias("before"), views_on(last_day - DAYS_LEARNED + 1, last_day).alias("latest"),
        views_on(last_day, last_day).alias("today"), F.bool_or(F.col("day") < last_day).alias("known"))
    stores = by_hour.groupBy("store_id").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", F.struct("before", "latest", "today")))).alias("hours"),
        F.sum("before").alias("before"), F.sum("latest").alias("latest"), F.bool_or("known").alias("known")).where("known")
    rows = stores.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(24 * (DAYS_AHEAD + 1) - 1)))).withColumn("cell", F.col("hours")[F.col("ahead") % 24])

    def expected(window: str, first_day: int) -> Column:
        days, shares, levels = shop_pattern(totals, first_day)
        share = F.get(F.array(*map(F.lit, shares)), F.col("ahead") % 24)
        level = F.get(F.array(*map(F.lit, levels)), F.pmod(F.lit(last_day) + F.floor(F.col("ahead") / 24), F.lit(7)).cast("int"))
        own = F.coalesce(F.col(f"cell.{window}"), F.lit(0))
        return usual_count((own + SHARED_DAYS * F.col(window) / days * share) / (days + SHARED_DAYS) * level)

    today = F.col("ahead") < 24
    return rows.select(
        "store_id", F.timestamp_seconds(F.lit(last_day).cast("long") * SECONDS_PER_DAY + F.col("ahead") * 3600).alias("hour_start"),
        F.when(today, expected("before", last_day - DAYS_LEARNED)).otherwise(expected("latest", last_day - DAYS_LEARNED + 1)).alias("expected_views"),
        F.when(today, F.coalesce("cell.today", F.lit(0))).alias("views"))


def store_view_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_view_forecast(read_table(spark, data_dir, "view_records"))
