"""Product-view analytics over tracking records.

Records are decoded and labelled (``gemlytics.operators``), then counted by
hour and dimension.  Six reports make up the shop's dashboard; each has a
table name, its key columns and a count column:

=========================  ============================================  =======================
table                      keys                                          count column
=========================  ============================================  =======================
view_product_today         product_id + hour key (non-NULL product)      view_product_today
view_country_today         country + hour key                            view_country_today
view_referrer_today        referrer + hour key                           view_referrer_today
store_view_in_country      country, store_id + hour key                  view_store_in_country
product_id_view_to_hour    product_id + hour key (non-NULL product)      view_product_id_in_day
browser_os_view_to_hour    browser, os, hour, local_time_convert         view_browser_os_to_hour
=========================  ============================================  =======================

The hour key is ``month, day, hour, local_time_convert``.  Records without an
event time are left out of every report; NULL dimension values are groups of
their own; repeated deliveries and late events count.

Every count here is a hash aggregation with a map-side partial step, so hot
products and stores are pre-aggregated before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gemlytics.functions.agents import browser_family, os_family
from gemlytics.functions.events import EVENT_FIELD_NAMES
from gemlytics.functions.timeparts import epoch_to_timestamp, time_columns
from gemlytics.functions.urls import country_suffix, url_host
from gemlytics.operators.decode import RECORD_ID_COLUMNS, decode_records
from gemlytics.operators.enrich import enrich_views, view_events
from gemlytics.operators.timekeys import floor_div, hour_window
from gemlytics.sources.tables import read_table

HOUR_KEY = ["month", "day", "hour", "local_time_convert"]


@dataclass(frozen=True)
class Report:
    table: str
    keys: tuple[str, ...]
    count_column: str
    needs_product: bool = False

    @property
    def schema(self) -> str:
        keys = [f"{k} {_DIMENSION_TYPES.get(k, 'string')}" for k in self.keys]
        return ", ".join([*keys, f"{self.count_column} long"])


REPORTS = (
    Report("view_product_today", ("product_id", *HOUR_KEY), "view_product_today", True),
    Report("view_country_today", ("country", *HOUR_KEY), "view_country_today"),
    Report("view_referrer_today", ("referrer", *HOUR_KEY), "view_referrer_today"),
    Report("store_view_in_country", ("country", "store_id", *HOUR_KEY), "view_store_in_country"),
    Report("product_id_view_to_hour", ("product_id", *HOUR_KEY), "view_product_id_in_day", True),
    Report("browser_os_view_to_hour", ("browser", "os", "hour", "local_time_convert"), "view_browser_os_to_hour"),
)
REPORTS_BY_TABLE = {r.table: r for r in REPORTS}

# Columns of the combined long form of all reports: report name, every
# dimension (NULL where a report lacks it) and the count as ``views``.
DIMENSIONS = ["product_id", "store_id", "country", "referrer", "browser", "os", "month", "day", "hour", "local_time_convert"]
LONG_COLUMNS = ["report", *DIMENSIONS, "views"]
_DIMENSION_TYPES = {"month": "int", "day": "int", "hour": "int"}


def _timed(events: DataFrame) -> DataFrame:
    return events.where(F.col("time_stamp_convert").isNotNull())


def report_counts(events: DataFrame, report: Report) -> DataFrame:
    """One report from labelled events: its keys and its count column."""
    rows = _timed(events)
    if report.needs_product:
        rows = rows.where(F.col("product_id").isNotNull())
    return rows.groupBy(*report.keys).agg(F.count(F.lit(1)).alias(report.count_column))


def all_reports_long(events: DataFrame) -> DataFrame:
    """All six reports in one pass, in the long form (``LONG_COLUMNS``).

    One GROUPING SETS aggregation computes the five distinct key sets (the two
    product reports share one), so the events are read and shuffled once.
    """
    key_sets = []
    for r in REPORTS:
        if r.keys not in key_sets:
            key_sets.append(r.keys)
    rows = _timed(events).select(*DIMENSIONS)
    agg = rows.groupingSets([list(ks) for ks in key_sets], *DIMENSIONS).agg(
        F.count(F.lit(1)).alias("views"), F.grouping_id().alias("gid")
    )

    def gid_of(keys: tuple[str, ...]) -> int:
        # Bit i (from the left) is set when DIMENSIONS[i] is not grouped.
        return sum(1 << (len(DIMENSIONS) - 1 - i) for i, d in enumerate(DIMENSIONS) if d not in keys)

    names_by_gid: dict[int, list[str]] = {}
    product_gids = set()
    for r in REPORTS:
        names_by_gid.setdefault(gid_of(r.keys), []).append(r.table)
        if r.needs_product:
            product_gids.add(gid_of(r.keys))
    name_array = F.when(F.lit(False), F.array())
    for gid, names in names_by_gid.items():
        name_array = name_array.when(F.col("gid") == gid, F.array(*[F.lit(n) for n in names]))
    keep = ~(F.col("gid").isin(sorted(product_gids)) & F.col("product_id").isNull())
    return agg.where(keep).select(F.explode(name_array).alias("report"), *DIMENSIONS, "views")


def report_to_long(report: Report, rows: DataFrame, views_column: str | None = None) -> DataFrame:
    """A report table's rows in the long form."""
    count = views_column or report.count_column
    cols = [F.lit(report.table).alias("report")]
    for d in DIMENSIONS:
        if d in report.keys:
            cols.append(F.col(d))
        else:
            cols.append(F.lit(None).cast(_DIMENSION_TYPES.get(d, "string")).alias(d))
    cols.append(F.col(count).cast("long").alias("views"))
    return rows.select(*cols)


def long_to_report(report: Report, long_rows: DataFrame) -> DataFrame:
    """The rows of one report taken from the long form, with its own columns."""
    return long_rows.where(F.col("report") == report.table).select(
        *report.keys, F.col("views").alias(report.count_column)
    )


def views_by_collection_hour(records: DataFrame) -> DataFrame:
    """Views per event kind (``collection``: page view, cart add, checkout step...) and event hour.

    The funnel companion of the six reports: NULL kinds are a group of their
    own; records without an event time are left out.
    """
    events = decode_records(records, keep=[], fields=["time_stamp", "collection"])
    timed = events.withColumns(time_columns(F.col("time_stamp")))
    return (
        _timed(timed)
        .groupBy("collection", *HOUR_KEY)
        .agg(F.count(F.lit(1)).alias("views"))
    )


def referrer_host_daily(records: DataFrame) -> DataFrame:
    """Views per referring host and UTC day.

    The referrer report groups whole URLs, so query strings and paths split one
    traffic source into many rows; this groups on the lower-cased host instead
    (NULL when the referrer has no host).  Records without an event time are
    left out.
    """
    events = decode_records(records, keep=[], fields=["time_stamp", "referrer_url"])
    days = events.withColumn("local_time_convert", time_columns(F.col("time_stamp"))["local_time_convert"])
    return (
        days.where(F.col("local_time_convert").isNotNull())
        .groupBy(url_host(F.col("referrer_url")).alias("referrer_host"), "local_time_convert")
        .agg(F.count(F.lit(1)).alias("views"))
    )


def option_value_popularity(records: DataFrame) -> DataFrame:
    """How often each product option value (stone, size, alloy...) appears on events.

    One row per ``option_label`` and ``value_label`` with ``picks``, the number
    of option entries carrying them on events that have an event time.  NULL
    entries are skipped; NULL labels are groups of their own.  The explode
    runs before a map-side partial count, so the shuffle carries one row per
    task and option value.
    """
    events = decode_records(records, keep=[], fields=["time_stamp", "option"])
    timed = events.where(epoch_to_timestamp(F.col("time_stamp")).isNotNull())
    entries = timed.select(F.explode("option").alias("o")).where(F.col("o").isNotNull())
    return entries.groupBy(F.col("o.option_label").alias("option_label"), F.col("o.value_label").alias("value_label")).agg(
        F.count(F.lit(1)).alias("picks")
    )


def hourly_view_fact(events: DataFrame) -> DataFrame:
    """View counts per product, store, referrer, browser, OS, country and one-hour window."""
    keys = [
        "product_id", "store_id", "local_time_convert", "month", "day", "hour",
        "browser", "os", "country", "referrer",
    ]
    rows = _timed(events).withColumn("time_window", hour_window(F.unix_seconds("time_stamp_convert")))
    return (
        rows.groupBy(*keys, "time_window")
        .agg(F.count(F.lit(1)).alias("view_count"))
        .withColumn("time_stamp", F.col("time_window.start"))
    )


def hourly_view_windows(events: DataFrame) -> DataFrame:
    """Views per one-hour event-time window that holds at least one record."""
    win = hour_window(F.unix_seconds("time_stamp_convert"))
    return (
        _timed(events)
        .groupBy(win.alias("w"))
        .agg(F.count(F.lit(1)).alias("views"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "views")
    )


def store_hourly_peak(records: DataFrame) -> DataFrame:
    """Each store's busiest hour of the week in UTC (weekday 1 is Monday), to staff its live chat.

    Of equally busy hours the earliest in the week is given.  Records without an event time
    are left out; a NULL store is a store of its own.
    """
    events = decode_records(records, keep=[], fields=["time_stamp", "store_id"])
    timed = _timed(events.withColumns(time_columns(F.col("time_stamp"))))
    # Day 0 of the epoch was a Thursday.
    weekday = F.pmod(F.floor(F.col("time_stamp") / F.lit(86_400)) + F.lit(3), F.lit(7)) + F.lit(1)
    counts = timed.groupBy("store_id", weekday.cast("int").alias("weekday"), F.col("hour").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("views"))
    busiest = F.min(F.struct((-F.col("views")).alias("fewer"), "weekday", "hour", "views")).alias("peak")
    return counts.groupBy("store_id").agg(busiest).select("store_id", "peak.weekday", "peak.hour", "peak.views")


def daily_views_by_country(events: DataFrame) -> DataFrame:
    """Views per shop country suffix and UTC day."""
    return _timed(events).groupBy("country", "local_time_convert").agg(F.count(F.lit(1)).alias("views"))


def product_views(events: DataFrame) -> DataFrame:
    return _timed(events).where(F.col("product_id").isNotNull())


def top_products(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed products (ties broken by product id)."""
    counts = product_views(events).groupBy("product_id").agg(F.count(F.lit(1)).alias("views"))
    return counts.orderBy(F.desc("views"), F.asc("product_id")).limit(k)


def top_products_by_hour(events: DataFrame, max_rank: int = 10) -> DataFrame:
    """Per event hour, products ranked by views (ties share a rank), ranks up to ``max_rank``.

    The rank filter lets Spark cut each hour to its top rows on the map side
    (a partial window group limit) before the shuffle.
    """
    counts = product_views(events).groupBy("local_time_convert", "hour", "product_id").agg(
        F.count(F.lit(1)).alias("views")
    )
    w = Window.partitionBy("local_time_convert", "hour").orderBy(F.desc("views"))
    return counts.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= max_rank)


def product_hourly_trend(events: DataFrame) -> DataFrame:
    """Per product in event-hour order: previous row's views, growth percent and running views."""
    counts = product_views(events).groupBy("product_id", "local_time_convert", "hour").agg(
        F.count(F.lit(1)).alias("views")
    )
    w = Window.partitionBy("product_id").orderBy("local_time_convert", "hour")
    prev = F.lag("views", 1).over(w)
    exact = (F.col("views") - F.col("prev_views")).cast("decimal(20,0)") * F.lit(100) / F.col("prev_views").cast(
        "decimal(20,0)"
    )
    return (
        counts.select(
            "product_id",
            "local_time_convert",
            "hour",
            "views",
            prev.alias("prev_views"),
            F.sum("views").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("running_views"),
        )
        .withColumn(
            "growth_percent",
            F.coalesce(F.round(exact, 2).cast("double"), F.lit(0.0)),
        )
        .select("product_id", "local_time_convert", "hour", "views", "prev_views", "growth_percent", "running_views")
    )


def store_rank_in_country(events: DataFrame) -> DataFrame:
    """Stores ranked within each shop country suffix by total views (ties share a rank)."""
    counts = _timed(events).groupBy("country", "store_id").agg(F.count(F.lit(1)).alias("views"))
    w = Window.partitionBy("country").orderBy(F.desc("views"))
    return counts.withColumn("rank", F.rank().over(w))


def late_view_arrivals(records: DataFrame) -> DataFrame:
    """Records per whole minute of lateness (broker arrival minus event time, rounded down)."""
    events = decode_records(records, keep=["timestamp"], fields=["time_stamp"])
    event_ts = epoch_to_timestamp(F.col("time_stamp"))
    late_us = F.unix_micros("timestamp") - F.col("time_stamp") * F.lit(1_000_000)
    return (
        events.where(event_ts.isNotNull())
        .select(floor_div(late_us, 60_000_000).alias("lateness_minutes"))
        .groupBy("lateness_minutes")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def late_view_share_by_hour(records: DataFrame, delay_minutes: int = 10) -> DataFrame:
    """Per event hour: views, views that reached the broker more than ``delay_minutes``
    after their event time, and that share.

    A watermark of that delay would drop the late ones from a windowed stream;
    this prices a delay before choosing it.
    """
    events = decode_records(records, keep=["timestamp"], fields=["time_stamp"])
    timed = _timed(events.withColumns(time_columns(F.col("time_stamp"))))
    late_us = F.unix_micros("timestamp") - F.col("time_stamp") * F.lit(1_000_000)
    is_late = late_us > F.lit(delay_minutes * 60_000_000)
    return (
        timed.groupBy("local_time_convert", "hour")
        .agg(F.count(F.lit(1)).alias("views"), F.count_if(is_late).alias("late_views"))
        .withColumn("late_share", F.col("late_views") / F.col("views"))
    )


def repeated_view_ids(records: DataFrame) -> DataFrame:
    """Event ids delivered two or more times, with their delivery count."""
    ids = decode_records(records, keep=[], fields=["_id"]).where(F.col("_id").isNotNull())
    return ids.groupBy("_id").agg(F.count(F.lit(1)).alias("deliveries")).where(F.col("deliveries") >= 2)


QUARANTINE_REASONS = ("no_payload", "not_utf8", "not_json", "no_time")


def quarantine_reasons(records: DataFrame) -> DataFrame:
    """Records the reports cannot use, with the first failing check, raw bytes kept."""
    decoded = decode_records(records, keep=[*RECORD_ID_COLUMNS, "value"])
    any_field = reduce(lambda a, b: a | b, [F.col(f).isNotNull() for f in EVENT_FIELD_NAMES])
    value = F.col("value")
    reason = (
        F.when(value.isNull() | (F.octet_length(value) == 0), F.lit("no_payload"))
        .when(~F.is_valid_utf8(value.cast("string")), F.lit("not_utf8"))
        .when(~any_field, F.lit("not_json"))
        .when(epoch_to_timestamp(F.col("time_stamp")).isNull(), F.lit("no_time"))
    )
    return decoded.select(*RECORD_ID_COLUMNS, reason.alias("reason"), "value").where(F.col("reason").isNotNull())


# ---------------------------------------------------------------- jobs


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "view_records")


def decode_view_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_records(_records(spark, data_dir))


def url_country_suffix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    events = decode_records(_records(spark, data_dir), fields=["current_url"])
    return events.select(*RECORD_ID_COLUMNS, country_suffix(F.col("current_url")).alias("country"))


def browser_family_job(spark: SparkSession, data_dir: str) -> DataFrame:
    events = decode_records(_records(spark, data_dir), fields=["user_agent"])
    return events.select(*RECORD_ID_COLUMNS, browser_family(F.col("user_agent")).alias("browser"))


def os_family_job(spark: SparkSession, data_dir: str) -> DataFrame:
    events = decode_records(_records(spark, data_dir), fields=["user_agent"])
    return events.select(*RECORD_ID_COLUMNS, os_family(F.col("user_agent")).alias("os"))


def enrich_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_views(_records(spark, data_dir))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return view_events(_records(spark, data_dir))


def views_by_collection_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return views_by_collection_hour(_records(spark, data_dir))


def referrer_host_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return referrer_host_daily(_records(spark, data_dir))


def option_value_popularity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return option_value_popularity(_records(spark, data_dir))


def hourly_view_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_view_fact(_events(spark, data_dir))


def hourly_view_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_view_windows(_events(spark, data_dir))


def store_hourly_peak_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_hourly_peak(_records(spark, data_dir))


def daily_views_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_views_by_country(_events(spark, data_dir))


def top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products(_events(spark, data_dir))


def top_products_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products_by_hour(_events(spark, data_dir))


def product_hourly_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_hourly_trend(_events(spark, data_dir))


def store_rank_in_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_rank_in_country(_events(spark, data_dir))


def late_view_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_view_arrivals(_records(spark, data_dir))


def late_view_share_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_view_share_by_hour(_records(spark, data_dir))


def repeated_view_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_view_ids(_records(spark, data_dir))


def persist_for_reuse(df: DataFrame) -> DataFrame:
    """Keep a result that several writes read; lost blocks are recomputed from lineage."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)
