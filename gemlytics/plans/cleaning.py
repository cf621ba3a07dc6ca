"""The cleaned event table that shop analyses start from.

Each product-view event is in it once, with a real event time, a numeric price
and one code per currency.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gemlytics.functions.timeparts import epoch_to_timestamp, epoch_to_utc_date, valid_epoch
from gemlytics.operators.decode import decode_records
from gemlytics.session import new_run_dir
from gemlytics.sources.tables import read_table

CLEAN_COLUMNS = ["partition", "offset", "_id", "event_time", "store_id", "device_id", "collection", "product_id", "order_id", "price", "currency"]
CLEAN_FIELDS = ["_id", "time_stamp", "store_id", "device_id", "collection", "product_id", "order_id", "price", "currency"]
CURRENCY_SIGNS = {"€": "EUR", "£": "GBP", "": None}

# Digits with single points or commas between them.
PRICE_PATTERN = r"^[0-9]+(?:[.,][0-9]+)*\z"
# A last point or comma before one or two digits is the decimal sign.
CENTS_PATTERN = r"[.,]([0-9]{1,2})\z"


def parse_price(text: Column) -> Column:
    """The number in ``text``, with decimals after a point or a comma; NULL for anything that is no price.

    ``1.234,56`` and ``1234.56`` are 1234.56, ``1,234`` is 1234.
    """
    text = F.trim(text)
    whole = F.regexp_replace(F.regexp_replace(text, CENTS_PATTERN, ""), "[.,]", "")
    number = F.concat(whole, F.lit("."), F.regexp_extract(text, CENTS_PATTERN, 1))
    return F.when(text.rlike(PRICE_PATTERN), number.cast("double"))


def currency_code(text: Column) -> Column:
    code = text
    for sign, name in CURRENCY_SIGNS.items():
        code = F.when(text == sign, F.lit(name).cast("string")).otherwise(code)
    return code


def same_event() -> list[Column]:
    """Grouping columns that hold the deliveries of one event together; an event without ``_id`` is a group of its own."""
    own = lambda name: F.when(F.col("_id").isNull(), F.col(name)).alias(f"own_{name}")
    return [F.col("_id"), own("partition"), own("offset")]


def first_deliveries(events: DataFrame) -> DataFrame:
    """Of events with the same ``_id``, the one that arrived first (lowest partition, then offset, if at the same time).

    An aggregation keeps the first of each task before rows are shuffled, so an event that was
    sent again a million times is no burden.  Events without ``_id`` are all kept.
    """
    order = ["timestamp", "partition", "offset"]
    rest = [c for c in events.columns if c not in ("_id", *order)]
    first = F.min(F.struct(*order, *rest)).alias("first")
    return events.groupBy(*same_event()).agg(first).select("_id", "first.*")


def clean_events(records: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """The cleaned events of raw ``records``, with the decoded fields ``also`` besides."""
    events = decode_records(records, keep=["partition", "offset", "timestamp"], fields=[*CLEAN_FIELDS, *also])
    first = first_deliveries(events.where(valid_epoch(F.col("time_stamp"))).select("partition", "offset", "timestamp", *CLEAN_FIELDS, *also))
    return first.withColumns({
        "event_time": epoch_to_timestamp(F.col("time_stamp")),
        "product_id": F.nullif(F.trim("product_id"), F.lit("")),
        "price": parse_price(F.col("price")),
        "currency": currency_code(F.col("currency")),
    }).select(*CLEAN_COLUMNS, *also)


def replace_event_table(events: DataFrame, path: str) -> None:
    """Replace the table at ``path`` by ``events``, with a folder for each UTC date.

    Rows are dealt out by date first; a busy date is split over several files, quiet ones get one.
    """
    dated = events.withColumn("event_date", epoch_to_utc_date(F.unix_seconds("event_time")))
    dated.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(path)


def clean_view_events_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Rebuild the stored table of cleaned events (at ``path``, else in a new folder) and return its rows."""
    path = path or new_run_dir(spark, "clean-events")
    replace_event_table(clean_events(read_table(spark, data_dir, "view_records")), path)
    return spark.read.parquet(path).select(*CLEAN_COLUMNS)
