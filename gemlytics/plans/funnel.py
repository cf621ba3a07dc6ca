"""Daily conversion funnel per store.

For each store and UTC day: devices seen, devices that viewed a product page,
added to the cart, reached a checkout step, and did all three that day.
Events without an event time or a device id are left out; a NULL store is a
group of its own.

Devices are first reduced to one row per store, day and device (flags of the
stages reached), so a store with a large share of the traffic is spread over
its devices before the per-store counts; both steps pre-aggregate map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemlytics.functions.timeparts import time_columns
from gemlytics.operators.decode import decode_records
from gemlytics.sources.tables import read_table

# Event kinds (the ``collection`` field) that mark each funnel stage.
VIEW_KIND = "product_page_view"
CART_KIND = "cart_add"
CHECKOUT_KIND = "checkout_step"


def store_conversion_funnel(records: DataFrame) -> DataFrame:
    events = decode_records(records, keep=[], fields=["time_stamp", "device_id", "store_id", "collection"])
    days = events.withColumn("local_time_convert", time_columns(F.col("time_stamp"))["local_time_convert"])
    usable = days.where(F.col("device_id").isNotNull() & F.col("local_time_convert").isNotNull())
    kind = F.col("collection")
    per_device = usable.groupBy("store_id", "local_time_convert", "device_id").agg(
        F.bool_or(F.coalesce(kind == VIEW_KIND, F.lit(False))).alias("viewed"),
        F.bool_or(F.coalesce(kind == CART_KIND, F.lit(False))).alias("added"),
        F.bool_or(F.coalesce(kind == CHECKOUT_KIND, F.lit(False))).alias("checked_out"),
    )
    return per_device.groupBy("store_id", "local_time_convert").agg(
        F.count(F.lit(1)).alias("devices"),
        F.count_if("viewed").alias("viewed"),
        F.count_if("added").alias("added_to_cart"),
        F.count_if("checked_out").alias("checked_out"),
        F.count_if(F.col("viewed") & F.col("added") & F.col("checked_out")).alias("full_funnel"),
    )


def store_conversion_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_conversion_funnel(read_table(spark, data_dir, "view_records"))
