"""Devices that left items in the cart, for reminders; a stream keeps the list current.

1. The stream remembers the first delivery of every event, so one that is sent again counts once.
2. Each micro-batch writes the events it changed to a log.
3. For the devices in that batch, the carts are worked out again from their log, and written as a new version.

Both tables have a folder for each batch, which a replayed batch replaces: nothing is lost or counted twice.
The result does not depend on how records fall into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gemlytics.functions.timeparts import epoch_to_timestamp, valid_epoch
from gemlytics.operators.decode import decode_records
from gemlytics.plans.cleaning import same_event
from gemlytics.session import new_run_dir
from gemlytics.sources.streams import file_count, files_per_trigger, path_exists, read_event_stream, table_stream_source
from gemlytics.sources.tables import table_path
from gemlytics.streaming.replay import run_available_now

# Every batch reads the log again, so a stored table is taken in no more batches than this, however large it is.
BACKLOG_BATCHES = 8
EVENT = "event_time timestamp, partition int, offset bigint, collection string, product_id string, email_address string"
LOG = f"device_id string, event struct<_id: string, partition: int, offset: bigint>, kept boolean, {EVENT}, batch bigint"
CART = "email_address string, additions bigint, first_added_at timestamp, last_added_at timestamp, products array<string>"
CARTS = f"device_id string, {CART}, batch bigint"


def open_carts(events: DataFrame) -> DataFrame:
    """Per device, the additions to the cart that no checkout followed, from events that are each there once.

    A checkout in the second of an addition closes it.  The e-mail address is the latest one that the device gave.
    """
    given = F.when(F.col("email_address") != "", F.struct("event_time", "partition", "offset", "email_address"))
    devices = events.groupBy("device_id").agg(
        F.max(F.when(F.col("collection") == "checkout_step", F.col("event_time"))).alias("checked_out_at"), F.max(given).alias("given"))
    additions = events.where("collection = 'cart_add'").drop("email_address").join(devices, "device_id")
    return additions.where("checked_out_at is null or event_time > checked_out_at").groupBy("device_id", "given.email_address").agg(
        F.count(F.lit(1)).alias("additions"), F.min("event_time").alias("first_added_at"), F.max("event_time").alias("last_added_at"),
        F.array_sort(F.collect_set("product_id")).alias("products"))


def first_deliveries_so_far(records: DataFrame) -> DataFrame:
    """A stream of events as they now stand: ``first`` delivery, and all ``devices`` that a delivery named.

    Most deliveries say nothing about carts or addresses.  Of these only the time and place are remembered,
    so that they can still take precedence; events that have no other deliveries are left out.
    """
    fields = ["_id", "time_stamp", "device_id", "collection", "product_id", "email_address"]
    events = decode_records(records, keep=["timestamp", "partition", "offset"], fields=fields).where(valid_epoch(F.col("time_stamp")))
    matters = F.col("collection").isin("cart_add", "checkout_step") | (F.col("email_address") != "")
    told = F.when(matters & (F.col("device_id") != ""), F.struct(*fields[1:]))
    return events.select("_id", "timestamp", "partition", "offset", told.alias("told")).groupBy(*same_event()).agg(
        F.min(F.struct("timestamp", "partition", "offset", "told")).alias("first"),
        F.collect_set("told.device_id").alias("devices")).where(F.size("devices") > 0)


def _changes(events: DataFrame) -> DataFrame:
    """A row for each device an event was ever on; ``kept`` where it is still on it."""
    product: Column = F.nullif(F.trim("first.told.product_id"), F.lit(""))
    rows = events.withColumn("device_id", F.explode("devices"))
    return rows.select(
        "device_id", F.struct("_id", F.col("own_partition").alias("partition"), F.col("own_offset").alias("offset")).alias("event"),
        F.col("first.told.device_id").eqNullSafe(F.col("device_id")).alias("kept"),
        epoch_to_timestamp(F.col("first.told.time_stamp")).alias("event_time"), "first.partition", "first.offset", "first.told.collection",
        product.alias("product_id"), "first.told.email_address")


def _replace_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write ``rows`` as those of one batch; other batches stay."""
    rows.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)


def cart_batch_writer(spark: SparkSession, path: str):
    """foreachBatch handler that brings the carts of a batch's devices up to date."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # The state has many small partitions; a file of each would make the log slow to read.
        _replace_batch(_changes(batch).repartition(files_per_trigger(spark)), f"{path}/log", batch_id)
        log = spark.read.schema(LOG).parquet(f"{path}/log").where(F.col("batch") <= batch_id)
        touched = log.where(F.col("batch") == batch_id).select("device_id").distinct()
        history = log.join(touched, "device_id", "left_semi")
        state = F.max_by(F.struct("kept", *[c.split()[0] for c in EVENT.split(", ")]), "batch").alias("state")
        events = history.groupBy("device_id", "event").agg(state).select("device_id", "state.*").where("kept")
        _replace_batch(touched.join(open_carts(events), "device_id", "left"), f"{path}/carts", batch_id)

    return write


def start_open_carts(spark: SparkSession, source: dict, path: str, checkpoint: str, trigger: dict | None = None):
    """Keep the open carts below ``path`` current; returns the running query."""
    records = read_event_stream(spark, source.get("format", "kafka"), source.get("options"), source.get("path"))
    return (
        first_deliveries_so_far(records).writeStream.queryName("openCarts")
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "30 seconds"}))
        .foreachBatch(cart_batch_writer(spark, path))
        .start()
    )


def read_open_carts(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of each device's cart, if anything is in it."""
    if not path_exists(spark, f"{path}/carts"):
        return spark.createDataFrame([], f"device_id string, {CART}")
    newest = F.max_by(F.struct(*[c.split()[0] for c in CART.split(", ")]), "batch").alias("cart")
    carts = spark.read.schema(CARTS).parquet(f"{path}/carts")
    return carts.groupBy("device_id").agg(newest).select("device_id", "cart.*").where("additions > 0")


def open_carts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream over every stored record and return the list it ends with."""
    run = new_run_dir(spark, "open-carts")
    files = max(files_per_trigger(spark), -(-file_count(spark, table_path(data_dir, "view_records")) // BACKLOG_BATCHES))
    source = table_stream_source(spark, data_dir, "view_records", {"maxFilesPerTrigger": str(files)})
    run_available_now(lambda: start_open_carts(spark, source, run, f"{run}/checkpoint", {"availableNow": True}))
    return read_open_carts(spark, run)
