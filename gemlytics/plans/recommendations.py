"""Products viewed on the same devices, for the shop's recommendation box.

Counting pairs device by device makes as many rows as a device's products
squared, so a bot that opens the whole catalogue would keep one task busy for ever.
Two things keep this even, and leave no device or product out:

* a product that only one device viewed is in no pair of two devices, so it is
  dropped before pairs are made;
* a device's products are dealt into chunks of bounded size, and every two
  chunks meet on their own, wherever there is room.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gemlytics.plans.cleaning import clean_events
from gemlytics.sinks.files import stored
from gemlytics.sources.tables import read_table

CHUNK_PRODUCTS = 256


def viewed_products(events: DataFrame) -> DataFrame:
    """Distinct ``device_id, product_id`` of the product page views among cleaned ``events``."""
    pages = events.where("collection = 'product_page_view' and product_id is not null and device_id != ''")
    return pages.select("device_id", "product_id").distinct()


def shared_devices(viewed: DataFrame, min_devices: int = 2, chunk_products: int = CHUNK_PRODUCTS) -> DataFrame:
    """``a, b, devices`` for every two products a < b that at least ``min_devices`` devices viewed both."""
    sizes = viewed.groupBy("device_id").agg(F.ceil(F.count("*") / chunk_products).cast("int").alias("chunks"))
    dealt = viewed.join(sizes, "device_id").withColumn("chunk", F.pmod(F.xxhash64("product_id"), F.col("chunks")).cast("int"))
    chunks = dealt.groupBy("device_id", "chunks", "chunk").agg(F.collect_list("product_id").alias("products"))
    # Chunk i meets itself and all later ones at the place (i, j).
    lower = chunks.select("device_id", F.col("chunk").alias("i"), F.explode(F.expr("sequence(chunk, chunks - 1)")).alias("j"), F.col("products").alias("left"))
    upper = chunks.select("device_id", F.explode(F.expr("sequence(0, chunk)")).alias("i"), F.col("chunk").alias("j"), F.col("products").alias("right"))
    met = lower.join(upper, ["device_id", "i", "j"])
    pairs = met.select("i", "j", "right", F.explode("left").alias("x")).select("i", "j", "x", F.explode("right").alias("y"))
    # Within a chunk every pair comes up in both orders.
    return (
        pairs.where("x != y and (i != j or x < y)")
        .groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.count("*").alias("devices"))
        .where(F.col("devices") >= min_devices)
    )


def products_viewed_together(events: DataFrame, top: int = 10, min_devices: int = 2) -> DataFrame:
    """For each product, the ``top`` others by the share of devices that viewed both among those that viewed either."""
    viewed = stored(viewed_products(events), "viewed-products")
    counts = stored(viewed.groupBy("product_id").agg(F.count("*").alias("n")).where(F.col("n") >= min_devices), "product-devices")
    pairs = shared_devices(viewed.join(counts.select("product_id"), "product_id", "left_semi"), min_devices)
    for side in ("a", "b"):
        pairs = pairs.join(counts.select(F.col("product_id").alias(side), F.col("n").alias(f"n_{side}")), side)
    both = F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("related_product_id")),
                             F.struct(F.col("b").alias("product_id"), F.col("a").alias("related_product_id"))))
    similarity = F.col("devices") / (F.col("n_a") + F.col("n_b") - F.col("devices"))
    best = Window.partitionBy("product_id").orderBy(F.desc("similarity"), F.desc("devices"), "related_product_id")
    return (
        pairs.select(both.alias("pair"), "devices", similarity.alias("similarity")).select("pair.*", "devices", "similarity")
        .withColumn("position", F.row_number().over(best)).where(F.col("position") <= top)
    )


def products_viewed_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return products_viewed_together(clean_events(read_table(spark, data_dir, "view_records")))
