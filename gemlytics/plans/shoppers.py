"""Shoppers behind the identifiers of the clickstream: who they are, and how to forget them."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemlytics.operators.components import connected_components
from gemlytics.operators.decode import decode_records, parse_event
from gemlytics.sinks.files import stored
from gemlytics.sources.tables import read_table

IDENTIFIERS = ["device_id", "email_address", "user_id_db"]


def shopper_identities(events: DataFrame) -> DataFrame:
    """Every identifier in decoded ``events``, with the shopper it belongs to and how many records carry it.

    Identifiers in one record belong to one shopper, and so does all that further records link to them.  A shopper goes by
    their first identifier, written as its kind, a colon and the text; that text also orders identifiers.
    """
    named = [F.when(F.col(kind) != "", F.concat(F.lit(f"{kind}:"), F.col(kind))).alias(kind) for kind in IDENTIFIERS]
    groups = stored(events.select(*named).groupBy(*IDENTIFIERS).agg(F.count("*").alias("records")), "identifiers")
    links = reduce(DataFrame.union, [groups.select(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in combinations(IDENTIFIERS, 2)])
    each = F.explode(F.array(*IDENTIFIERS)).alias("node")
    counts = groups.select(each, "records").where("node is not null").groupBy("node").agg(F.sum("records").alias("records"))
    return counts.join(connected_components(links), "node", "left").select(
        F.substring_index("node", ":", 1).alias("kind"), F.expr("substr(node, instr(node, ':') + 1)").alias("identifier"),
        F.coalesce("component", "node").alias("shopper_id"), "records")


def shopper_identities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shopper_identities(decode_records(read_table(spark, data_dir, "view_records"), fields=IDENTIFIERS))


def erased(records: DataFrame, requests: DataFrame) -> DataFrame:
    """All ``records`` with their ``outcome``, and without the payloads of shoppers who asked to be forgotten.

    ``requests`` has an ``email_address`` per row.  Besides records with a requested address, those go that share a device or a user
    id with one.  Nobody can tell whose an unreadable payload is; it stays and is marked.
    """
    event = parse_event(F.col("value"), IDENTIFIERS)
    events = records.select(*records.columns, F.inline(F.array(F.struct(event.isNotNull().alias("readable"), *[F.nullif(event[k], F.lit("")).alias(k) for k in IDENTIFIERS]))))
    wanted = requests.select("email_address").where("email_address != ''").distinct()
    named = stored(events.join(wanted, "email_address", "left_semi").select(*IDENTIFIERS).distinct(), "erased-identifiers")
    for kind in IDENTIFIERS:
        gone = named.select(kind).where(F.col(kind).isNotNull()).distinct().withColumn(f"by_{kind}", F.lit(True))
        events = events.join(gone, kind, "left")
    asked = reduce(lambda a, b: a | b, [F.col(f"by_{kind}").isNotNull() for kind in IDENTIFIERS])
    unreadable = ~F.col("readable") & (F.length("value") > 0)
    outcome = F.when(asked, "erased").when(unreadable, "unreadable").otherwise("kept")
    rest = [c for c in records.columns if c != "value"]
    return events.select(*rest, outcome.alias("outcome"), F.when(~asked, F.col("value")).alias("value"))


def erase_from_archive(spark: SparkSession, archive: str, requests: DataFrame) -> DataFrame:
    """Rewrite the records stored at ``archive`` so that no payload of a requester stays in its files; return them with their outcome."""
    # The archive is read to its end before it is replaced.
    result = stored(erased(spark.read.parquet(archive), requests), "archive")
    result.drop("outcome").write.mode("overwrite").parquet(archive)
    return result
