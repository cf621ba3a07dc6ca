"""Web pages as WARC archives: writing them, and reading them back in parallel.

An archive is split into byte ranges, and a range may begin anywhere, even
inside a page that itself quotes an archive.  Every place where the text
``WARC/1.1`` begins a line is only a candidate; its header says where the next
record must begin.  A candidate is a record exactly if that chain, followed
from the start of the file, reaches it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gemlytics.llm.staging import staged
from gemlytics.session import new_run_dir
from gemlytics.sources.tables import read_table

MAGIC = "WARC/1.1\r\n"
BREAK = "\r\n\r\n"
PAGE_URN = "urn:page:"
# Repeated digests go to every executor up to this many (about 100 MB); more are joined by shuffling the pages.
MAX_BROADCAST_DIGESTS = 1_000_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in base32, as WARC headers give it."""
    hexed = F.sha1(payload.cast("binary"))
    groups = [F.lpad(F.conv(F.substring(hexed, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """One record per row of ``pages(page_id, url, html)``, one archive file per task.

    The payload is the html (null: empty) behind a short HTTP header.  Of rows with equal
    payloads of at least ``min_revisit_bytes`` bytes, the one with the largest page_id is a
    ``response``; the others are ``revisit`` records that refer to it and carry no payload.
    Rows that share the largest page_id are all responses.  Line breaks in a url are
    percent-encoded; a null url or page_id is left out of the header.  Pages carry no time of
    their own, so a record's date is when it was written.
    """
    rows = pages.select(
        F.col("page_id").cast("long"), F.regexp_replace(F.regexp_replace(F.col("url").cast("string"), "\r", "%0D"), "\n", "%0A").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("payload"))
    digest = payload_digest(F.col("payload"))
    repeated = staged(
        rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy(digest.alias("digest"))
        .agg(F.max("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated")
    if repeated.count() <= MAX_BROADCAST_DIGESTS:
        repeated = F.broadcast(repeated)
    records = rows.withColumn("digest", digest).join(repeated, "digest", "left").withColumn(
        "revisit", F.coalesce(~F.col("page_id").eqNullSafe(F.col("first_id")) & F.col("first_id").isNotNull(), F.lit(False)))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(BREAK))
    block = F.concat(http, F.when(F.col("revisit"), "").otherwise(F.col("payload")))
    header = F.concat_ws(
        "\r\n",
        F.concat(F.lit(MAGIC + "WARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response")),
        F.concat(F.lit(f"WARC-Record-ID: <{PAGE_URN}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(F.col("revisit"), F.concat(F.lit(f"WARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: <{PAGE_URN}"),
                                          F.col("first_id").cast("string"), F.lit(">"))),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    # The blank lines that end a record are what the text writer puts after each row.
    records.select(F.concat(header, F.lit(BREAK), block).alias("record")).write.option("lineSep", BREAK).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, url, record_type, refers_to, payload_bytes, payload_digest`` per record below ``path``.

    Bytes and digest of a response are measured on the payload read; a revisit gives those of
    the payload it refers to.  Records behind a damaged one cannot be trusted to be records and
    are not returned.
    """
    pieces = staged(_placed(_pieces(spark, path).select(
        "file", "split", "row", "bytes", *_header_fields(F.col("value")), *_payload_fields(F.col("value")))), "pieces")
    candidates = pieces.where("content_bytes is not null").withColumn(
        "next", F.col("offset") + len(MAGIC) + F.col("head_bytes") + len(BREAK) + F.col("content_bytes") + len(BREAK))
    records = candidates.join(reachable(candidates.select("file", "split", "offset", "next")), ["file", "offset"])
    whole = F.col("next") == F.col("offset") + len(MAGIC) + F.col("bytes")
    broken = staged(records.where(~whole).select("file", "offset", "next"), "quoting")
    if not broken.isEmpty():
        joined = _joined_payloads(spark, path, broken)
        records = records.drop("payload_bytes", "payload_digest").join(joined, ["file", "offset"], "left").join(
            pieces.select("file", "offset", F.col("payload_bytes").alias("own_bytes"), F.col("payload_digest").alias("own_digest")),
            ["file", "offset"]).withColumns({
                "payload_bytes": F.coalesce("payload_bytes", "own_bytes"), "payload_digest": F.coalesce("payload_digest", "own_digest")})
    revisit = F.col("record_type") == "revisit"
    return records.select(
        "page_id", "url", "record_type", "refers_to",
        F.when(revisit, F.col("http_bytes")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.col("digest")).otherwise(F.col("payload_digest")).alias("payload_digest"))


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The text between one magic line and the next, numbered within its part of a file."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"), F.octet_length("value").cast("long").alias("bytes"))


def _placed(pieces: DataFrame) -> DataFrame:
    """``pieces`` with the offset in the file of the magic line before each."""
    sizes = pieces.groupBy("file", "split").agg(F.sum(F.col("bytes") + len(MAGIC)).alias("size"))
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file", "split", F.coalesce(F.sum("size").over(before("file").orderBy("split")), F.lit(0)).alias("base"))
    inside = F.coalesce(F.sum(F.col("bytes") + len(MAGIC)).over(before("file", "split").orderBy("row")), F.lit(0))
    return pieces.withColumn("inside", inside).join(starts, ["file", "split"]).withColumn(
        "offset", F.col("base") + F.col("inside") - len(MAGIC)).drop("inside", "base", "row")


def _header_fields(value: Column) -> list[Column]:
    head = F.substring_index(value, BREAK, 1)
    field = lambda name, pattern: F.nullif(F.regexp_extract(head, rf"(?m)^{name}: {pattern}\r?$", 1), F.lit(""))
    http = F.substring_index(F.substring_index(value, BREAK, 2), BREAK, -1)
    return [
        F.octet_length(head).cast("long").alias("head_bytes"),
        field("Content-Length", r"(\d{1,18})").cast("long").alias("content_bytes"),
        field("WARC-Type", "(.*)").alias("record_type"),
        field("WARC-Record-ID", f"<{PAGE_URN}(.*)>").cast("long").alias("page_id"),
        field("WARC-Refers-To", f"<{PAGE_URN}(.*)>").cast("long").alias("refers_to"),
        field("WARC-Target-URI", "(.*)").alias("url"),
        field("WARC-Payload-Digest", "sha1:(.*)").alias("digest"),
        F.nullif(F.regexp_extract(http, r"(?m)^Content-Length: (\d{1,18})\r?$", 1), F.lit("")).cast("long").alias("http_bytes"),
    ]


def _payload_fields(value: Column) -> list[Column]:
    """Size and digest of what follows the two headers, without the blank lines at the end."""
    headers = F.length(F.substring_index(value, BREAK, 2)) + len(BREAK)
    payload = F.substring(value, headers + 1, F.greatest(F.length(value) - headers - len(BREAK), F.lit(0)))
    return [F.octet_length(payload).cast("long").alias("payload_bytes"), payload_digest(payload).alias("payload_digest")]


def reachable(candidates: DataFrame) -> DataFrame:
    """(file, offset) of the candidates that the chain from each file's start reaches.

    ``candidates(file, split, offset, next)`` may hold any offsets.  Within a split the chains are
    followed in one go; what is left is one jump per split, and doubling the jumps reaches
    the end of a file in a logarithmic number of rounds.
    """
    spark = candidates.sparkSession
    exits = staged(candidates.groupBy("file", "split").applyInPandas(_exits, "file string, offset long, next long"), "exits")
    # Only places where a chain enters a split matter from here on.
    entered = exits.select("file", F.col("next").alias("offset")).distinct()
    jumps = staged(exits.join(entered, ["file", "offset"], "left_semi").union(exits.where("offset = 0")).distinct(), "jumps")
    reached = spark.createDataFrame([], "file string, offset long").union(jumps.where("offset = 0").select("file", "offset"))
    count = 0
    while True:
        reached = staged(reached.union(
            reached.join(jumps, ["file", "offset"]).select("file", F.col("next").alias("offset"))).distinct(), "reached")
        if reached.count() == count:
            break
        count = reached.count()
        further = jumps.select("file", F.col("offset").alias("next"), F.col("next").alias("later"))
        jumps = staged(jumps.join(further, ["file", "next"]).select("file", "offset", F.col("later").alias("next")), "jumps")
    marked = candidates.join(reached.withColumn("entry", F.lit(True)), ["file", "offset"], "left").select(
        "file", "split", "offset", "next", F.coalesce("entry", F.lit(False)).alias("entry"))
    return marked.groupBy("file", "split").applyInPandas(_chain, "file string, offset long")


def _exits(rows: pd.DataFrame) -> pd.DataFrame:
    """For each candidate of a split, the first place at or beyond the split's end that its chain leads to."""
    rows = rows.sort_values("offset", ascending=False)
    last, exits = rows["offset"].max(), {}
    for offset, following in zip(rows["offset"].tolist(), rows["next"].tolist()):
        exits[offset] = following if following > last else exits.get(following, -1)
    return rows[["file", "offset"]].assign(next=[exits[o] for o in rows["offset"].tolist()])


def _chain(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("offset")
    found, keep = set(rows.loc[rows["entry"], "offset"]), []
    for offset, following in zip(rows["offset"].tolist(), rows["next"].tolist()):
        keep.append(offset in found)
        if keep[-1]:
            found.add(following)
    return rows.loc[keep, ["file", "offset"]]


def _joined_payloads(spark: SparkSession, path: str, records: DataFrame) -> DataFrame:
    """Size and digest of payloads that quote a magic line, put together from their pieces."""
    files = [r["file"] for r in records.select("file").distinct().collect()]
    pieces = _placed(_pieces(spark, path).where(F.col("file").isin(files)))
    # Records do not overlap, so a piece belongs to the last record that begins at or before it.  Only offsets
    # are put in order for that; texts are fetched for the pieces of quoting records alone.
    starts = records.select("file", "offset", F.col("offset").alias("record"), F.col("next").alias("stop"), F.lit(0).alias("kind"))
    order = Window.partitionBy("file").orderBy("offset", "kind").rowsBetween(Window.unboundedPreceding, 0)
    none = F.lit(None).cast("long")
    places = staged(
        starts.union(pieces.select("file", "offset", none, none, F.lit(1)))
        .withColumn("record", F.last("record", ignorenulls=True).over(order))
        .withColumn("stop", F.last("stop", ignorenulls=True).over(order))
        .where("kind = 1 and offset < stop").select("file", "offset", "record"), "quoted-places")
    owned = pieces.select("file", "offset", "value").join(places, ["file", "offset"])
    whole = owned.groupBy("file", "record").agg(F.array_sort(F.collect_list(F.struct("offset", "value"))).alias("parts")).select(
        "file", F.col("record").alias("offset"), F.array_join(F.transform("parts", lambda p: p["value"]), MAGIC).alias("value"))
    return whole.select("file", "offset", *_payload_fields(F.col("value")))


def archived_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back: its record, payload size and digest."""
    path = new_run_dir(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
