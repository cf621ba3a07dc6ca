"""Documents that contain passages of an evaluation benchmark.

A prefix-filtered join, in native expressions throughout.  Every window of
benchmark words is a sequence of overlapping shingles.  A document can only
hold the window if it holds all of them, so it is enough to look for the one
that is rarest in the corpus.  Where that shingle stands fixes where the window
would have to begin; if it fits into the document there, its words are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gemlytics.llm.staging import staged
from gemlytics.sources.tables import read_table

# Words are runs of digits, letters a-z and anything outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

SHINGLE = 3
# About 100 MB as a broadcast table; a larger benchmark is joined by shuffling.
MAX_BROADCAST_SHINGLES = 2_000_000


def words_of(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; none for null."""
    text = text.cast("string")
    other_capitals = text.rlike(r"[\p{IsUppercase}\p{Lt}&&[^A-Z]]")
    lowered = F.when(other_capitals, F.translate(text, UPPER, LOWER)).otherwise(F.lower(text))
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5) -> DataFrame:
    """``doc_id, text_key, n_words, n_hit, items, contaminated`` for every row of ``docs(doc_id, text)``.

    A window is ``window`` consecutive words of a ``benchmark(item_id, text)`` row, or all of
    its words if it has fewer.  Document words inside any occurrence of a window are hit;
    ``items`` are the distinct item ids with an occurring window, as strings in string order.
    A document is contaminated if at least ``percent`` % of its words, and any, are hit.
    ``text_key`` is a hash of the text: rows that repeat a doc_id are told apart by it.
    A null text has no words; items without words or without an id never match.
    """
    windows = staged(_windows(benchmark, window), "windows")
    shingles = staged(
        windows.select("window_id", "length", F.posexplode("shingles").alias("at", "shingle")), "shingles")
    wanted = shingles.select("shingle").distinct()
    if shingles.count() <= MAX_BROADCAST_SHINGLES:
        wanted = F.broadcast(wanted)
    sizes = [r[0] for r in windows.select(F.least("length", F.lit(SHINGLE))).distinct().collect()]
    docs = docs.select(F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key")).alias("row"),
                       F.col("text").cast("string").alias("text"))
    found = staged(
        docs.select("row", F.posexplode(_shingles(words_of(F.col("text")), sizes)).alias("at", "shingles"))
        .select("row", "at", F.explode("shingles").alias("shingle")).join(wanted, "shingle"), "found")
    hits = _occurrences(docs, found, shingles, windows)
    covered = (
        hits.groupBy("row", "start").agg(F.max("length").alias("length"))
        .withColumn("reached", F.max(F.col("start") + F.col("length")).over(
            Window.partitionBy("row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("new", F.col("start") + F.col("length") - F.greatest("start", F.coalesce("reached", "start")))
        .groupBy("row").agg(F.sum(F.greatest("new", F.lit(0))).alias("n_hit"))
    )
    item_ids = windows.select("window_id", F.explode("item_ids").alias("item_id"))
    named = hits.select("row", "window_id").distinct().join(item_ids, "window_id").groupBy("row").agg(
        F.array_sort(F.collect_set("item_id")).alias("items"))
    counted = docs.select("row", F.coalesce(F.regexp_count("text", F.lit(ANY_CASE_WORD)), F.lit(0)).cast("long").alias("n_words"))
    return (
        counted.join(covered.join(named, "row"), "row", "left")
        .select("row.doc_id", "row.text_key", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                F.coalesce("items", F.array().cast("array<string>")).alias("items"))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words")))
    )


def _windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Distinct windows with their items, length, text and shingle hashes in order."""
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("string"), words_of(F.col("text")).alias("words"))
    length = F.least(F.size("words"), F.lit(window))
    texts = items.where(F.size("words") > 0).select(
        "item_id", length.alias("length"),
        F.explode(F.transform(F.sequence(F.lit(1), F.size("words") - length + 1), lambda at: F.slice("words", at, length))).alias("words"))
    shingles = F.transform(
        F.sequence(F.lit(1), F.col("length") - F.least("length", F.lit(SHINGLE)) + 1),
        lambda at: F.xxhash64(F.array_join(F.slice("words", at, F.least("length", F.lit(SHINGLE))), " ")))
    return (
        texts.groupBy("words", "length").agg(F.collect_set("item_id").alias("item_ids"))
        .select(F.xxhash64("words").alias("window_id"), "item_ids", "length", F.array_join("words", " ").alias("content"),
                shingles.alias("shingles"))
    )


def _shingles(words: Column, sizes: list[int]) -> Column:
    """For each word, the hashes of the shingles of the given sizes that begin there."""
    def beginning_at(all_words: Column) -> Column:
        def at(word: Column, i: Column) -> Column:
            parts = [word] + [F.get(all_words, i + k) for k in range(1, SHINGLE)]
            return F.array(*[F.xxhash64(F.concat_ws(" ", *parts[:n])) for n in sizes])
        return F.transform(all_words, at)

    # The words are computed once and handed on as the only element of an array.
    return F.get(F.transform(F.array(words), beginning_at), F.lit(0))


def _occurrences(docs: DataFrame, found: DataFrame, shingles: DataFrame, windows: DataFrame) -> DataFrame:
    """(row, start, length, window_id) for every occurrence of a window in a document."""
    frequency = found.groupBy("shingle").agg(F.count("*").alias("n"))
    # A window with a shingle that no document has cannot occur.
    rarest = (
        shingles.join(frequency, "shingle", "left").groupBy("window_id", "length")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "shingle")).alias("first"))
        .where("first.n > 0")
        .select("window_id", "length", F.col("first.at").alias("offset"), F.col("first.shingle").alias("shingle"))
    )
    candidates = (
        found.join(rarest, "shingle").select("row", (F.col("at") - F.col("offset")).alias("start"), "length", "window_id")
        .where("start >= 0").groupBy("row").agg(F.collect_list(F.struct("start", "length", "window_id")).alias("candidates"))
    )
    def cut(all_words: Column, candidates: Column) -> Column:
        fitting = F.filter(candidates, lambda c: c["start"] + c["length"] <= F.size(all_words))
        return F.transform(fitting, lambda c: F.struct(
            c["start"].alias("start"), c["length"].alias("length"), c["window_id"].alias("window_id"),
            F.array_join(F.slice(all_words, c["start"] + 1, c["length"]), " ").alias("content")))

    read = docs.join(candidates, "row").select("row", F.explode(F.get(F.transform(
        F.array(words_of(F.col("text"))), lambda all_words: cut(all_words, F.col("candidates"))), F.lit(0))).alias("c"))
    return staged(
        read.select("row", "c.*").join(windows.select("window_id", "content"), ["window_id", "content"])
        .select("row", "start", "length", "window_id").distinct(), "occurrences")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all of their columns."""
    bad = benchmark_overlap(docs, benchmark, window, percent).where("contaminated").select(F.struct("doc_id", "text_key").alias("key")).distinct()
    # The row travels in one column, so its own columns may have any names.
    rows = docs.select(F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key")).alias("key"), F.struct("*").alias("row"))
    return rows.join(bad, "key", "left_anti").select("row.*")


def benchmark_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, which items, and whether it is too much."""
    found = benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
