"""Streaming word counts.

* Running counts: three named queries over one source definition, each with
  its own aggregation state and checkpoint, emitting their complete result
  every micro-batch (all words, words with an even count, longer words with an
  odd count).  The state is never evicted; it grows with the vocabulary.
* Per-batch counts: no state at all; every micro-batch is counted on its own
  and its three outputs are written tagged with the batch.

Outputs land in Parquet folders through ``foreachBatch``: a complete result
replaces the folder, a per-batch result replaces that batch's partition, so a
replayed batch id never doubles a row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemlytics.plans.words import (
    batch_word_counts,
    even_count,
    even_counts,
    odd_count_long_word,
    odd_long_words,
    running_word_counts,
    words_of,
)
from gemlytics.operators.heavy_hitters import accumulate_sketch, combine_sketches, top_of_sketch, tracked_items_for
from gemlytics.session import new_run_dir
from gemlytics.sinks.reports import ParquetReportStore
from gemlytics.sources.streams import files_per_trigger, path_exists, read_line_stream, table_stream_source
from gemlytics.sources.tables import read_table
from gemlytics.streaming.replay import replay_slices, run_available_now, stage

RUNNING_QUERIES = {
    "wordCounts": lambda counts: counts,
    "evenCounts": even_counts,
    "oddLengthWords": odd_long_words,
}

# Per-batch outputs and the condition selecting each one's rows.
BATCH_OUTPUTS = {
    "batch_word_counts": lambda: F.lit(True),
    "batch_even_words": even_count,
    "batch_odd_long_words": odd_count_long_word,
}


def _replace_folder(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def start_running_queries(lines: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict,
                          names: list[str] | None = None) -> list:
    """Start the named running-count queries over ``lines``; returns the started queries."""
    # Forget queries that ended before, so waiting for "any" means one of these.
    lines.sparkSession.streams.resetTerminated()
    counts = running_word_counts(lines)
    started = []
    for name in names or list(RUNNING_QUERIES):
        result = RUNNING_QUERIES[name](counts)
        started.append(
            result.writeStream.queryName(name)
            .outputMode("complete")
            .option("checkpointLocation", f"{checkpoint_dir}/{name}")
            .trigger(**trigger)
            .foreachBatch(_replace_folder(f"{out_dir}/{name}"))
            .start()
        )
    return started


def await_any(spark: SparkSession, queries: list) -> None:
    """Block until one of the queries stops, then until all have (each is ``availableNow``)."""
    spark.streams.awaitAnyTermination()
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    spark.streams.resetTerminated()


def run_running_counts(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    """Stream the stored ``text_lines`` through the named running queries; final outputs by name."""
    run = new_run_dir(spark, "word-stream")
    source = table_stream_source(spark, data_dir, "text_lines", {"maxFilesPerTrigger": str(files_per_trigger(spark))})
    lines = read_line_stream(spark, "parquet", source["options"], source["path"])
    queries = start_running_queries(lines, f"{run}/out", f"{run}/checkpoint", {"availableNow": True}, names)
    await_any(spark, queries)
    return {name: spark.read.parquet(f"{run}/out/{name}") for name in names}


def running_word_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_running_counts(spark, data_dir, ["wordCounts"])["wordCounts"]


def running_even_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_running_counts(spark, data_dir, ["evenCounts"])["evenCounts"]


def running_odd_long_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_running_counts(spark, data_dir, ["oddLengthWords"])["oddLengthWords"]


def running_word_count_streams_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three named queries from one source; final outputs tagged by query name."""
    outputs = run_running_counts(spark, data_dir, list(RUNNING_QUERIES))
    tagged = [df.select(F.lit(name).alias("query"), "word", "count") for name, df in outputs.items()]
    return reduce(DataFrame.unionByName, tagged)


BATCH_OUTPUT_TABLE = "word_counts_by_batch"


def tagged_batch_outputs(lines: DataFrame) -> DataFrame:
    """The three per-batch outputs of ``lines`` as one table tagged by ``output``.

    The counts are aggregated once; each output keeps the rows its condition
    selects.
    """
    names = list(BATCH_OUTPUTS)
    tagged = batch_word_counts(lines).select(
        F.explode(F.array(*[F.lit(name) for name in names])).alias("output"), "batch_no", "word", "count"
    )
    keep = F.lit(False)
    for name, condition in BATCH_OUTPUTS.items():
        keep = keep | ((F.col("output") == name) & condition())
    return tagged.where(keep)


def per_batch_writer(store: ParquetReportStore):
    """foreachBatch handler: count this micro-batch alone and write its three outputs in one job."""

    def write(batch: DataFrame, batch_id: int) -> None:
        store.replace_batch(BATCH_OUTPUT_TABLE, tagged_batch_outputs(batch), batch_id)

    return write


def batch_word_count_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``text_lines`` one ``batch_no`` per micro-batch, in order, with no state
    between batches; return all outputs tagged by output name."""
    run = new_run_dir(spark, "batch-word-stream")
    stage(read_table(spark, data_dir, "text_lines"), f"{run}/staged", "batch_no")
    store = ParquetReportStore(spark, f"{run}/out")
    source = f"{run}/source"

    def run_once() -> None:
        lines = read_line_stream(spark, "parquet", {}, source, schema="line_id bigint, value string, batch_no int")
        run_available_now(
            lambda: lines.writeStream.queryName("batchWordCounts")
            .option("checkpointLocation", f"{run}/checkpoint")
            .trigger(availableNow=True)
            .foreachBatch(per_batch_writer(store))
            .start()
        )

    replay_slices(spark, f"{run}/staged", "batch_no", source, run_once)
    return store.read(BATCH_OUTPUT_TABLE).select("output", "batch_no", "word", "count")


# ---------------------------------------------------------------- approximate top words

SUMMARY_VERSION = "version"


def _latest_sketch(spark: SparkSession, path: str, before: int):
    """The stored sketch of the latest batch before ``before``, or None."""
    if not path_exists(spark, path):
        return None
    stored = spark.read.parquet(path)
    latest = stored.where(F.col(SUMMARY_VERSION) < before).agg(F.max(SUMMARY_VERSION)).first()[0]
    if latest is None:
        return None
    return stored.where(F.col(SUMMARY_VERSION) == latest).select("sketch")


def summary_batch_writer(spark: SparkSession, path: str, tracked: int):
    """foreachBatch handler folding a micro-batch into the word sketch.

    The sketch after batch N is stored as version N (dynamic partition
    overwrite), built from the latest version before N.  A replayed batch
    therefore rebuilds the same version from the same input instead of
    counting its words twice.  The state is one sketch row of bounded size.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = accumulate_sketch(words_of(batch), "word", tracked)
        previous = _latest_sketch(spark, path, int(batch_id))
        merged = fresh if previous is None else combine_sketches(fresh.unionByName(previous))
        (
            merged.withColumn(SUMMARY_VERSION, F.lit(int(batch_id)).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(SUMMARY_VERSION)
            .parquet(path)
        )

    return write


def top_of_summary(spark: SparkSession, path: str, k: int) -> DataFrame:
    return top_of_sketch(_latest_sketch(spark, path, 2**62), "word", k)


def approx_top_words_stream_job(spark: SparkSession, data_dir: str, k: int = 20, max_error: float = 0.001) -> DataFrame:
    """Stream ``text_lines`` keeping only a bounded word sketch as state; return its top ``k``."""
    run = new_run_dir(spark, "approx-words-stream")
    source = table_stream_source(spark, data_dir, "text_lines", {"maxFilesPerTrigger": str(files_per_trigger(spark))})
    lines = read_line_stream(spark, "parquet", source["options"], source["path"])
    writer = summary_batch_writer(spark, f"{run}/summary", tracked_items_for(k, max_error))
    run_available_now(
        lambda: lines.writeStream.queryName("approxTopWords")
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .foreachBatch(writer)
        .start()
    )
    return top_of_summary(spark, f"{run}/summary", k)
