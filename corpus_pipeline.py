"""From raw documents to token files: the stages of a training corpus, in order.

Each stage takes the documents that the one before it kept and returns the same
columns; the last one returns where each document lies in the token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gemlytics.llm.benchmark_overlap import without_benchmark
from gemlytics.llm.languages import in_known_language
from gemlytics.llm.mixing import mixed_documents
from gemlytics.llm.near_copies import without_near_copies
from gemlytics.llm.staging import staged
from gemlytics.llm.token_files import tokenized
from gemlytics.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are in no language."""
    return in_known_language(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_copies(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat too much of the ``benchmark`` table."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of the words."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return each document's place in them."""
    return tokenized(docs)


STAGES = [
    ("known languages", keep_known_languages),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written before the next one starts."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
