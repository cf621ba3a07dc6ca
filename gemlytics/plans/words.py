"""Word counts over lines of text.

A word is a piece between single spaces: empty pieces are words, and case,
punctuation, tabs and Unicode form are kept.  Length tests count Unicode
code points.  The per-batch counts restart with every micro-batch
(``batch_no``); the running counts cover all lines seen so far.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gemlytics.functions.text import explode_words
from gemlytics.operators.heavy_hitters import approx_top_values
from gemlytics.sources.tables import read_table


def words_of(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return lines.select(*keep, explode_words(F.col("value")).alias("word"))


def batch_word_counts(lines: DataFrame) -> DataFrame:
    """Words counted within each batch (``batch_no``)."""
    return words_of(lines, ["batch_no"]).groupBy("batch_no", "word").count()


def running_word_counts(lines: DataFrame) -> DataFrame:
    """Words counted over all lines."""
    return words_of(lines).groupBy("word").count()


def even_count() -> Column:
    return F.col("count") % 2 == 0


def odd_count_long_word() -> Column:
    """An odd count and a word of more than one code point."""
    return (F.length("word") > 1) & (F.col("count") % 2 == 1)


def even_counts(counts: DataFrame) -> DataFrame:
    return counts.where(even_count())


def odd_long_words(counts: DataFrame) -> DataFrame:
    return counts.where(odd_count_long_word())


def approx_top_words(lines: DataFrame, k: int = 20, max_error: float = 0.001) -> DataFrame:
    """The ``k`` most frequent words, from a bounded frequent-items sketch (see heavy_hitters)."""
    return approx_top_values(words_of(lines), "word", k, max_error)


# ---------------------------------------------------------------- jobs


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def batch_word_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_word_counts(_lines(spark, data_dir))


def batch_even_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return even_counts(batch_word_counts(_lines(spark, data_dir)))


def batch_odd_long_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return odd_long_words(batch_word_counts(_lines(spark, data_dir)))


def approx_top_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_words(_lines(spark, data_dir))


# The same result in SQL (DuckDB dialect), used by the tests, over the text_lines table.
BATCH_WORD_COUNTS_SQL = """
SELECT batch_no, word, count(*) AS count
FROM (SELECT batch_no, unnest(string_split(value, ' ')) AS word FROM text_lines)
GROUP BY batch_no, word
"""

BATCH_EVEN_WORDS_SQL = f"SELECT * FROM ({BATCH_WORD_COUNTS_SQL}) WHERE count % 2 = 0"

BATCH_ODD_LONG_WORDS_SQL = f"SELECT * FROM ({BATCH_WORD_COUNTS_SQL}) WHERE count % 2 = 1 AND length(word) > 1"

RUNNING_WORD_COUNTS_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines)
GROUP BY word
"""

RUNNING_EVEN_WORDS_SQL = f"SELECT * FROM ({RUNNING_WORD_COUNTS_SQL}) WHERE count % 2 = 0"

RUNNING_ODD_LONG_WORDS_SQL = f"SELECT * FROM ({RUNNING_WORD_COUNTS_SQL}) WHERE count % 2 = 1 AND length(word) > 1"
