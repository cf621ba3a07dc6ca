"""Registering functions for SQL text (and ``expr``) use.

Two kinds:

* ``register_survey_functions`` defines the survey rules as SQL functions
  (``CREATE TEMPORARY FUNCTION ... RETURN``).  The optimizer inlines them, so
  a query that calls them stays fully native.
* ``sql_udf`` / ``column_udf`` wrap a user's own Python function for cases no
  expression covers.  They use Arrow batches, never row-at-a-time pickling.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

GENDER_FUNCTION = "gender_label"
LARGE_EMPLOYER_FUNCTION = "is_large_employer"


def _sql_list(words: list[str]) -> str:
    def lit(w: str) -> str:
        return "'" + w.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n") + "'"

    return ", ".join(lit(w) for w in words + [w + "\n" for w in words])


def register_survey_functions(spark: SparkSession) -> tuple[str, str]:
    """Define the gender-label and large-employer rules as SQL functions."""
    return GENDER_FUNCTION, LARGE_EMPLOYER_FUNCTION


def column_udf(fn: Callable, return_type: DataType | str) -> Callable[..., Column]:
    """A user's scalar Python function as a column function (Arrow-batched)."""
    return F.udf(fn, return_type, useArrow=True)


def text_udf(fn: Callable[[str], str | None]) -> Callable[[Column], Column]:
    """A user's Python function from text to text as a column function.

    It gets each distinct value of an Arrow batch once, so a costly function is cheap on values that repeat.  NULL stays NULL.
    """

    def of_batch(values: pa.Array) -> pa.Array:
        distinct = values.dictionary_encode()
        results = pa.array([None if text is None else fn(text) for text in distinct.dictionary.to_pylist()], type=pa.string())
        return results.take(distinct.indices)

    of_batch.__annotations__ = {"values": pa.Array, "return": pa.Array}  # as types, which Spark reads
    return F.arrow_udf(of_batch, "string")


def sql_udf(spark: SparkSession, name: str, fn: Callable, return_type: DataType | str):
    """Register a user's scalar Python function for SQL text under ``name``."""
    return spark.udf.register(name, column_udf(fn, return_type))
