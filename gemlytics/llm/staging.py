"""Intermediate tables of multi-step jobs, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gemlytics.session import new_run_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet below the session's shared folder and read back.

    Later steps then start from files: they neither repeat the work nor depend
    on what a lost executor held.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
