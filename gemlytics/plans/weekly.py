"""Weekly sales series per country: ranking and growth.

Growth percentages and running totals are computed on the values' decimal form
and rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gemlytics.sources.tables import read_table

# Sixteen digits before the point and fourteen after it; a larger value is an error.
VALUE_DECIMAL = "decimal(30,14)"


def rank_weeks(summary: DataFrame) -> DataFrame:
    """Rank each country's rows by InvoiceValue, highest first; ties share a rank, NULLs last."""
    w = Window.partitionBy("Country").orderBy(F.col("InvoiceValue").desc_nulls_last())
    return summary.withColumn("rank", F.rank().over(w)).orderBy("Country", "rank")


def percent_change(value: Column, prev: Column) -> Column:
    """Growth of ``value`` over ``prev`` in per cent, both exact decimals, rounded once: half away from zero, to 2 places.

    A decimal quotient is rounded by itself.  So whole hundredths are divided off first, which
    leaves no remainder, and what is left decides about the last one.  NULL where ``prev`` is 0.
    """
    change, base = value - prev, F.nullif(F.abs(prev), F.lit(0))
    hundredths = F.abs(change) * F.lit(10_000)
    rest = hundredths % base
    whole = F.round((hundredths - rest) / base) + F.when(rest >= base - rest, 1).otherwise(0)
    return (F.when((change < 0) != (prev < 0), -whole).otherwise(whole) / F.lit(100)).cast("double")


def weekly_growth(summary: DataFrame) -> DataFrame:
    """Per country in week order: percent growth over the previous row and running total."""
    order = Window.partitionBy("Country").orderBy("WeekNumber")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    value = F.col("InvoiceValue").cast(VALUE_DECIMAL)
    prev = F.lag(value, 1).over(order)
    return summary.select(
        *summary.columns,
        F.coalesce(percent_change(value, prev), F.lit(0.0)).alias("PercentGrowth"),
        F.round(F.sum(value).over(running), 2).cast("double").alias("AccumulateValue"),
    ).orderBy("Country", "WeekNumber")


# ---------------------------------------------------------------- jobs


def rank_weeks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_weeks(read_table(spark, data_dir, "weekly_sales"))


def weekly_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_growth(read_table(spark, data_dir, "weekly_sales"))


# The same result in SQL (DuckDB dialect), used by the tests, over the weekly_sales table.
RANK_WEEKS_SQL = """
SELECT *, CAST(rank() OVER (PARTITION BY Country ORDER BY InvoiceValue DESC NULLS LAST) AS INTEGER) AS rank
FROM weekly_sales
ORDER BY Country, rank
"""

WEEKLY_GROWTH_SQL = """
WITH c AS (
  SELECT *, CAST(round(CAST(InvoiceValue AS DECIMAL(20, 2)) * 100) AS BIGINT) AS cents
  FROM weekly_sales),
p AS (
  SELECT *, lag(cents) OVER (PARTITION BY Country ORDER BY WeekNumber) AS prev_cents,
         sum(cents) OVER (PARTITION BY Country ORDER BY WeekNumber
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_cents
  FROM c)
SELECT Country, WeekNumber, NumInvoices, TotalQuantity, InvoiceValue,
       CASE WHEN prev_cents IS NOT NULL AND prev_cents <> 0 AND cents IS NOT NULL
            THEN sign((cents - prev_cents) * prev_cents)
                 * ((abs(cents - prev_cents) * 10000 * 2 + abs(prev_cents)) // (abs(prev_cents) * 2)) / 100.0
            ELSE 0.0 END AS PercentGrowth,
       run_cents / 100.0 AS AccumulateValue
FROM p
ORDER BY Country, WeekNumber
"""
