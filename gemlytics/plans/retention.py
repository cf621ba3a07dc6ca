"""How many customers of each first-purchase month buy again later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gemlytics.functions.dates import first_token, parse_day_month_year
from gemlytics.sources.tables import read_table


def purchases(invoices: DataFrame) -> DataFrame:
    """Invoice lines of known customers with a valid date (``bought_on``), without cancellations."""
    dated = invoices.withColumn("bought_on", parse_day_month_year(first_token(F.col("InvoiceDate"))))
    return dated.where(F.col("CustomerID").isNotNull() & F.col("bought_on").isNotNull() & ~F.col("InvoiceNo").startswith("C"))


def customer_retention(invoices: DataFrame) -> DataFrame:
    """Per cohort (month of the first purchase) and month since: customers who bought, and their share of the cohort.

    A customer's lines become one row per month before they are shuffled, however many there are.
    """
    months = purchases(invoices).select("CustomerID", F.trunc("bought_on", "month").alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("CustomerID"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = months.withColumn("cohort_month", cohort).groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("customers"))
    # All customers of a cohort bought in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_since", size.alias("cohort_size"), "customers", (F.col("customers") / size).alias("retention"))


def customer_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_retention(read_table(spark, data_dir, "invoice_lines"))


# The same result in SQL (DuckDB dialect), used by the tests, over the invoice_lines table.
CUSTOMER_RETENTION_SQL = """
WITH p AS (
  SELECT DISTINCT CustomerID, date_trunc('month', try_strptime(split_part(InvoiceDate, ' ', 1), '%d-%m-%Y'))::DATE AS month
  FROM invoice_lines
  WHERE CustomerID IS NOT NULL AND NOT starts_with(InvoiceNo, 'C')
    AND regexp_full_match(split_part(InvoiceDate, ' ', 1), '[0-9]{2}-[0-9]{2}-[0-9]{4}')),
c AS (SELECT *, min(month) OVER (PARTITION BY CustomerID) AS cohort_month FROM p WHERE month IS NOT NULL),
s AS (SELECT cohort_month, count(DISTINCT CustomerID) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, datediff('month', cohort_month, month)::INTEGER AS months_since, any_value(cohort_size) AS cohort_size,
       count(*) AS customers, count(*)::DOUBLE / any_value(cohort_size) AS retention
FROM c JOIN s USING (cohort_month) GROUP BY cohort_month, months_since
"""
