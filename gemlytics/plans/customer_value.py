"""Scoring customers by how recently, how often and for how much they bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemlytics.functions.dates import first_token, parse_day_month_year
from gemlytics.operators.ranking import count_below
from gemlytics.plans.sales import exact_line_value
from gemlytics.sinks.files import stored
from gemlytics.sources.tables import read_table

SCORES = {"recency_score": "last_purchase", "frequency_score": "invoices", "value_score": "net_value"}


def customer_value_scores(invoices: DataFrame, levels: int = 5) -> DataFrame:
    """One row per customer with a purchase, with scores from 1 to ``levels`` (best) among all of them.

    Cancellations (invoice numbers with a leading C) lower the value, but are no purchases.  Equal values have equal scores.
    Lines are summed per invoice first, so a customer with very many lines is no burden.
    """
    day = parse_day_month_year(first_token(F.col("InvoiceDate")))
    bought = ~F.col("InvoiceNo").startswith("C")
    per_invoice = (
        invoices.withColumn("day", day).where("CustomerID is not null and day is not null").groupBy("CustomerID", "InvoiceNo")
        .agg(F.max(F.when(bought, F.col("day"))).alias("day"), F.sum(exact_line_value(F.col("Quantity"), F.col("UnitPrice"))).alias("value"))
    )
    customers = stored(
        per_invoice.groupBy("CustomerID")
        .agg(F.max("day").alias("last_purchase"), F.count("day").alias("invoices"), F.round(F.sum("value"), 2).cast("double").alias("net_value"))
        .where("last_purchase is not null"), "customers")
    total = customers.count()
    scored = customers
    for score, column in SCORES.items():
        worse = count_below(customers, column)
        scored = scored.join(worse, column).withColumn(score, (1 + F.call_function("div", F.col("below") * levels, F.lit(total))).cast("int")).drop("below")
    return scored.select("CustomerID", "last_purchase", "invoices", "net_value", *SCORES)


def customer_value_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_value_scores(read_table(spark, data_dir, "invoice_lines"))


# The same result in SQL (DuckDB dialect), used by the tests, over the invoice_lines table.
CUSTOMER_VALUE_SQL = """
WITH l AS (
  SELECT CustomerID, InvoiceNo, NOT starts_with(InvoiceNo, 'C') AS bought, try_strptime(split_part(InvoiceDate, ' ', 1), '%d-%m-%Y')::DATE AS day,
         Quantity * CAST(UnitPrice AS DECIMAL(18, 6)) AS value
  FROM invoice_lines
  WHERE CustomerID IS NOT NULL AND regexp_full_match(split_part(InvoiceDate, ' ', 1), '[0-9]{2}-[0-9]{2}-[0-9]{4}')),
c AS (
  SELECT CustomerID, max(day) FILTER (bought) AS last_purchase, count(DISTINCT InvoiceNo) FILTER (bought) AS invoices,
         CAST(round(sum(value), 2) AS DOUBLE) AS net_value
  FROM l WHERE day IS NOT NULL GROUP BY CustomerID HAVING last_purchase IS NOT NULL)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY net_value) - 1) // count(*) OVER () AS INTEGER) AS value_score
FROM c
"""
