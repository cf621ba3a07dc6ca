"""Online-retail invoice analyses.

The invoice year comes from the text of ``InvoiceDate`` before its first
space, read strictly as ``dd-MM-yyyy``; anything else is the NULL year.
Customer spend is summed exactly on decimal prices and rounded half away from
zero to cents before ordering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gemlytics.functions.dates import invoice_year
from gemlytics.sources.tables import read_table

# The product of a quantity and a price in these types is exact and fits Spark's 38 digits.
PRICE_DECIMAL = "decimal(25,13)"
QUANTITY_DECIMAL = "decimal(12,0)"


def with_year(invoices: DataFrame) -> DataFrame:
    return invoices.withColumn("Year", invoice_year(F.col("InvoiceDate")))


def exact_line_value(quantity: Column, unit_price: Column) -> Column:
    return quantity.cast(QUANTITY_DECIMAL) * unit_price.cast(PRICE_DECIMAL)


def sales_by_country_year(invoices: DataFrame) -> DataFrame:
    """Per country and year: lines, total quantity and unrounded total value."""
    return (
        with_year(invoices)
        .groupBy("Country", "Year")
        .agg(
            F.count(F.lit(1)).alias("num_invoices"),
            F.sum("Quantity").alias("total_quantity"),
            F.sum(F.col("Quantity") * F.col("UnitPrice")).alias("invoice_value"),
        )
        .orderBy("Country", "Year")
    )


def customer_spend(invoices: DataFrame, keys: list[str]) -> DataFrame:
    """Exact spend per ``keys`` (which include CustomerID), rounded to cents."""
    return (
        invoices.where(F.col("CustomerID").isNotNull())
        .groupBy(*keys)
        .agg(F.round(F.sum(exact_line_value(F.col("Quantity"), F.col("UnitPrice"))), 2).alias("spend"))
    )


def top_customers(invoices: DataFrame, year: int = 2010, k: int = 10) -> DataFrame:
    """The ``k`` customers who spent most in ``year`` (ties by customer id)."""
    spend = customer_spend(with_year(invoices).where(F.col("Year") == year), ["CustomerID"])
    return (
        spend.orderBy(F.desc("spend"), F.asc("CustomerID"))
        .limit(k)
        .select("CustomerID", F.col("spend").cast("double").alias("invoice_value"))
    )


def top_customers_by_year(invoices: DataFrame, k: int = 10) -> DataFrame:
    """Per year, the ``k`` biggest-spending customers with their position.

    The position filter lets Spark keep only each year's top rows on the map
    side before shuffling, so a year with millions of customers never sorts
    them all in one task.
    """
    spend = customer_spend(with_year(invoices).where(F.col("Year").isNotNull()), ["Year", "CustomerID"])
    w = Window.partitionBy("Year").orderBy(F.desc("spend"), F.asc("CustomerID"))
    return (
        spend.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= k)
        .select("Year", "CustomerID", F.col("spend").cast("double").alias("invoice_value"), "position")
    )


# ---------------------------------------------------------------- jobs


def _invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def sales_by_country_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by_country_year(_invoices(spark, data_dir))


def top_customers_2010_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_customers(_invoices(spark, data_dir), year=2010, k=10)


def top_customers_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_customers_by_year(_invoices(spark, data_dir), k=10)


# The same result in SQL (DuckDB dialect), used by the tests, over the invoice_lines table.
_YEAR_SQL = """CASE WHEN regexp_full_match(split_part(InvoiceDate, ' ', 1), '[0-9]{2}-[0-9]{2}-[0-9]{4}')
            THEN CAST(year(try_strptime(split_part(InvoiceDate, ' ', 1), '%d-%m-%Y')) AS INTEGER) END"""

SALES_BY_COUNTRY_YEAR_SQL = f"""
SELECT Country, Year, count(*) AS num_invoices, CAST(sum(Quantity) AS BIGINT) AS total_quantity,
       sum(Quantity * UnitPrice) AS invoice_value
FROM (SELECT *, {_YEAR_SQL} AS Year FROM invoice_lines)
GROUP BY Country, Year
ORDER BY Country NULLS FIRST, Year NULLS FIRST
"""

TOP_CUSTOMERS_2010_SQL = f"""
SELECT CustomerID, CAST(round(sum(Quantity * CAST(UnitPrice AS DECIMAL(18, 6))), 2) AS DOUBLE) AS invoice_value
FROM (SELECT *, {_YEAR_SQL} AS Year FROM invoice_lines)
WHERE Year = 2010 AND CustomerID IS NOT NULL
GROUP BY CustomerID
ORDER BY invoice_value DESC, CustomerID
LIMIT 10
"""

TOP_CUSTOMERS_BY_YEAR_SQL = f"""
SELECT Year, CustomerID, CAST(spend AS DOUBLE) AS invoice_value, CAST(position AS INTEGER) AS position
FROM (
  SELECT Year, CustomerID, spend,
         row_number() OVER (PARTITION BY Year ORDER BY spend DESC, CustomerID) AS position
  FROM (SELECT Year, CustomerID, round(sum(Quantity * CAST(UnitPrice AS DECIMAL(18, 6))), 2) AS spend
        FROM (SELECT *, {_YEAR_SQL} AS Year FROM invoice_lines)
        WHERE Year IS NOT NULL AND CustomerID IS NOT NULL
        GROUP BY Year, CustomerID))
WHERE position <= 10
"""
