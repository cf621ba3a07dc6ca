"""Monthly on-time report per carrier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gemlytics.functions.timeparts import clock_minutes
from gemlytics.sources.tables import read_table

MINUTES_A_DAY = 1440
LATE_MINUTES = 15


def arrival_delay(arrival: Column, scheduled: Column) -> Column:
    """Minutes from one clock time to the other, from -720 to 719: arriving at 10 when due at 2350 is 20 minutes late."""
    apart = clock_minutes(arrival) - clock_minutes(scheduled)
    half = F.lit(MINUTES_A_DAY // 2)
    return (F.pmod(apart + half, F.lit(MINUTES_A_DAY)) - half).cast("int")


def carrier_punctuality(flights: DataFrame) -> DataFrame:
    """Flights, cancellations, late arrivals, and mean and 90th-percentile arrival delay per carrier and month.

    Flights are first counted per minute of delay.  That leaves at most 1,441 rows for a carrier's month, and
    both the percentile and the mean follow from these counts exactly.
    """
    month = ["OP_CARRIER", "year", "month"]
    delay = F.when(F.coalesce(F.col("CANCELLED") != 1, F.lit(True)), arrival_delay(F.col("ARR_TIME"), F.col("CRS_ARR_TIME")))
    minutes = (
        flights.select("OP_CARRIER", F.year("FL_DATE").alias("year"), F.month("FL_DATE").alias("month"), delay.alias("delay"), "CANCELLED")
        .groupBy(*month, "delay")
        .agg(F.count("*").alias("flights"), F.count_if(F.col("CANCELLED") == 1).alias("cancelled"))
        .withColumn("arrived", F.when(F.col("delay").isNotNull(), F.col("flights")).otherwise(0))
    )
    whole = Window.partitionBy(*month)
    up_to = whole.orderBy("delay").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    enough = F.col("delay").isNotNull() & (F.sum("arrived").over(up_to) * 10 >= F.sum("arrived").over(whole) * 9)
    return minutes.withColumn("enough", enough).groupBy(*month).agg(
        F.sum("flights").alias("flights"), F.sum("cancelled").alias("cancelled"), F.sum("arrived").alias("arrived"),
        F.sum(F.when(F.col("delay") >= LATE_MINUTES, F.col("flights")).otherwise(0)).alias("late"),
        (F.sum(F.col("delay") * F.col("arrived")) / F.nullif(F.sum("arrived"), F.lit(0))).alias("mean_delay"),
        F.min(F.when(F.col("enough"), F.col("delay"))).alias("p90_delay"))


def carrier_punctuality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return carrier_punctuality(read_table(spark, data_dir, "flight_times"))


# The same result in SQL (DuckDB dialect), used by the tests, over the flight_times table.
CARRIER_PUNCTUALITY_SQL = """
WITH t AS (
  SELECT OP_CARRIER, year(FL_DATE)::INTEGER AS year, month(FL_DATE)::INTEGER AS month, CANCELLED,
         CASE WHEN ARR_TIME = 2400 THEN 0 WHEN ARR_TIME BETWEEN 0 AND 2359 AND ARR_TIME % 100 < 60 THEN ARR_TIME // 100 * 60 + ARR_TIME % 100 END AS a,
         CASE WHEN CRS_ARR_TIME = 2400 THEN 0 WHEN CRS_ARR_TIME BETWEEN 0 AND 2359 AND CRS_ARR_TIME % 100 < 60
              THEN CRS_ARR_TIME // 100 * 60 + CRS_ARR_TIME % 100 END AS s
  FROM flight_times),
d AS (SELECT *, CASE WHEN CANCELLED IS DISTINCT FROM 1 THEN CAST((a - s + 2160) % 1440 - 720 AS INTEGER) END AS delay FROM t),
r AS (SELECT *, row_number() OVER (PARTITION BY OP_CARRIER, year, month ORDER BY delay NULLS LAST) AS place,
             count(delay) OVER (PARTITION BY OP_CARRIER, year, month) AS n FROM d)
SELECT OP_CARRIER, year, month, count(*) AS flights, count(*) FILTER (CANCELLED = 1) AS cancelled, count(delay) AS arrived,
       count(*) FILTER (delay >= 15) AS late, sum(delay)::DOUBLE / nullif(count(delay), 0) AS mean_delay, min(delay) FILTER (place * 10 >= n * 9) AS p90_delay
FROM r GROUP BY OP_CARRIER, year, month
"""
