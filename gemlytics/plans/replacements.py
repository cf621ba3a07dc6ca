"""The next flight for the passengers of a cancelled one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gemlytics.functions.timeparts import SECONDS_PER_DAY, clock_minutes
from gemlytics.operators.asof import latest_up_to
from gemlytics.sources.tables import read_table

CHUNK_SECONDS = 30 * SECONDS_PER_DAY


def departure_seconds(date: Column, hhmm: Column) -> Column:
    """Seconds since the epoch of a date and a clock time; 2400 is the end of the day, what is no clock time NULL."""
    minutes = F.when(hhmm == 2400, 24 * 60).otherwise(clock_minutes(hhmm))
    return F.unix_date(date).cast("long") * SECONDS_PER_DAY + minutes * 60


def replacement_flights(flights: DataFrame) -> DataFrame:
    """Every cancelled flight with the next one on its route that flew, and the wait in minutes.

    The next flight is the latest one up to a moment when time runs backwards.
    """
    flights = flights.withColumns({
        "key": F.struct("ORIGIN", "DEST"), "ts": -departure_seconds(F.col("FL_DATE"), F.col("CRS_DEP_TIME"))})
    # Of flights at the same minute, the first by carrier and number goes.
    flown = flights.where("CANCELLED = 0").groupBy("key", "ts").agg(F.min(F.struct("OP_CARRIER", "OP_CARRIER_FL_NUM")).alias("flight"))
    flown = flown.select("key", "ts", F.struct(F.col("flight.OP_CARRIER").alias("carrier"), F.col("flight.OP_CARRIER_FL_NUM").alias("number"), (-F.col("ts")).alias("at")).alias("event"))
    cancelled = flights.where("CANCELLED = 1")
    found = latest_up_to(cancelled.select("key", "ts"), flown, CHUNK_SECONDS)
    return cancelled.join(found, ["key", "ts"], "left").select(
        "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", F.timestamp_seconds(-F.col("ts")).alias("departure"),
        F.col("event.carrier").alias("next_carrier"), F.col("event.number").alias("next_flight_num"), F.timestamp_seconds("event.at").alias("next_departure"),
        F.call_function("div", F.col("event.at") + F.col("ts"), F.lit(60)).alias("wait_minutes"))


def replacement_flights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return replacement_flights(read_table(spark, data_dir, "flight_times"))


# The same result in SQL (DuckDB dialect), used by the tests, over the flight_times table.
REPLACEMENT_FLIGHTS_SQL = """
WITH f AS (
  SELECT row_number() OVER () AS id, OP_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, DEST, CANCELLED,
         CASE WHEN CRS_DEP_TIME = 2400 OR (CRS_DEP_TIME BETWEEN 0 AND 2359 AND CRS_DEP_TIME % 100 < 60)
              THEN FL_DATE::TIMESTAMP + to_minutes(CRS_DEP_TIME // 100 * 60 + CRS_DEP_TIME % 100) END AS departure
  FROM flight_times),
n AS (
  SELECT c.id, arg_min(struct_pack(a := n.OP_CARRIER, b := n.OP_CARRIER_FL_NUM, d := n.departure), (n.departure, n.OP_CARRIER, n.OP_CARRIER_FL_NUM)) AS nx
  FROM f c JOIN f n ON c.ORIGIN = n.ORIGIN AND c.DEST = n.DEST AND c.CANCELLED = 1 AND n.CANCELLED = 0 AND n.departure >= c.departure
  GROUP BY c.id)
SELECT OP_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, DEST, departure, nx.a AS next_carrier, nx.b AS next_flight_num, nx.d AS next_departure,
       datediff('minute', departure, nx.d) AS wait_minutes
FROM f LEFT JOIN n USING (id) WHERE CANCELLED = 1
"""
