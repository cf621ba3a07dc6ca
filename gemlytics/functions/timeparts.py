"""Event time from epoch seconds, and its UTC date and hour parts.

The parts are computed from the epoch number itself, so they are UTC whatever
the session time zone is.  Instants outside 0001-01-01 00:00:00 to
9999-12-31 23:59:59 UTC give NULL instead of failing the query, so one absurd
event cannot stop a stream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01 00:00:00 UTC and 9999-12-31 23:59:59 UTC.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799
SECONDS_PER_DAY = 86400


def valid_epoch(seconds: Column) -> Column:
    return seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Timestamp of ``seconds`` after the epoch, NULL when out of range."""
    return F.when(valid_epoch(seconds), F.timestamp_seconds(seconds))


def epoch_to_utc_date(seconds: Column) -> Column:
    """UTC calendar date of ``seconds``, NULL when out of range."""
    # An exact multiple of a day divided by a day: the quotient is exact.
    days = ((seconds - F.pmod(seconds, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.when(valid_epoch(seconds), F.date_from_unix_date(days))


def epoch_to_utc_hour(seconds: Column) -> Column:
    """UTC hour (0-23) of ``seconds``, NULL when out of range."""
    return F.when(valid_epoch(seconds), (F.pmod(seconds, F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int"))


def time_columns(seconds: Column) -> dict[str, Column]:
    """The enrichment's time columns, keyed by output name."""
    date = epoch_to_utc_date(seconds)
    return {
        "time_stamp_convert": epoch_to_timestamp(seconds),
        "local_time_convert": F.date_format(date, "yyyy-MM-dd"),
        "hour": epoch_to_utc_hour(seconds),
        "day": F.dayofmonth(date),
        "month": F.month(date),
    }


def clock_minutes(hhmm: Column) -> Column:
    """Minutes after midnight of a clock time such as 905 for 9:05; 2400 is midnight, what is no clock time NULL."""
    valid = hhmm.between(0, 2359) & (hhmm % 100 < 60)
    return F.when(hhmm == 2400, 0).when(valid, F.call_function("div", hhmm, F.lit(100)) * 60 + hhmm % 100)
