"""Integer-exact time arithmetic on epoch numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(x: Column, n: int) -> Column:
    """floor(x / n) for a bigint ``x`` and positive ``n``, without floating point."""
    # x - pmod(x, n) is an exact multiple of n, so integral division is exact.
    return F.call_function("div", x - F.pmod(x, F.lit(n)), F.lit(n))


def hour_window(seconds: Column) -> Column:
    """The one-hour window [start, end) holding ``seconds``, aligned to whole UTC hours."""
    start_s = seconds - F.pmod(seconds, F.lit(3600))
    return F.struct(
        F.timestamp_seconds(start_s).alias("start"),
        F.timestamp_seconds(start_s + F.lit(3600)).alias("end"),
    )
