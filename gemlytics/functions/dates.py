"""Strict text-to-date parsing for the invoice and flight feeds.

Both feeds carry dirty dates.  Parsing never fails the query: text that is
not a real calendar date in the expected layout gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# dd-MM-yyyy: two-digit day, two-digit month, four-digit year.
DAY_MONTH_YEAR_FIXED = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"
# d/M/yyyy: day, month and year of one or more digits; text after the year is ignored.
DAY_MONTH_YEAR_SLASHED = r"^([0-9]+)/([0-9]+)/([0-9]+)"


def first_token(text: Column, sep: str = " ") -> Column:
    """Text before the first ``sep`` (all of it when there is none)."""
    return F.split_part(text, F.lit(sep), F.lit(1))


def parse_day_month_year(text: Column) -> Column:
    """Date of ``dd-MM-yyyy`` text, NULL unless it is exactly that layout and a real date."""
    return F.when(text.rlike(DAY_MONTH_YEAR_FIXED), F.try_to_date(text, "dd-MM-yyyy"))


def invoice_year(invoice_date: Column) -> Column:
    """Year of an invoice date: its first token read as ``dd-MM-yyyy``, else NULL."""
    return F.year(parse_day_month_year(first_token(invoice_date))).cast("int")


def _slashed_part(text: Column, group: int) -> Column:
    digits = F.regexp_extract(text, DAY_MONTH_YEAR_SLASHED, group)
    return F.when(digits != "", digits.try_cast("int"))


def parse_slashed_day_first(text: Column) -> Column:
    """Date of day-first ``d/M/yyyy`` text, NULL unless it forms a real calendar date.

    Month-first text whose first number is at most 12 reads as day-first, as in
    any day-first parser; '1/13/2000' is not a date.
    """
    day, month, year = (_slashed_part(text, i) for i in (1, 2, 3))
    stamp = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    # Year 0 does not exist on the civil calendar.
    return F.when(year >= 1, F.to_date(stamp))


def slashed_year(text: Column) -> Column:
    return F.year(parse_slashed_day_first(text)).cast("int")
