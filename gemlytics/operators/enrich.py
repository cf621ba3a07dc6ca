"""Labelling decoded events: shop country suffix, browser, operating system,
event time and its UTC date and hour parts.

All labels are native expressions; the event's own ``local_time`` text is
never used, only ``time_stamp``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemlytics.functions.agents import browser_family, os_family
from gemlytics.functions.timeparts import time_columns
from gemlytics.functions.urls import country_suffix, url_authority
from gemlytics.operators.decode import RECORD_ID_COLUMNS, decode_records

ENRICH_COLUMNS = [
    "country",
    "time_stamp_convert",
    "local_time_convert",
    "hour",
    "day",
    "month",
    "browser",
    "os",
]

# Columns of a labelled event that the view reports group on.
VIEW_COLUMNS = [
    "product_id",
    "store_id",
    "referrer",
    "country",
    "browser",
    "os",
    "time_stamp_convert",
    "local_time_convert",
    "month",
    "day",
    "hour",
]


_AUTHORITY = "__url_authority"


def enrich_events(events: DataFrame) -> DataFrame:
    """Add the enrichment columns to decoded events (all rows kept).

    The URL authority gets a projection of its own: the suffix rule reads it
    several times, and Catalyst keeps a non-trivial column that is read more
    than once in its own projection, so the regular expression runs once.
    """
    with_authority = events.withColumn(_AUTHORITY, url_authority(F.col("current_url")))
    labels = {"country": country_suffix(F.col("current_url"), F.col(_AUTHORITY))}
    labels.update(time_columns(F.col("time_stamp")))
    labels["browser"] = browser_family(F.col("user_agent"))
    labels["os"] = os_family(F.col("user_agent"))
    return with_authority.withColumns({name: labels[name] for name in ENRICH_COLUMNS}).drop(_AUTHORITY)


def enrich_views(records: DataFrame, keep: Sequence[str] = RECORD_ID_COLUMNS) -> DataFrame:
    """Records -> ``keep`` columns plus the enrichment columns."""
    events = decode_records(records, keep=keep, fields=["time_stamp", "current_url", "user_agent"])
    return enrich_events(events).select(*keep, *ENRICH_COLUMNS)


def view_events(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Records -> labelled events with the columns the view reports use.

    Decodes only the six fields the reports read.  Rows without an event time
    are kept; each report drops them itself.
    """
    events = decode_records(
        records,
        keep=keep,
        fields=["time_stamp", "user_agent", "store_id", "current_url", "referrer_url", "product_id"],
    )
    return enrich_events(events).withColumnRenamed("referrer_url", "referrer").select(*keep, *VIEW_COLUMNS)
