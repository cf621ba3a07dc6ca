"""Events with stable tokens in place of what identifies a shopper."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemlytics.functions.registry import text_udf
from gemlytics.operators.decode import decode_records
from gemlytics.sources.tables import read_table

SHOPPER_FIELDS = ["ip", "user_id_db", "device_id", "email_address"]


def keyed_tokens(key: bytes) -> Callable[[str], str]:
    """A masking function: 64 hexadecimal digits that depend on the text and the key, and do not give the text away."""
    return lambda text: hmac.new(key, text.encode(), hashlib.sha256).hexdigest()


def pseudonymized(events: DataFrame, mask: Callable[[str], str], fields: list[str] = SHOPPER_FIELDS) -> DataFrame:
    """``events`` with ``mask`` applied to ``fields``; NULL and empty text stay.

    ``mask`` is any Python function from text to text.  Tokens can be joined if it gives equal ones for equal text.
    """
    token = text_udf(mask)
    return events.withColumns({name: F.when(F.col(name) != "", token(F.col(name))).otherwise(F.col(name)) for name in fields})


def pseudonymize_view_events_job(spark: SparkSession, data_dir: str, mask: Callable[[str], str] | None = None) -> DataFrame:
    """All decoded events without shopper identifiers.  Pass ``mask``, or a key of your own in it; the default key is public."""
    return pseudonymized(decode_records(read_table(spark, data_dir, "view_records")), mask or keyed_tokens(b"demo-key"))
