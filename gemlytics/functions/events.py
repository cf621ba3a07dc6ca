"""The declared schema of a product-view tracking event."""

from __future__ import annotations

from pyspark.sql import types as T

OPTION_SCHEMA = T.StructType(
    [
        T.StructField("option_label", T.StringType()),
        T.StructField("option_id", T.StringType()),
        T.StructField("value_label", T.StringType()),
        T.StructField("value_id", T.StringType()),
    ]
)

# The 26 declared event fields, in order.  Every field is optional.
EVENT_FIELDS = [
    ("_id", T.StringType()),
    ("time_stamp", T.LongType()),
    ("ip", T.StringType()),
    ("user_agent", T.StringType()),
    ("resolution", T.StringType()),
    ("user_id_db", T.StringType()),
    ("device_id", T.StringType()),
    ("api_version", T.StringType()),
    ("store_id", T.StringType()),
    ("local_time", T.StringType()),
    ("show_recommendation", T.StringType()),
    ("current_url", T.StringType()),
    ("referrer_url", T.StringType()),
    ("email_address", T.StringType()),
    ("utm_source", T.StringType()),
    ("utm_medium", T.StringType()),
    ("collection", T.StringType()),
    ("product_id", T.StringType()),
    ("price", T.StringType()),
    ("currency", T.StringType()),
    ("order_id", T.StringType()),
    ("is_paypal", T.StringType()),
    ("viewing_product_id", T.StringType()),
    ("option", T.ArrayType(OPTION_SCHEMA)),
    ("cat_id", T.StringType()),
    ("collect_id", T.StringType()),
]

EVENT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in EVENT_FIELDS])
EVENT_FIELD_NAMES = [n for n, _ in EVENT_FIELDS]

# The fields the view reports read.  Decoding only these keeps the JSON
# parser from materialising the other twenty fields on the report path.
REPORT_FIELD_NAMES = ["time_stamp", "user_agent", "store_id", "current_url", "referrer_url", "product_id"]


def event_schema(fields: list[str] | None = None) -> T.StructType:
    """The event schema, optionally narrowed to ``fields`` (kept in declared order)."""
    if fields is None:
        return T.StructType(list(EVENT_SCHEMA.fields))
    wanted = set(fields)
    unknown = wanted - set(EVENT_FIELD_NAMES)
    if unknown:
        raise ValueError(f"unknown event fields: {sorted(unknown)}")
    return T.StructType([f for f in EVENT_SCHEMA.fields if f.name in wanted])


# Columns of a record as a Kafka source delivers it.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
