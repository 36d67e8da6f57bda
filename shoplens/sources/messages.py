"""Decode event-bus messages against the fixed event schema.

Each message's ``data`` is parsed once into a VARIANT, which keeps the JSON
types, so a message can be checked field by field without a Python UDF:

* ``not_json``   -- data is null, empty or not parseable JSON (e.g. truncated);
* ``not_object`` -- valid JSON that is not an object (array, string, ``null``);
* ``bad_field``  -- an object whose known field has the wrong JSON type, or
  whose ``event_timestamp`` is not ISO-8601 text.

Good messages yield the 11 event columns; absent fields and JSON nulls are
null, unknown fields (``client_version``) are ignored, and a timestamp
without an offset means UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.schemas import EVENT_COLUMNS

NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
BAD_FIELD = "bad_field"

# The JSON types each event field accepts, as VARIANT type names.
FIELD_TYPES = {
    "event_id": "string",
    "event_timestamp": "timestamp",
    "event_type": "string",
    "user_id": "string",
    "session_id": "string",
    "product_id": "string",
    "on_sale": "boolean",
    "sale_price": "double",
    "quantity": "bigint",
    "rating": "bigint",
    "source": "string",
}


# VARIANT type names each field accepts (VOID is a JSON null; an absent field has no type).
_ACCEPTED = {
    "string": "STRING",
    "timestamp": "STRING",
    "boolean": "BOOLEAN",
    "bigint": "TINYINT|SMALLINT|INT|BIGINT",
    "double": "TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\\(\\d+,\\d+\\)",
}
# Valid JSON whose first non-whitespace character is '{' is an object.
_OBJECT_TEXT = r"^[ \t\n\r]*\{"
# Date, time of day and an optional numeric offset; a cast alone would take "12:30" as today's.
_ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$"


def _value(v: Column, name: str, kind: str) -> Column:
    if kind == "timestamp":
        return F.col("_raw_ts").try_cast("timestamp")
    return F.try_variant_get(v, f"$.{name}", kind)


def _typed(messages: DataFrame, data: str) -> DataFrame:
    """Parse once, then look up each known field's JSON type once (as its own columns)."""
    parsed = messages.withColumn("_v", F.try_parse_json(F.col(data)))
    v = F.col("_v")
    return parsed.select(
        "*",
        F.coalesce(F.col(data).rlike(_OBJECT_TEXT), F.lit(False)).alias("_object"),
        F.try_variant_get(v, "$.event_timestamp", "string").alias("_raw_ts"),
        *[
            F.coalesce(F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant")), F.lit("VOID")).alias(
                f"_type_{name}"
            )
            for name in FIELD_TYPES
        ],
    )


def _fields_ok() -> Column:
    ok = F.lit(True)
    for name, kind in FIELD_TYPES.items():
        ok = ok & F.col(f"_type_{name}").rlike(f"^(VOID|{_ACCEPTED[kind]})$")
    raw_ts = F.col("_raw_ts")
    readable = raw_ts.rlike(_ISO_TIMESTAMP) & raw_ts.try_cast("timestamp").isNotNull()
    return ok & (raw_ts.isNull() | readable)


def _reason() -> Column:
    return (
        F.when(F.col("_v").isNull(), F.lit(NOT_JSON))
        .when(~F.col("_object"), F.lit(NOT_OBJECT))
        .when(~_fields_ok(), F.lit(BAD_FIELD))
    )


def decode_messages(messages: DataFrame, data: str = "data") -> DataFrame:
    """Add ``reason`` (null for a good message) and the 11 decoded event columns.

    Each expression is evaluated once per row: parse, then one type lookup
    per known field, then the classification, then the values of good
    messages, each stage referring to the columns of the one before.
    """
    classified = _typed(messages, data).withColumn("reason", _reason())
    good = F.col("reason").isNull()
    v = F.col("_v")
    decoded = [F.when(good, _value(v, name, kind)).alias(name) for name, kind in FIELD_TYPES.items()]
    return classified.select(*[c for c in messages.columns], "reason", *decoded)


def good_messages(messages: DataFrame, data: str = "data") -> DataFrame:
    """The good messages only, with their own columns and the 11 decoded event columns.

    The classification is a filter and the values a projection above it, so
    Catalyst evaluates each once (a filter on a computed ``reason`` column
    would be pushed below its projection and evaluated twice).
    """
    typed = _typed(messages, data)
    is_good = F.col("_v").isNotNull() & F.col("_object") & _fields_ok()
    v = F.col("_v")
    return typed.where(is_good).select(
        *[c for c in messages.columns], *[_value(v, name, kind).alias(name) for name, kind in FIELD_TYPES.items()]
    )


def first_copies(messages: DataFrame, *ahead: Column) -> DataFrame:
    """One row per ``message_id``: the copy published first, after those for which ``ahead`` sorts lower."""
    order = Window.partitionBy("message_id").orderBy(*ahead, "publish_time", "data")
    return messages.withColumn("_place", F.row_number().over(order)).where("_place = 1").drop("_place")


def good_events(decoded: DataFrame) -> DataFrame:
    """Decoded messages that are good events, with their message id and publish time."""
    return decoded.where(F.col("reason").isNull()).select("message_id", "publish_time", *EVENT_COLUMNS)


def quarantined(decoded: DataFrame) -> DataFrame:
    """Decoded messages that are not good events, with the data as received and the reason."""
    return decoded.where(F.col("reason").isNotNull()).select("message_id", "publish_time", "data", "reason")


def arrival_delay_profile(messages: DataFrame, late_seconds: float = 600.0) -> DataFrame:
    """Per UTC publish hour: distinct messages, bad ones, events over ``late_seconds`` late and the worst delay.

    Redeliveries repeat a message id with the same publish time and data, so
    they are collapsed first.
    """
    distinct = messages.dropDuplicates(["message_id"])
    decoded = decode_messages(distinct)
    delay = (
        F.unix_micros("publish_time") - F.unix_micros("event_timestamp")
    ).cast("double") / F.lit(1_000_000.0)
    good = F.col("reason").isNull()
    return (
        decoded.withColumn("_delay", F.when(good, delay))
        .groupBy(F.date_trunc("hour", "publish_time").alias("publish_hour"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(~good).alias("bad_messages"),
            F.count_if(F.col("_delay") > late_seconds).alias("late_events"),
            F.max("_delay").alias("max_delay_seconds"),
        )
    )
