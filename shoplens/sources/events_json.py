"""Event JSON: encode events as messages and bulk-load newline-delimited JSON files.

The encoding leaves null fields out and writes timestamps as ISO-8601 with
six fraction digits and a ``+00:00`` offset, so decoding a message returns
the event exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplens.schemas import EVENT_COLUMNS
from shoplens.sources.messages import decode_messages
from shoplens.sources.tables import Warehouse

# ISO-8601 with microseconds and a numeric UTC offset (+00:00 in a UTC session).
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
JSON_OPTIONS = {"timestampFormat": TIMESTAMP_FORMAT, "ignoreNullFields": "true"}


def encode_events(events: DataFrame) -> DataFrame:
    """``(event_id, value)``: one JSON object per event with only its non-null fields."""
    return events.select(
        "event_id", F.to_json(F.struct(*[F.col(c) for c in EVENT_COLUMNS]), JSON_OPTIONS).alias("value")
    )


def write_events_json(events: DataFrame, path: str) -> None:
    """Write events as newline-delimited JSON files (one object per line, nulls left out)."""
    encode_events(events).select("value").write.mode("overwrite").text(path)


def read_events_json(spark: SparkSession, path: str) -> DataFrame:
    """Read newline-delimited event JSON by the fixed schema, with the type rules of bus messages.

    A line that is no JSON object, or has a field of the wrong type, fails the
    job that reads it; so does an empty line.
    """
    lines = decode_messages(spark.read.text(path), "value")
    fault = F.raise_error(F.concat(F.lit("Unreadable event line ("), "reason", F.lit("): "), F.substring("value", 1, 200)))
    checked = F.when(F.col("reason").isNull(), F.col("event_id")).otherwise(fault.cast("string"))
    return lines.withColumn("event_id", checked).select(EVENT_COLUMNS)


def load_events(spark: SparkSession, path: str, warehouse: Warehouse, table: str = "events") -> tuple[DataFrame, int]:
    """Append the events of JSON files to ``table``, stored by UTC event date.

    Returns the loaded rows and their count.  The count comes from an
    observation on the same write job, so the files are read once; a bad
    line fails the job before its output is committed, so nothing is
    appended.  Rows without a timestamp go to the null-date partition.
    """
    observation = Observation("load_events")
    rows = read_events_json(spark, path).observe(observation, F.count(F.lit(1)).alias("rows"))
    load_id = F.lit(_load_id())
    staged = rows.withColumn("event_date", F.to_date("event_timestamp")).withColumn("load_id", load_id)
    # One writer per day, or several for a large one, keeps the files of a day few.
    staged = staged.hint("rebalance", "event_date")
    warehouse.append(staged, table, partition_by=["event_date", "load_id"])
    loaded = observation.get["rows"]
    written = warehouse.read(table).where(F.col("load_id") == load_id).select(*EVENT_COLUMNS)
    return written, loaded


def _load_id() -> str:
    import uuid

    return uuid.uuid4().hex
