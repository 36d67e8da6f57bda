"""Publish stored events as JSON messages to a streaming sink.

Each event becomes one ``(key, value)`` message: the key is the event id and
the value the JSON encoding of ``shoplens.sources.events_json``.  The file
sink records committed batches in its own log next to the checkpoint, so a
restarted stream neither repeats nor skips a message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoplens.sources.events_json import encode_events


def start_publish(events: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start publishing a streaming frame of events as ``(key, value)`` messages into ``sink_path``."""
    messages = encode_events(events).withColumnRenamed("event_id", "key")
    writer = (
        messages.writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
