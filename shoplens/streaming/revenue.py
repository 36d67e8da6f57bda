"""Keep revenue current from the event stream, and emit each streamed event once.

Purchases are de-duplicated by event id within a 10-minute event-time
watermark (``dropDuplicatesWithinWatermark`` keeps state only for recent
ids) and summed per tumbling hour or day window.  The aggregation runs in
update mode: each micro-batch emits the running totals of the windows it
changed, and ``foreachBatch`` upserts them by key into the revenue table,
replacing earlier totals.  State is bounded by the watermark; purchases
arriving behind it are dropped here and repaired by the batch refresh.
A stream keeps the number of state stores that ``spark.sql.shuffle.partitions``
names when it first starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions import cents_to_amount, is_type, line_revenue_cents
from shoplens.schemas import EVENT_COLUMNS, EVENT_SCHEMA, PURCHASE
from shoplens.sources.messages import good_messages
from shoplens.sources.tables import Warehouse, is_stored
from shoplens.streaming.ingest import batch_name, overwrite_batch

WATERMARK = "10 minutes"
EMITTED_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EVENT_SCHEMA) + ", untimed boolean, batch_id string"

_GRAINS = {
    "hour": ("1 hour", "sale_hour"),
    "day": ("1 day", "sale_date"),
}


def decoded_events(messages: DataFrame) -> DataFrame:
    """Good events of a streaming frame of bus messages, with their publish time."""
    return good_messages(messages).select("publish_time", *EVENT_COLUMNS)


def deduplicated_events(events: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Each event id once, within an event-time watermark; events without a time are left out."""
    return (
        events.where(F.col("event_id").isNotNull() & F.col("event_timestamp").isNotNull())
        .withWatermark("event_timestamp", watermark)
        .dropDuplicatesWithinWatermark(["event_id"])
    )


def deduplicated_messages(events: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Each event id once, events without a time included.

    Those stand at the watermark's width before their publish time: never late,
    and never ahead of the events that move the watermark.
    """
    published = F.col("publish_time") - F.expr(f"INTERVAL {watermark}")
    return (
        events.where(F.col("event_id").isNotNull())
        .withColumn("seen", F.coalesce("event_timestamp", published))
        .withWatermark("seen", watermark)
        .dropDuplicatesWithinWatermark(["event_id"])
    )


def running_revenue(events: DataFrame, grain: str = "hour", watermark: str = WATERMARK) -> DataFrame:
    """Running purchase revenue per tumbling window of ``grain`` (``hour`` or ``day``)."""
    width, name = _GRAINS[grain]
    purchases = deduplicated_events(events.where(is_type(PURCHASE)), watermark)
    totals = purchases.groupBy(F.window("event_timestamp", width)).agg(F.sum(line_revenue_cents()).alias("_cents"))
    bucket = F.col("window.start") if grain == "hour" else F.to_date("window.start")
    return totals.select(bucket.alias(name), cents_to_amount("_cents").alias("total_revenue"))


def start_stream_revenue(
    messages: DataFrame,
    warehouse: Warehouse,
    table: str,
    checkpoint: str,
    grain: str = "hour",
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping ``table`` current from a streaming frame of bus messages."""
    from shoplens.plans.models import (
        DAILY_TABLE_SCHEMA,
        HOURLY_TABLE_SCHEMA,
        with_daily_bucket,
        with_hourly_bucket,
    )

    totals = running_revenue(decoded_events(messages), grain)
    if grain == "hour":
        key, part, schema, bucketed = "sale_hour", "sale_month", HOURLY_TABLE_SCHEMA, with_hourly_bucket
    else:
        key, part, schema, bucketed = "sale_date", "sale_year", DAILY_TABLE_SCHEMA, with_daily_bucket

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # The upsert uses the totals several times; each time would run the stateful steps again.
        warehouse.upsert(warehouse.stage(bucketed(batch), table), table, [key], part, schema)

    writer = totals.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _append_once(batch: DataFrame, number: int, sink_path: str) -> None:
    """Store a micro-batch without events that earlier batches stored although the watermark could not tell.

    That concerns ids with a copy that has no time of its own.
    """
    spark, batch_id = batch.sparkSession, batch_name(batch, number)
    rows = batch.withColumn("untimed", F.col("event_timestamp").isNull()).withColumn("batch_id", F.lit(batch_id)).persist()
    try:
        untimed = rows.where("untimed")
        if is_stored(spark, sink_path):
            stored = spark.read.schema(EMITTED_SCHEMA).parquet(sink_path).where(F.col("batch_id") != batch_id)
            if not untimed.isEmpty():
                untimed = untimed.join(stored.select("event_id"), "event_id", "left_anti")
            timed = rows.where("not untimed").join(stored.where("untimed").select("event_id"), "event_id", "left_anti")
        else:
            timed = rows.where("not untimed")
        overwrite_batch(timed.unionByName(untimed), sink_path, ["untimed", "batch_id"])
    finally:
        rows.unpersist()


def start_event_dedup(
    messages: DataFrame,
    sink_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start appending each streamed event once (by event id, within the watermark) to ``sink_path``."""
    events = deduplicated_messages(decoded_events(messages)).select(*EVENT_COLUMNS)
    writer = (
        events.writeStream.foreachBatch(lambda batch, number: _append_once(batch, number, sink_path))
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
