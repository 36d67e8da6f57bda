"""Remind shoppers of cart additions that they have not bought.

Cart additions are joined with purchases of the same session and product within
half an hour.  The outer join keeps a cart addition in state until the watermark has
passed that half hour, and only then emits it alone; both sides forget what can no
longer match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.schemas import ADD_TO_CART, PURCHASE
from shoplens.sources.tables import Warehouse
from shoplens.streaming.ingest import batch_name, overwrite_batch
from shoplens.streaming.revenue import WATERMARK, decoded_events

REMINDERS = "cart_reminders"
REMINDER_SCHEMA = "event_id string, user_id string, session_id string, product_id string, cart_time timestamp"
BATCH_SCHEMA = f"{REMINDER_SCHEMA}, batch_id string"


def unbought_carts(events: DataFrame, wait: str = "30 minutes", watermark: str = WATERMARK) -> DataFrame:
    """Cart additions of a streaming event frame without a purchase at most ``wait`` before or after."""
    timed = events.withWatermark("event_timestamp", watermark)

    def of_type(event_type: str) -> DataFrame:
        # Naming the event time keeps the filter above the watermark, which all events shall move.
        wanted = F.when(F.col("event_timestamp").isNotNull(), F.col("event_type")) == event_type
        return timed.where(wanted & F.col("session_id").isNotNull() & F.col("product_id").isNotNull())

    carts = of_type(ADD_TO_CART).where("event_id is not null").select(
        "event_id", "user_id", "session_id", "product_id", F.col("event_timestamp").alias("cart_time")
    )
    purchases = of_type(PURCHASE).select(
        F.col("session_id").alias("_session"), F.col("product_id").alias("_product"), F.col("event_timestamp").alias("_bought")
    )
    near = F.expr(f"_bought between cart_time - interval {wait} and cart_time + interval {wait}")
    same = (F.col("session_id") == F.col("_session")) & (F.col("product_id") == F.col("_product"))
    return carts.join(purchases, same & near, "left").where("_bought is null").drop("_session", "_product", "_bought")


def _append_new(batch: DataFrame, number: int, warehouse: Warehouse) -> None:
    """Store the reminders of a micro-batch whose cart addition has none yet."""
    batch_id = batch_name(batch, number)
    new = batch.dropDuplicates(["event_id"])
    if warehouse.exists(REMINDERS):
        sent = warehouse.read(REMINDERS, BATCH_SCHEMA).where(F.col("batch_id") != batch_id)
        new = new.join(sent.select("event_id"), "event_id", "left_anti")
    overwrite_batch(new.withColumn("batch_id", F.lit(batch_id)), warehouse.path(REMINDERS), ["batch_id"])


def start_cart_reminders(messages: DataFrame, warehouse: Warehouse, checkpoint: str) -> StreamingQuery:
    """Start appending reminders to a table of the warehouse, until the available messages are read."""
    return (
        unbought_carts(decoded_events(messages))
        .writeStream.foreachBatch(lambda batch, number: _append_new(batch, number, warehouse))
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
