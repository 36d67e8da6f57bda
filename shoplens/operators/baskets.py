"""Products that shoppers buy together."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.functions import is_type, safe_divide
from shoplens.schemas import PURCHASE

# Products of an order that one task pairs with all others of it.
PART_PRODUCTS = 500


def bought_together(events: DataFrame, stage: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Pairs of products held by a common order, with how often and how much more than by chance.

    An order is a session with purchases and holds a product once.  ``stage`` may
    store the orders' products, which are read several times.  An order with very
    many products, such as a reseller's, is dealt to several tasks.
    """
    bought = events.where(is_type(PURCHASE) & F.col("session_id").isNotNull() & F.col("product_id").isNotNull())
    held = stage(bought.select("session_id", "product_id").distinct())
    parts = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("session_id")) / PART_PRODUCTS)
    held_by_part = held.withColumn("parts", parts)
    a = held_by_part.select(
        "session_id", F.pmod(F.xxhash64("product_id"), "parts").alias("part"), F.col("product_id").alias("product_a")
    )
    b = held_by_part.select(
        "session_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("product_id").alias("product_b")
    )
    pairs = (
        a.join(b, ["session_id", "part"]).where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_both"))
    )
    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    for side in "ab":
        pairs = pairs.join(orders.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    total = held.select(F.count_distinct("session_id")).scalar()
    both = F.col("orders_both")
    return pairs.select(
        "product_a",
        "product_b",
        "orders_both",
        "orders_a",
        "orders_b",
        safe_divide(both, "orders_a").alias("confidence_a_to_b"),
        safe_divide(both, "orders_b").alias("confidence_b_to_a"),
        safe_divide(both * total, F.col("orders_a") * F.col("orders_b")).alias("lift"),
    )


BOUGHT_TOGETHER_SQL = """
WITH i AS (
  SELECT DISTINCT session_id, product_id FROM live_events
  WHERE event_type = 'purchase' AND session_id IS NOT NULL AND product_id IS NOT NULL
), o AS (SELECT product_id, COUNT(*) AS n FROM i GROUP BY 1),
p AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_both
  FROM i a JOIN i b ON a.session_id = b.session_id AND a.product_id < b.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, orders_both, a.n AS orders_a, b.n AS orders_b, orders_both / a.n AS confidence_a_to_b,
  orders_both / b.n AS confidence_b_to_a,
  orders_both * (SELECT COUNT(DISTINCT session_id) FROM i) / (a.n * b.n) AS lift
FROM p JOIN o a ON product_a = a.product_id JOIN o b ON product_b = b.product_id
"""
