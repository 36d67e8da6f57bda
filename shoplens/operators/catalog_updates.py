"""Carry reviews and stock levels from the event log into the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import is_type
from shoplens.schemas import ADD_TO_CART, ADD_TO_CART_FAILURE, EVENT_COLUMNS, PRODUCT_COLUMNS, SUBMIT_REVIEW


def catalog_news(events: DataFrame) -> DataFrame:
    """The distinct events that tell something about a product: valid reviews and attempts to cart it."""
    review = is_type(SUBMIT_REVIEW) & F.col("rating").between(1, 5)
    attempt = F.col("event_type").isin(ADD_TO_CART, ADD_TO_CART_FAILURE) & F.col("event_timestamp").isNotNull()
    return events.where(F.col("product_id").isNotNull() & (review | attempt)).select(*EVENT_COLUMNS).distinct()


def updated_catalog(products: DataFrame, new: DataFrame, known: DataFrame) -> DataFrame:
    """Catalog rows with the events ``new`` taken in; ``known`` were taken in before.

    New ratings join the mean with the weight of one each, against the old mean with
    the weight of its review count.  A product with new attempts to cart it is in stock
    if the latest of all its attempts succeeded; of several at one time, a failure counts.
    All other values stay, and so do repeated rows and further columns.
    """
    is_new, is_review = F.col("is_new"), is_type(SUBMIT_REVIEW)
    attempt = F.struct("event_timestamp", is_type(ADD_TO_CART_FAILURE).alias("failed"))
    news = (
        new.withColumn("is_new", F.lit(True))
        .unionByName(known.where(~is_review).withColumn("is_new", F.lit(False)))
        .groupBy("product_id")
        .agg(
            F.count_if(is_review).alias("reviews"),
            F.sum(F.when(is_review, F.col("rating"))).alias("stars"),
            F.max(F.when(~is_review, attempt)).alias("latest"),
            F.coalesce(F.bool_or(is_new & ~is_review), F.lit(False)).alias("attempted"),
        )
        .withColumnRenamed("product_id", "about")
    )
    old_count = F.greatest(F.coalesce("review_count", F.lit(0)), F.lit(0))
    weight = F.when(F.col("avg_rating").isNull(), 0).otherwise(old_count)
    mean = (F.coalesce("avg_rating", F.lit(0.0)) * weight + F.col("stars")) / (weight + F.col("reviews"))
    reviewed = F.col("reviews") > 0
    changed = {
        "avg_rating": F.when(reviewed, mean).otherwise(F.col("avg_rating")),
        "review_count": F.when(reviewed, old_count + F.col("reviews")).otherwise(F.col("review_count")),
        "in_stock": F.when(F.col("attempted"), ~F.col("latest.failed")).otherwise(F.col("in_stock")),
    }
    rows = products.join(news, products["product_id"] == news["about"], "left")
    return rows.select(*(changed.get(c, F.col(c)).alias(c) for c in PRODUCT_COLUMNS))


UPDATED_CATALOG_SQL = """
WITH e AS (SELECT DISTINCT * FROM live_events),
r AS (
  SELECT product_id, COUNT(*) AS n, SUM(rating) AS stars FROM e
  WHERE event_type = 'submit_review' AND rating BETWEEN 1 AND 5 GROUP BY 1
), a AS (
  SELECT product_id, event_type = 'add_to_cart' AS ok FROM e
  WHERE event_type IN ('add_to_cart', 'add_to_cart_failure') AND event_timestamp IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY event_timestamp DESC, event_type DESC) = 1
)
SELECT p.product_id, product_name, category, regular_price,
  CASE WHEN n IS NULL THEN avg_rating WHEN avg_rating IS NULL THEN stars / n
    ELSE (avg_rating * GREATEST(COALESCE(review_count, 0), 0) + stars) / (GREATEST(COALESCE(review_count, 0), 0) + n) END AS avg_rating,
  CASE WHEN n IS NULL THEN review_count ELSE GREATEST(COALESCE(review_count, 0), 0) + n END AS review_count,
  COALESCE(ok, in_stock) AS in_stock
FROM products p LEFT JOIN r ON r.product_id = p.product_id LEFT JOIN a ON a.product_id = p.product_id
"""
