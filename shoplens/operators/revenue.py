"""Gross purchase revenue by time bucket, and by product, category or channel.

A purchase is a row whose ``event_type`` is exactly ``purchase``; its revenue
is ``sale_price * quantity``.  Returns are not subtracted, unknown products
count and repeated rows count each time, exactly as the stored log says.
Money is summed in whole cents (see ``shoplens.functions.columns``).

All of these are one filter plus one hash aggregate: the filter and the
column list reach the Parquet scan, and the partial aggregate collapses the
hot product before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import (
    catalog_attributes,
    cents_to_amount,
    event_date,
    event_hour,
    is_type,
    line_revenue_cents,
)
from shoplens.schemas import PURCHASE


def purchases(events: DataFrame) -> DataFrame:
    """Rows whose event type is exactly ``purchase``."""
    return events.where(is_type(PURCHASE))


def _revenue(events: DataFrame, bucket, bucket_name: str, by: Sequence[str]) -> DataFrame:
    return (
        purchases(events)
        .groupBy(bucket.alias(bucket_name), *by)
        .agg(cents_to_amount(F.sum(line_revenue_cents())).alias("total_revenue"))
    )


def daily_revenue(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(sale_date, *by, total_revenue)``: revenue per UTC day (null timestamps form a null day)."""
    return _revenue(events, event_date(), "sale_date", by)


def hourly_revenue(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(sale_hour, *by, total_revenue)``: revenue per UTC hour start; HH:00:00 belongs to hour HH."""
    return _revenue(events, event_hour(), "sale_hour", by)


def hourly_revenue_by_source(events: DataFrame) -> DataFrame:
    """Purchases and revenue per UTC hour and traffic channel (null channel is its own group)."""
    return (
        purchases(events)
        .groupBy(event_hour().alias("sale_hour"), "source")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            cents_to_amount(F.sum(line_revenue_cents())).alias("total_revenue"),
        )
    )


def daily_revenue_by_product(events: DataFrame) -> DataFrame:
    """Units and revenue per UTC day and stored product id; no catalog is consulted."""
    return (
        purchases(events)
        .groupBy(event_date().alias("sale_date"), "product_id")
        .agg(
            F.sum("quantity").alias("units_sold"),
            cents_to_amount(F.sum(line_revenue_cents())).alias("total_revenue"),
        )
    )


def _category_cents(events: DataFrame, products: DataFrame, bucket: Column) -> DataFrame:
    """Revenue in cents per bucket and catalog category.

    A purchase takes its product's category only when the catalog rows of
    that id agree on one non-null category; otherwise it falls into the null
    category.  Purchases are first reduced to one row per (bucket, product), so
    the catalog join sees no hot-product skew.
    """
    per_product = purchases(events).groupBy(bucket, "product_id").agg(F.sum(line_revenue_cents()).alias("cents"))
    categories = catalog_attributes(products, "category")
    buckets = [c for c in per_product.columns if c not in ("product_id", "cents")]
    return per_product.join(categories, "product_id", "left").groupBy(*buckets, "category").agg(F.sum("cents").alias("cents"))


def daily_revenue_by_category(events: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per UTC day and catalog category; see :func:`_category_cents` for products without one."""
    totals = _category_cents(events, products, event_date().alias("sale_date"))
    return totals.select("sale_date", "category", cents_to_amount("cents").alias("total_revenue"))


def hourly_category_cents(events: DataFrame, products: DataFrame) -> DataFrame:
    """``sale_hour, category, cents``: the parts that all revenue series add up from."""
    return _category_cents(events, products, event_hour().alias("sale_hour"))


# DuckDB statements that state the same results over the stored tables.
DAILY_REVENUE_SQL = """
SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS sale_date,
       SUM(CAST(ROUND(sale_price * 100) AS BIGINT) * quantity) / 100.0 AS total_revenue
FROM live_events WHERE event_type = 'purchase' GROUP BY 1
"""

HOURLY_REVENUE_SQL = """
SELECT date_trunc('hour', event_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS sale_hour,
       SUM(CAST(ROUND(sale_price * 100) AS BIGINT) * quantity) / 100.0 AS total_revenue
FROM live_events WHERE event_type = 'purchase' GROUP BY 1
"""

HOURLY_REVENUE_BY_SOURCE_SQL = """
SELECT date_trunc('hour', event_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS sale_hour, source,
       COUNT(*) AS purchases,
       SUM(CAST(ROUND(sale_price * 100) AS BIGINT) * quantity) / 100.0 AS total_revenue
FROM live_events WHERE event_type = 'purchase' GROUP BY 1, 2
"""

DAILY_REVENUE_BY_PRODUCT_SQL = """
SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS sale_date, product_id,
       CAST(SUM(quantity) AS BIGINT) AS units_sold,
       SUM(CAST(ROUND(sale_price * 100) AS BIGINT) * quantity) / 100.0 AS total_revenue
FROM live_events WHERE event_type = 'purchase' GROUP BY 1, 2
"""

DAILY_REVENUE_BY_CATEGORY_SQL = """
WITH cat AS (
  SELECT product_id, CASE WHEN MIN(category) = MAX(category) THEN MIN(category) END AS category
  FROM products WHERE product_id IS NOT NULL GROUP BY 1
)
SELECT CAST(e.event_timestamp AT TIME ZONE 'UTC' AS DATE) AS sale_date, c.category,
       SUM(CAST(ROUND(e.sale_price * 100) AS BIGINT) * e.quantity) / 100.0 AS total_revenue
FROM live_events e LEFT JOIN cat c ON e.product_id = c.product_id
WHERE e.event_type = 'purchase' GROUP BY 1, 2
"""
