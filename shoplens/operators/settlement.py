"""Charge returned units to the sales they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.functions import cents, cents_to_amount, event_date, is_type, line_revenue_cents
from shoplens.schemas import EVENT_COLUMNS, PURCHASE, RETURN_ITEM


def settle_returns(events: DataFrame) -> DataFrame:
    """Gross revenue, refunds and what is left, per UTC day of sale.

    A return gives back units bought in its session.  They are taken from the
    session's purchases of the product, the earliest first and the cheaper of two at
    one time, purchases without a time last, and refunded at the price paid.  Units
    returned beyond those bought count nowhere.  Rows loaded twice count once.

    Sorted behind the returns, every purchase sees by running sums how many units
    came back and how many of them earlier purchases have taken.
    """
    is_return = F.col("event_type") == RETURN_ITEM
    rows = events.where(is_type(PURCHASE) | is_type(RETURN_ITEM)).select(*EVENT_COLUMNS).distinct()
    bought = F.when(is_return, 0).otherwise(F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0)))
    # Rows without a session or product match nothing, so they need not meet.
    matchable = F.col("session_id").isNotNull() & F.col("product_id").isNotNull()
    order = [(~is_return).asc(), F.asc_nulls_last("event_timestamp"), F.asc_nulls_last("sale_price")]
    so_far = Window.partitionBy("session_id", "product_id", "spread").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    settled = rows.select(
        "*", bought.alias("bought"), F.when(~matchable, F.xxhash64("event_id", "event_timestamp")).alias("spread"),
        F.when(is_return & matchable, F.abs("quantity")).alias("returned"),
    ).select(
        "*", F.coalesce(F.sum("returned").over(so_far), F.lit(0)).alias("back"), F.sum("bought").over(so_far).alias("sold"),
    ).where(~is_return)
    left = F.col("back") - (F.col("sold") - F.col("bought"))
    settled = settled.withColumn("refunded", F.greatest(F.least("bought", left), F.lit(0)))
    gross = F.coalesce(F.sum(line_revenue_cents()), F.lit(0))
    refunds = F.coalesce(F.sum(cents("sale_price") * F.col("refunded")), F.lit(0))
    return settled.groupBy(event_date().alias("sale_date")).agg(
        cents_to_amount(gross).alias("gross_revenue"),
        F.sum("refunded").cast("long").alias("returned_units"),
        cents_to_amount(refunds).alias("refunds"),
        cents_to_amount(gross - refunds).alias("net_revenue"),
    )


SETTLE_RETURNS_SQL = """
WITH e AS (SELECT DISTINCT * FROM live_events),
p AS (
  SELECT ROW_NUMBER() OVER () AS id, * REPLACE (GREATEST(COALESCE(quantity, 0), 0) AS rating) FROM e WHERE event_type = 'purchase'
), r AS (
  SELECT session_id, product_id, SUM(ABS(quantity)) AS back FROM e WHERE event_type = 'return_item' GROUP BY 1, 2
), units AS (
  SELECT id, session_id, product_id, ROW_NUMBER() OVER (
    PARTITION BY session_id, product_id ORDER BY event_timestamp NULLS LAST, sale_price NULLS LAST, id) AS unit
  FROM (SELECT *, UNNEST(RANGE(rating)) FROM p)
), refunded AS (
  SELECT id, COUNT(*) AS n FROM units JOIN r USING (session_id, product_id) WHERE unit <= back GROUP BY 1
), days AS (
  SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS sale_date,
    COALESCE(SUM(CAST(ROUND(sale_price * 100) AS BIGINT) * quantity), 0) AS gross,
    CAST(COALESCE(SUM(n), 0) AS BIGINT) AS returned_units,
    COALESCE(SUM(CAST(ROUND(sale_price * 100) AS BIGINT) * n), 0) AS refunds
  FROM p LEFT JOIN refunded USING (id) GROUP BY 1
)
SELECT sale_date, gross / 100.0 AS gross_revenue, returned_units, refunds / 100.0 AS refunds,
  (gross - refunds) / 100.0 AS net_revenue FROM days
"""
