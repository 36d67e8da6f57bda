"""Tell products that share one id apart by the price that shoppers paid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.functions import cents, cents_to_amount, is_type, line_revenue_cents
from shoplens.schemas import PURCHASE

_PRODUCT = ("product_name", "category", "regular_price")


def _fits() -> Column:
    """Whether a price paid suits the list price: equal to it, or 10 to 30% below when on sale, to half a cent."""
    paid, listed = cents("sale_price"), cents("regular_price")
    full = (paid == listed) & ~F.coalesce("on_sale", F.lit(False))
    reduced = (paid * 10).between(listed * 7 - 5, listed * 9 + 5) & F.coalesce("on_sale", F.lit(True))
    return F.coalesce(full | reduced, F.lit(False))


def split_shared_product_ids(events: DataFrame, products: DataFrame) -> DataFrame:
    """Purchases, units and revenue of every distinct catalog product.

    A purchase belongs to the product with its id.  Where several share the id, it
    belongs to the only one whose list price suits the price paid.  Purchases that
    suit none or several are summed in a row of their own per id, with ``resolved``
    false.  So each purchase of a catalog id counts once.

    Purchases are summed per id and price before they meet the catalog, so a
    best-selling product brings a few rows only.
    """
    catalog = products.where("product_id is not null").select("product_id", *_PRODUCT).distinct()
    sharing = catalog.withColumn("sharing", F.count(F.lit(1)).over(Window.partitionBy("product_id")))
    sums = ("purchases", "units", "cents")
    sold = (
        events.where(is_type(PURCHASE) & F.col("product_id").isNotNull())
        .groupBy("product_id", "sale_price", "on_sale")
        .agg(F.count(F.lit(1)).alias("purchases"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
             F.coalesce(F.sum(line_revenue_cents()), F.lit(0)).alias("cents"))
    )
    suits = (F.col("sharing") == 1) | _fits()
    owned = (
        sold.join(sharing, "product_id")
        .groupBy("product_id", "sale_price", "on_sale", *sums)
        .agg(F.count_if(suits).alias("owners"), F.min(F.when(suits, F.struct(*_PRODUCT))).alias("owner"))
    )
    resolved = F.col("owners") == 1
    owned = owned.select("product_id", *(F.when(resolved, F.col("owner")[c]).alias(c) for c in _PRODUCT), resolved.alias("resolved"), *sums)
    unsold = catalog.select("*", F.lit(True).alias("resolved"), *(F.lit(0).cast("long").alias(c) for c in sums))
    return (
        owned.unionByName(unsold)
        .groupBy("product_id", *_PRODUCT, "resolved")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.sum("units").alias("units_sold"),
            cents_to_amount(F.sum("cents")).alias("total_revenue"),
        )
    )


SPLIT_SHARED_PRODUCT_IDS_SQL = """
WITH c AS (
  SELECT ROW_NUMBER() OVER () AS product, *, COUNT(*) OVER (PARTITION BY product_id) AS sharing
  FROM (SELECT DISTINCT product_id, product_name, category, regular_price FROM products WHERE product_id IS NOT NULL)
), p AS (
  SELECT ROW_NUMBER() OVER () AS purchase, * FROM live_events WHERE event_type = 'purchase'
), owners AS (
  SELECT purchase, MIN(product) AS product, COUNT(*) AS n FROM p JOIN c USING (product_id)
  WHERE sharing = 1
    OR (CAST(sale_price AS DECIMAL(18, 4)) = CAST(regular_price AS DECIMAL(18, 4)) AND on_sale IS DISTINCT FROM true)
    OR (CAST(sale_price AS DECIMAL(18, 4)) BETWEEN CAST(regular_price AS DECIMAL(18, 4)) * 0.7 - 0.005
      AND CAST(regular_price AS DECIMAL(18, 4)) * 0.9 + 0.005 AND on_sale IS DISTINCT FROM false)
  GROUP BY 1
), assigned AS (
  SELECT p.product_id, CASE WHEN n = 1 THEN product END AS product, quantity,
    CAST(ROUND(sale_price * 100) AS BIGINT) * quantity AS cents
  FROM p LEFT JOIN owners USING (purchase) WHERE p.product_id IN (SELECT product_id FROM c)
)
SELECT c.product_id, product_name, category, regular_price, true AS resolved, COUNT(a.product) AS purchases,
  CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units_sold, COALESCE(SUM(cents), 0) / 100.0 AS total_revenue
FROM c LEFT JOIN assigned a ON a.product = c.product GROUP BY c.product, 1, 2, 3, 4
UNION ALL
SELECT product_id, NULL, NULL, NULL, false, COUNT(*), CAST(COALESCE(SUM(quantity), 0) AS BIGINT),
  COALESCE(SUM(cents), 0) / 100.0
FROM assigned WHERE product IS NULL GROUP BY 1
"""
