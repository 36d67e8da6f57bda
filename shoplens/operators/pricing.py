"""Discount analyses: on-sale against off-sale purchases, and price drops.

Purchases are first reduced to one row per product (map-side combined),
then joined with the per-id catalog lookup.  Markdown is kept exact in
cents: per product it is ``list_cents * on_sale_units - on_sale_cents``
over on-sale purchases that carry a price and a quantity.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import (
    catalog_attributes,
    cents,
    cents_to_amount,
    event_date,
    is_type,
    line_revenue_cents,
    safe_divide,
)
from shoplens.schemas import PURCHASE


def _per_product_discounts(events: DataFrame) -> DataFrame:
    on_sale = F.coalesce(F.col("on_sale"), F.lit(False))
    priced = F.col("sale_price").isNotNull() & F.col("quantity").isNotNull()
    return (
        events.where(is_type(PURCHASE))
        .groupBy("product_id")
        .agg(
            F.sum(F.when(on_sale, F.col("quantity"))).alias("_on_units"),
            F.sum(F.when(~on_sale, F.col("quantity"))).alias("_off_units"),
            F.sum(F.when(on_sale, line_revenue_cents())).alias("_on_cents"),
            F.sum(F.when(~on_sale, line_revenue_cents())).alias("_off_cents"),
            F.sum(F.when(on_sale & priced, F.col("quantity"))).alias("_md_units"),
            F.sum(F.when(on_sale & priced, line_revenue_cents())).alias("_md_cents"),
        )
    )


def _markdown_cents():
    return cents("list_price") * F.coalesce(F.col("_md_units"), F.lit(0)) - F.coalesce(F.col("_md_cents"), F.lit(0))


def _summary(by: str, extra=()) -> list:
    on_units = F.coalesce(F.col("_on_units"), F.lit(0)).cast("long")
    off_units = F.coalesce(F.col("_off_units"), F.lit(0)).cast("long")
    return [
        by,
        *extra,
        on_units.alias("on_sale_units"),
        off_units.alias("off_sale_units"),
        cents_to_amount(F.coalesce(F.col("_on_cents"), F.lit(0))).alias("on_sale_revenue"),
        cents_to_amount(F.coalesce(F.col("_off_cents"), F.lit(0))).alias("off_sale_revenue"),
    ]


def discount_effectiveness_by_product(events: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue and markdown on sale against off sale per stored product id."""
    joined = _per_product_discounts(events).join(
        catalog_attributes(products, "regular_price").withColumnRenamed("regular_price", "list_price"),
        "product_id",
        "left",
    )
    on_units = F.coalesce(F.col("_on_units"), F.lit(0))
    off_units = F.coalesce(F.col("_off_units"), F.lit(0))
    return joined.select(
        *_summary("product_id", ["list_price"]),
        F.when(F.col("list_price").isNotNull(), cents_to_amount(_markdown_cents())).alias("markdown"),
        safe_divide(on_units, on_units + off_units).alias("on_sale_unit_share"),
    )


def discount_effectiveness(events: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue and markdown on sale against off sale per catalog category."""
    catalog = catalog_attributes(products, "category", "regular_price").withColumnRenamed(
        "regular_price", "list_price"
    )
    per_product = _per_product_discounts(events).join(catalog, "product_id", "left")
    per_category = per_product.groupBy("category").agg(
        F.sum("_on_units").alias("_on_units"),
        F.sum("_off_units").alias("_off_units"),
        F.sum("_on_cents").alias("_on_cents"),
        F.sum("_off_cents").alias("_off_cents"),
        F.sum(F.when(F.col("list_price").isNotNull(), _markdown_cents())).alias("_markdown"),
    )
    on_units = F.coalesce(F.col("_on_units"), F.lit(0))
    off_units = F.coalesce(F.col("_off_units"), F.lit(0))
    return per_category.select(
        *_summary("category"),
        cents_to_amount(F.coalesce(F.col("_markdown"), F.lit(0))).alias("markdown"),
        safe_divide(on_units, on_units + off_units).alias("on_sale_unit_share"),
    )


def price_drops(events: DataFrame, products: DataFrame, min_drop: float = 0.1) -> DataFrame:
    """Days when a product's lowest purchase price fell at least ``min_drop`` below its previous selling day's.

    The comparison is exact in cents, for any decimal ``min_drop``.
    The window runs over one row per (product, selling day), so even the
    hot product contributes only one row per day.
    """
    kept = 1 - Fraction(str(min_drop))
    days = (
        events.where(
            is_type(PURCHASE)
            & F.col("product_id").isNotNull()
            & F.col("event_timestamp").isNotNull()
            & F.col("sale_price").isNotNull()
        )
        .groupBy("product_id", event_date().alias("drop_date"))
        .agg(F.min(cents("sale_price")).alias("_min_cents"))
    )
    previous = Window.partitionBy("product_id").orderBy("drop_date")
    days = days.select(
        "product_id",
        "drop_date",
        "_min_cents",
        F.lag("drop_date").over(previous).alias("previous_date"),
        F.lag("_min_cents").over(previous).alias("_prev_cents"),
    ).where(
        F.col("previous_date").isNotNull()
        & (F.col("_min_cents") * F.lit(kept.denominator) <= F.col("_prev_cents") * F.lit(kept.numerator))
    )
    catalog = catalog_attributes(products, "regular_price").withColumnRenamed("regular_price", "list_price")
    min_price = cents_to_amount("_min_cents")
    prev_price = cents_to_amount("_prev_cents")
    return days.join(catalog, "product_id", "left").select(
        "product_id",
        "drop_date",
        "previous_date",
        prev_price.alias("previous_min_price"),
        min_price.alias("min_price"),
        (F.lit(1.0) - safe_divide(min_price, prev_price)).alias("drop_ratio"),
        "list_price",
        F.when(F.col("list_price") != 0, F.lit(1.0) - safe_divide(min_price, F.col("list_price"))).alias(
            "depth_below_list"
        ),
    )


def price_drop_impact(events: DataFrame, products: DataFrame) -> DataFrame:
    """Sales in the week before and after every price drop, set against the rest of the category.

    ``category_growth`` is how the other products of the category fared between the two
    weeks, and ``extra_revenue`` what the product sold beyond that growth.  Both are null
    without a category, without earlier sales in it, or when the two weeks reach beyond
    the shop's first or last day of sale.

    A drop looks up its fourteen days in daily totals, so sales never meet all drops.
    ``events`` are read several times: pass purchases written apart.
    """
    day, cent_sum = F.col("sale_date"), F.coalesce(F.sum(line_revenue_cents()), F.lit(0))
    sales = (
        events.where(is_type(PURCHASE) & F.col("event_timestamp").isNotNull())
        .groupBy("product_id", event_date().alias("sale_date"))
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"), cent_sum.alias("cents"))
    )
    categories = catalog_attributes(products, "category")
    category_sales = sales.join(categories, "product_id").groupBy("category", "sale_date").agg(F.sum("cents").alias("category_cents"))
    drops = price_drops(events, products).select("product_id", "drop_date").join(categories, "product_id", "left")
    days = drops.select("*", F.explode(F.sequence(F.lit(-7), F.lit(6))).alias("offset")).withColumn("sale_date", F.date_add("drop_date", F.col("offset")))
    days = days.join(sales, ["product_id", "sale_date"], "left").join(category_sales, ["category", "sale_date"], "left")

    def total(column: str, later: bool):
        in_week = F.col("offset") >= 0 if later else F.col("offset") < 0
        return F.coalesce(F.sum(F.when(in_week, F.col(column))), F.lit(0))

    weeks = days.groupBy("product_id", "drop_date", "category").agg(
        *(total(c, later).alias(f"{c}_{when}") for c in ("units", "cents", "category_cents") for when, later in (("before", False), ("after", True)))
    )
    first, last = (sales.select(edge(day)).scalar() for edge in (F.min, F.max))
    covered = (F.date_sub("drop_date", 7) >= first) & (F.date_add("drop_date", 6) <= last)
    growth = safe_divide(F.col("category_cents_after") - F.col("cents_after"), F.col("category_cents_before") - F.col("cents_before"))
    extra = F.col("cents_after") - F.col("cents_before") * F.col("category_growth")
    return weeks.withColumn("category_growth", F.when(covered & F.col("category").isNotNull(), growth)).select(
        "product_id",
        "drop_date",
        F.col("units_before").cast("long").alias("units_before"),
        F.col("units_after").cast("long").alias("units_after"),
        cents_to_amount("cents_before").alias("revenue_before"),
        cents_to_amount("cents_after").alias("revenue_after"),
        "category_growth",
        cents_to_amount(F.round(extra)).alias("extra_revenue"),
    )


DISCOUNT_EFFECTIVENESS_SQL = """
WITH c AS (
  SELECT product_id,
    CASE WHEN MIN(category) = MAX(category) THEN MIN(category) END AS category,
    CASE WHEN MIN(regular_price) = MAX(regular_price) THEN MIN(regular_price) END AS list_price
  FROM products WHERE product_id IS NOT NULL GROUP BY 1
), p AS (
  SELECT e.*, c.category, c.list_price, COALESCE(e.on_sale, false) AS s,
    CAST(ROUND(e.sale_price * 100) AS BIGINT) * e.quantity AS rc
  FROM live_events e LEFT JOIN c ON e.product_id = c.product_id WHERE e.event_type = 'purchase'
), g AS (
  SELECT category,
    CAST(COALESCE(SUM(quantity) FILTER (WHERE s), 0) AS BIGINT) AS on_sale_units,
    CAST(COALESCE(SUM(quantity) FILTER (WHERE NOT s), 0) AS BIGINT) AS off_sale_units,
    COALESCE(SUM(rc) FILTER (WHERE s), 0) / 100.0 AS on_sale_revenue,
    COALESCE(SUM(rc) FILTER (WHERE NOT s), 0) / 100.0 AS off_sale_revenue,
    COALESCE(SUM(CAST(ROUND(list_price * 100) AS BIGINT) * quantity - rc)
      FILTER (WHERE s AND list_price IS NOT NULL AND sale_price IS NOT NULL AND quantity IS NOT NULL), 0)
      / 100.0 AS markdown
  FROM p GROUP BY 1
)
SELECT *, on_sale_units / NULLIF(on_sale_units + off_sale_units, 0) AS on_sale_unit_share FROM g
"""

DISCOUNT_EFFECTIVENESS_BY_PRODUCT_SQL = """
WITH c AS (
  SELECT product_id, CASE WHEN MIN(regular_price) = MAX(regular_price) THEN MIN(regular_price) END AS list_price
  FROM products WHERE product_id IS NOT NULL GROUP BY 1
), p AS (
  SELECT e.*, COALESCE(e.on_sale, false) AS s, CAST(ROUND(e.sale_price * 100) AS BIGINT) * e.quantity AS rc
  FROM live_events e WHERE e.event_type = 'purchase'
), g AS (
  SELECT product_id,
    CAST(COALESCE(SUM(quantity) FILTER (WHERE s), 0) AS BIGINT) AS on_sale_units,
    CAST(COALESCE(SUM(quantity) FILTER (WHERE NOT s), 0) AS BIGINT) AS off_sale_units,
    COALESCE(SUM(rc) FILTER (WHERE s), 0) / 100.0 AS on_sale_revenue,
    COALESCE(SUM(rc) FILTER (WHERE NOT s), 0) / 100.0 AS off_sale_revenue,
    COALESCE(SUM(quantity) FILTER (WHERE s AND sale_price IS NOT NULL AND quantity IS NOT NULL), 0) AS mu,
    COALESCE(SUM(rc) FILTER (WHERE s AND sale_price IS NOT NULL AND quantity IS NOT NULL), 0) AS mc
  FROM p GROUP BY 1
)
SELECT g.product_id, c.list_price, on_sale_units, off_sale_units, on_sale_revenue, off_sale_revenue,
  (CAST(ROUND(c.list_price * 100) AS BIGINT) * mu - mc) / 100.0 AS markdown,
  on_sale_units / NULLIF(on_sale_units + off_sale_units, 0) AS on_sale_unit_share
FROM g LEFT JOIN c ON g.product_id = c.product_id
"""

PRICE_DROPS_SQL = """
WITH c AS (
  SELECT product_id, CASE WHEN MIN(regular_price) = MAX(regular_price) THEN MIN(regular_price) END AS list_price
  FROM products WHERE product_id IS NOT NULL GROUP BY 1
), d AS (
  SELECT product_id, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS drop_date,
    MIN(CAST(ROUND(sale_price * 100) AS BIGINT)) AS mc
  FROM live_events WHERE event_type = 'purchase' AND product_id IS NOT NULL AND event_timestamp IS NOT NULL
    AND sale_price IS NOT NULL GROUP BY 1, 2
), l AS (
  SELECT *, LAG(drop_date) OVER (PARTITION BY product_id ORDER BY drop_date) AS previous_date,
    LAG(mc) OVER (PARTITION BY product_id ORDER BY drop_date) AS pc FROM d
)
SELECT l.product_id, drop_date, previous_date, pc / 100.0 AS previous_min_price, mc / 100.0 AS min_price,
  1 - (mc / 100.0) / (pc / 100.0) AS drop_ratio, c.list_price,
  CASE WHEN c.list_price <> 0 THEN 1 - (mc / 100.0) / c.list_price END AS depth_below_list
FROM l LEFT JOIN c ON l.product_id = c.product_id
WHERE previous_date IS NOT NULL AND mc * 100 <= pc * 90
"""

PRICE_DROP_IMPACT_SQL = """
WITH c AS (
  SELECT product_id, CASE WHEN MIN(category) = MAX(category) THEN MIN(category) END AS category
  FROM products WHERE product_id IS NOT NULL GROUP BY 1
), s AS (
  SELECT e.product_id, c.category, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS d, quantity AS q, sale_price,
    CAST(ROUND(sale_price * 100) AS BIGINT) * quantity AS r
  FROM live_events e LEFT JOIN c ON e.product_id = c.product_id WHERE event_type = 'purchase' AND event_timestamp IS NOT NULL
), low AS (
  SELECT product_id, category, d, MIN(CAST(ROUND(sale_price * 100) AS BIGINT)) AS mc FROM s
  WHERE product_id IS NOT NULL AND sale_price IS NOT NULL GROUP BY 1, 2, 3
), drops AS (
  SELECT * FROM low QUALIFY mc * 100 <= 90 * LAG(mc) OVER (PARTITION BY product_id ORDER BY d)
), own AS (
  SELECT a.product_id, a.category, a.d,
    COALESCE(SUM(q) FILTER (WHERE s.d < a.d), 0) AS ub, COALESCE(SUM(q) FILTER (WHERE s.d >= a.d), 0) AS ua,
    COALESCE(SUM(r) FILTER (WHERE s.d < a.d), 0) AS rb, COALESCE(SUM(r) FILTER (WHERE s.d >= a.d), 0) AS ra
  FROM drops a LEFT JOIN s ON s.product_id = a.product_id AND s.d BETWEEN a.d - 7 AND a.d + 6 GROUP BY 1, 2, 3
), others AS (
  SELECT a.product_id, a.d, SUM(r) FILTER (WHERE s.d < a.d) AS b, COALESCE(SUM(r) FILTER (WHERE s.d >= a.d), 0) AS a
  FROM drops a JOIN s ON s.category = a.category AND s.product_id <> a.product_id AND s.d BETWEEN a.d - 7 AND a.d + 6 GROUP BY 1, 2
), g AS (
  SELECT own.*, CASE WHEN own.d - 7 >= (SELECT MIN(d) FROM s) AND own.d + 6 <= (SELECT MAX(d) FROM s)
    THEN o.a / NULLIF(o.b, 0) END AS growth
  FROM own LEFT JOIN others o ON o.product_id = own.product_id AND o.d = own.d
)
SELECT product_id, d AS drop_date, CAST(ub AS BIGINT) AS units_before, CAST(ua AS BIGINT) AS units_after,
  rb / 100.0 AS revenue_before, ra / 100.0 AS revenue_after, growth AS category_growth,
  ROUND(ra - rb * growth) / 100.0 AS extra_revenue FROM g
"""
