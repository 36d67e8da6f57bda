"""Shopper behaviour: funnels, cart abandonment, recovered carts, returns, demand and traffic.

Sessions are the producer's ``session_id`` values, never inferred from time
gaps.  Event order inside a session is ignored: a cart add shares its
view's timestamp and a purchase can precede its view.  Each analysis is a
conditional aggregate per session or (session, product) pair followed by a
small second aggregate, so every shuffle is keyed by a fine-grained key
rather than by the hot product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import (
    catalog_attributes,
    cents_to_amount,
    is_type,
    line_revenue_cents,
    safe_divide,
    seconds_between,
)
from shoplens.operators.asof import latest_at_or_before
from shoplens.schemas import ADD_TO_CART, ADD_TO_CART_FAILURE, PRODUCT_VIEW, PURCHASE, RETURN_ITEM

FUNNEL_COUNTS = ["sessions", "viewed_sessions", "carted_sessions", "purchased_sessions"]


def _has(event_type: str) -> Column:
    return F.bool_or(F.coalesce(is_type(event_type), F.lit(False)))


def session_flags(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per (``by``, session) with viewed / carted / purchased funnel flags."""
    flags = (
        events.where(F.col("session_id").isNotNull())
        .groupBy(*by, "session_id")
        .agg(
            _has(PRODUCT_VIEW).alias("_view"),
            _has(ADD_TO_CART).alias("_cart"),
            _has(PURCHASE).alias("_purchase"),
            F.min("event_timestamp").alias("_start"),
        )
    )
    viewed = F.col("_view")
    carted = viewed & F.col("_cart")
    return flags.select(
        *by, "session_id", "_start",
        viewed.alias("viewed"), carted.alias("carted"), (carted & F.col("_purchase")).alias("purchased"),
    )


def _funnel_counts(flags: DataFrame, by: Sequence[str]) -> DataFrame:
    counts = flags.groupBy(*by).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("viewed").alias("viewed_sessions"),
        F.count_if("carted").alias("carted_sessions"),
        F.count_if("purchased").alias("purchased_sessions"),
    )
    return counts.select(
        *by,
        *FUNNEL_COUNTS,
        safe_divide("carted_sessions", "viewed_sessions").alias("view_to_cart_rate"),
        safe_divide("purchased_sessions", "carted_sessions").alias("cart_to_purchase_rate"),
    )


def funnel(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The viewed / carted / purchased session funnel, per value of the event columns ``by``.

    A session whose rows carry several values of ``by`` counts under each,
    using only its rows with that value.
    """
    return _funnel_counts(session_flags(events, by), list(by))


def sales_funnel(events: DataFrame) -> DataFrame:
    """Sessions that viewed, also carted and also purchased, with the step rates (one row)."""
    return funnel(events)


def sales_funnel_by_source(events: DataFrame) -> DataFrame:
    """The session funnel per traffic channel; a session with several channels counts under each."""
    return funnel(events, ["source"])


def daily_sales_funnel(events: DataFrame) -> DataFrame:
    """The session funnel per UTC day on which each session started (sessions without a time dropped)."""
    flags = session_flags(events).where(F.col("_start").isNotNull()).withColumn("start_date", F.to_date("_start"))
    return _funnel_counts(flags, ["start_date"])


def source_daily_funnel(events: DataFrame) -> DataFrame:
    """The session funnel per UTC start day and traffic channel, to follow the channel mix over time.

    A (channel, session) group starts at its earliest timestamp; groups
    without one are left out.
    """
    flags = (
        session_flags(events, ["source"])
        .where(F.col("_start").isNotNull())
        .withColumn("start_date", F.to_date("_start"))
    )
    return _funnel_counts(flags, ["start_date", "source"])


def cart_pairs(events: DataFrame) -> DataFrame:
    """(session, product) pairs with a cart add: cart rows, purchase rows and carted value in cents."""
    cart = is_type(ADD_TO_CART)
    purchase = is_type(PURCHASE)
    return (
        events.where(F.col("session_id").isNotNull() & F.col("product_id").isNotNull() & (cart | purchase))
        .groupBy("session_id", "product_id")
        .agg(
            F.count_if(cart).alias("_carts"),
            F.count_if(purchase).alias("_purchases"),
            F.sum(F.when(cart, line_revenue_cents())).alias("_cart_cents"),
        )
        .where(F.col("_carts") > 0)
    )


def _abandonment(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    abandoned = F.col("_purchases") == 0
    agg = pairs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("carted_pairs"),
        F.count_if(abandoned).alias("abandoned_pairs"),
        F.sum(F.when(abandoned, F.col("_cart_cents"))).alias("_abandoned_cents"),
    )
    return agg.select(
        *by,
        "carted_pairs",
        "abandoned_pairs",
        safe_divide("abandoned_pairs", "carted_pairs").alias("abandonment_rate"),
        cents_to_amount(F.coalesce(F.col("_abandoned_cents"), F.lit(0))).alias("abandoned_value"),
    )


def cart_abandonment(events: DataFrame) -> DataFrame:
    """Share and value of carted (session, product) pairs that were not bought in that session."""
    return _abandonment(cart_pairs(events), [])


def cart_abandonment_by_category(events: DataFrame, products: DataFrame) -> DataFrame:
    """Cart abandonment per catalog category (null when the catalog has no single category)."""
    per_product = cart_pairs(events).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_pairs"),
        F.count_if(F.col("_purchases") == 0).alias("_abandoned"),
        F.sum(F.when(F.col("_purchases") == 0, F.col("_cart_cents"))).alias("_abandoned_cents"),
    )
    joined = per_product.join(catalog_attributes(products, "category"), "product_id", "left")
    agg = joined.groupBy("category").agg(
        F.sum("_pairs").alias("carted_pairs"),
        F.sum("_abandoned").alias("abandoned_pairs"),
        F.sum("_abandoned_cents").alias("_abandoned_cents"),
    )
    return agg.select(
        "category",
        F.col("carted_pairs").cast("long"),
        F.col("abandoned_pairs").cast("long"),
        safe_divide("abandoned_pairs", "carted_pairs").alias("abandonment_rate"),
        cents_to_amount(F.coalesce(F.col("_abandoned_cents"), F.lit(0))).alias("abandoned_value"),
    )


def recovered_carts(events: DataFrame) -> DataFrame:
    """Link each purchase to the same user's latest abandoned cart of that product at or before it.

    An abandoned cart is a cart row whose (session, product) pair has no
    purchase.  Exact repeated rows count once.  Ties on time go to the
    greatest cart event id.
    """
    purchase_pairs = events.where(is_type(PURCHASE)).select("session_id", "product_id").distinct()
    carts = events.where(is_type(ADD_TO_CART)).join(purchase_pairs, ["session_id", "product_id"], "left_anti")
    purchases = (
        events.where(is_type(PURCHASE))
        .distinct()
        .select(
            F.col("event_id").alias("purchase_event_id"),
            "user_id",
            "product_id",
            F.col("event_timestamp").alias("purchase_time"),
        )
    )
    cart = F.struct(
        F.col("event_timestamp").alias("cart_time"),
        F.col("event_id").alias("cart_event_id"),
        F.col("session_id").alias("cart_session_id"),
    )
    linked = latest_at_or_before(
        purchases, carts, ["user_id", "product_id"], "purchase_time", "event_timestamp", cart, "cart"
    )
    return linked.where(F.col("cart").isNotNull()).select(
        "purchase_event_id",
        "user_id",
        "product_id",
        "purchase_time",
        F.col("cart.cart_event_id").alias("cart_event_id"),
        F.col("cart.cart_session_id").alias("cart_session_id"),
        F.col("cart.cart_time").alias("cart_time"),
        seconds_between("purchase_time", "cart.cart_time").alias("delay_seconds"),
    )


def match_returns(events: DataFrame) -> DataFrame:
    """Link each return to the user's latest purchase of the product at or before it.

    Unmatched returns stay with null purchase columns.  The refund is the
    return's price times its absolute quantity; it is reported here and never
    subtracted from revenue.  Exact repeated rows count once.
    """
    returns = (
        events.where(is_type(RETURN_ITEM))
        .distinct()
        .select(
            F.col("event_id").alias("return_event_id"),
            "user_id",
            "product_id",
            F.col("event_timestamp").alias("return_time"),
            F.try_multiply(F.col("sale_price"), F.abs(F.col("quantity")).cast("double")).alias("refund"),
        )
    )
    purchases = events.where(is_type(PURCHASE))
    purchase = F.struct(
        F.col("event_timestamp").alias("purchase_time"),
        F.col("event_id").alias("purchase_event_id"),
    )
    linked = latest_at_or_before(
        returns, purchases, ["user_id", "product_id"], "return_time", "event_timestamp", purchase, "purchase"
    )
    return linked.select(
        "return_event_id",
        "user_id",
        "product_id",
        "return_time",
        F.col("purchase.purchase_event_id").alias("purchase_event_id"),
        F.col("purchase.purchase_time").alias("purchase_time"),
        seconds_between("return_time", "purchase.purchase_time").alias("lag_seconds"),
        "refund",
    )


def out_of_stock_demand(events: DataFrame, products: DataFrame) -> DataFrame:
    """Failed cart adds per product, their share of all cart attempts and their value at list price."""
    failure = is_type(ADD_TO_CART_FAILURE)
    cart = is_type(ADD_TO_CART)
    per_product = (
        events.where(F.col("product_id").isNotNull() & (failure | cart))
        .groupBy("product_id")
        .agg(F.count_if(failure).alias("failures"), F.count_if(cart).alias("_carts"))
        .where(F.col("failures") > 0)
    )
    catalog = catalog_attributes(products, "regular_price", "in_stock")
    return per_product.join(catalog, "product_id", "left").select(
        "product_id",
        "failures",
        (F.col("failures") + F.col("_carts")).alias("attempts"),
        safe_divide("failures", F.col("failures") + F.col("_carts")).alias("failure_share"),
        F.col("regular_price").alias("list_price"),
        (F.col("failures").cast("double") * F.col("regular_price")).alias("lost_value"),
        "in_stock",
    )


def traffic_profile(events: DataFrame) -> DataFrame:
    """Session starts per UTC (weekday 1=Monday..7, hour) cell with each cell's share of sessions."""
    starts = (
        events.where(F.col("session_id").isNotNull() & F.col("event_timestamp").isNotNull())
        .groupBy("session_id")
        .agg(F.min("event_timestamp").alias("_start"))
    )
    cells = starts.groupBy(
        (F.weekday("_start") + F.lit(1)).alias("weekday"), F.hour("_start").alias("hour")
    ).agg(F.count(F.lit(1)).alias("sessions"))
    # At most 7 x 24 cells: a global window over them is bounded.
    total = F.sum("sessions").over(Window.partitionBy())
    return cells.select("weekday", "hour", "sessions", safe_divide("sessions", total).alias("share"))


def session_facts(events: DataFrame) -> DataFrame:
    """One summary row per session: who, channel, first and last event, counts by type and revenue."""
    purchase = is_type(PURCHASE)
    agg = (
        events.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.min("source").alias("source"),
            F.min("event_timestamp").alias("first_event"),
            F.max("event_timestamp").alias("last_event"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(is_type(PRODUCT_VIEW)).alias("views"),
            F.count_if(is_type(ADD_TO_CART)).alias("carts"),
            F.count_if(purchase).alias("purchases"),
            F.count_if(is_type(RETURN_ITEM)).alias("returns"),
            F.sum(F.when(purchase, line_revenue_cents())).alias("_cents"),
            F.count_distinct("product_id").alias("products"),
        )
    )
    return agg.select(
        "session_id", "user_id", "source", "first_event", "last_event", "events",
        "views", "carts", "purchases", "returns",
        cents_to_amount(F.coalesce(F.col("_cents"), F.lit(0))).alias("revenue"),
        "products",
    )


def approx_orders_per_product(events: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct purchasing sessions per product with a HyperLogLog++ sketch.

    The sketch has a fixed size per product and merges map-side, so the
    hot product costs no more shuffle than any other.
    """
    return (
        events.where(is_type(PURCHASE) & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.approx_count_distinct("session_id", relative_error).alias("orders_estimate"))
    )


SALES_FUNNEL_SQL = """
WITH s AS (
  SELECT session_id,
    bool_or(COALESCE(event_type = 'product_view', false)) AS v,
    bool_or(COALESCE(event_type = 'add_to_cart', false)) AS c,
    bool_or(COALESCE(event_type = 'purchase', false)) AS p
  FROM live_events WHERE session_id IS NOT NULL GROUP BY 1
), f AS (
  SELECT COUNT(*) AS sessions, COUNT(*) FILTER (WHERE v) AS viewed_sessions,
    COUNT(*) FILTER (WHERE v AND c) AS carted_sessions, COUNT(*) FILTER (WHERE v AND c AND p) AS purchased_sessions
  FROM s
)
SELECT *, carted_sessions / NULLIF(viewed_sessions, 0) AS view_to_cart_rate,
  purchased_sessions / NULLIF(carted_sessions, 0) AS cart_to_purchase_rate FROM f
"""

SALES_FUNNEL_BY_SOURCE_SQL = """
WITH s AS (
  SELECT source, session_id,
    bool_or(COALESCE(event_type = 'product_view', false)) AS v,
    bool_or(COALESCE(event_type = 'add_to_cart', false)) AS c,
    bool_or(COALESCE(event_type = 'purchase', false)) AS p
  FROM live_events WHERE session_id IS NOT NULL GROUP BY 1, 2
), f AS (
  SELECT source, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE v) AS viewed_sessions,
    COUNT(*) FILTER (WHERE v AND c) AS carted_sessions, COUNT(*) FILTER (WHERE v AND c AND p) AS purchased_sessions
  FROM s GROUP BY 1
)
SELECT *, carted_sessions / NULLIF(viewed_sessions, 0) AS view_to_cart_rate,
  purchased_sessions / NULLIF(carted_sessions, 0) AS cart_to_purchase_rate FROM f
"""

DAILY_SALES_FUNNEL_SQL = """
WITH s AS (
  SELECT session_id, MIN(event_timestamp) AS st,
    bool_or(COALESCE(event_type = 'product_view', false)) AS v,
    bool_or(COALESCE(event_type = 'add_to_cart', false)) AS c,
    bool_or(COALESCE(event_type = 'purchase', false)) AS p
  FROM live_events WHERE session_id IS NOT NULL GROUP BY 1
), f AS (
  SELECT CAST(st AT TIME ZONE 'UTC' AS DATE) AS start_date, COUNT(*) AS sessions,
    COUNT(*) FILTER (WHERE v) AS viewed_sessions,
    COUNT(*) FILTER (WHERE v AND c) AS carted_sessions, COUNT(*) FILTER (WHERE v AND c AND p) AS purchased_sessions
  FROM s WHERE st IS NOT NULL GROUP BY 1
)
SELECT *, carted_sessions / NULLIF(viewed_sessions, 0) AS view_to_cart_rate,
  purchased_sessions / NULLIF(carted_sessions, 0) AS cart_to_purchase_rate FROM f
"""

CART_ABANDONMENT_SQL = """
WITH p AS (
  SELECT session_id, product_id,
    COUNT(*) FILTER (WHERE event_type = 'add_to_cart') AS carts,
    COUNT(*) FILTER (WHERE event_type = 'purchase') AS buys,
    SUM(CAST(ROUND(sale_price * 100) AS BIGINT) * quantity) FILTER (WHERE event_type = 'add_to_cart') AS cc
  FROM live_events WHERE session_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2
)
SELECT COUNT(*) AS carted_pairs, COUNT(*) FILTER (WHERE buys = 0) AS abandoned_pairs,
  (COUNT(*) FILTER (WHERE buys = 0)) / NULLIF(COUNT(*), 0) AS abandonment_rate,
  COALESCE(SUM(cc) FILTER (WHERE buys = 0), 0) / 100.0 AS abandoned_value
FROM p WHERE carts > 0
"""

CART_ABANDONMENT_BY_CATEGORY_SQL = """
WITH cat AS (
  SELECT product_id, CASE WHEN MIN(category) = MAX(category) THEN MIN(category) END AS category
  FROM products WHERE product_id IS NOT NULL GROUP BY 1
), p AS (
  SELECT session_id, product_id,
    COUNT(*) FILTER (WHERE event_type = 'add_to_cart') AS carts,
    COUNT(*) FILTER (WHERE event_type = 'purchase') AS buys,
    SUM(CAST(ROUND(sale_price * 100) AS BIGINT) * quantity) FILTER (WHERE event_type = 'add_to_cart') AS cc
  FROM live_events WHERE session_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2
)
SELECT c.category, COUNT(*) AS carted_pairs, COUNT(*) FILTER (WHERE buys = 0) AS abandoned_pairs,
  (COUNT(*) FILTER (WHERE buys = 0)) / NULLIF(COUNT(*), 0) AS abandonment_rate,
  COALESCE(SUM(cc) FILTER (WHERE buys = 0), 0) / 100.0 AS abandoned_value
FROM p LEFT JOIN cat c ON p.product_id = c.product_id WHERE carts > 0 GROUP BY 1
"""

MATCH_RETURNS_SQL = """
WITH d AS (SELECT DISTINCT * FROM live_events),
r AS (SELECT * FROM d WHERE event_type = 'return_item'),
m AS (
  SELECT r.event_id AS return_event_id, r.user_id, r.product_id, r.event_timestamp AS return_time,
    p.event_id AS purchase_event_id, p.event_timestamp AS purchase_time,
    r.sale_price * ABS(r.quantity) AS refund,
    ROW_NUMBER() OVER (PARTITION BY r.event_id, r.event_timestamp, r.event_type, r.user_id, r.session_id,
                       r.product_id, r.on_sale, r.sale_price, r.quantity, r.rating, r.source
                       ORDER BY p.event_timestamp DESC NULLS LAST, p.event_id DESC NULLS LAST) AS rn
  FROM r LEFT JOIN (SELECT * FROM live_events WHERE event_type = 'purchase'
                    AND event_timestamp IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL) p
    ON p.user_id = r.user_id AND p.product_id = r.product_id AND p.event_timestamp <= r.event_timestamp
)
SELECT return_event_id, user_id, product_id, return_time, purchase_event_id, purchase_time,
  (epoch_us(return_time) - epoch_us(purchase_time)) / 1000000.0 AS lag_seconds, refund
FROM m WHERE rn = 1
"""

RECOVERED_CARTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM live_events),
pp AS (SELECT DISTINCT session_id, product_id FROM live_events WHERE event_type = 'purchase'),
ab AS (
  SELECT c.* FROM live_events c
  WHERE c.event_type = 'add_to_cart' AND c.event_timestamp IS NOT NULL AND c.user_id IS NOT NULL
    AND c.product_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM pp WHERE pp.session_id = c.session_id AND pp.product_id = c.product_id)
),
m AS (
  SELECT p.event_id AS purchase_event_id, p.user_id, p.product_id, p.event_timestamp AS purchase_time,
    a.event_id AS cart_event_id, a.session_id AS cart_session_id, a.event_timestamp AS cart_time,
    ROW_NUMBER() OVER (PARTITION BY p.event_id, p.event_timestamp, p.event_type, p.user_id, p.session_id,
                       p.product_id, p.on_sale, p.sale_price, p.quantity, p.rating, p.source
                       ORDER BY a.event_timestamp DESC, a.event_id DESC NULLS LAST) AS rn
  FROM (SELECT * FROM d WHERE event_type = 'purchase' AND user_id IS NOT NULL AND product_id IS NOT NULL
        AND event_timestamp IS NOT NULL) p
  JOIN ab a ON a.user_id = p.user_id AND a.product_id = p.product_id AND a.event_timestamp <= p.event_timestamp
)
SELECT purchase_event_id, user_id, product_id, purchase_time, cart_event_id, cart_session_id, cart_time,
  (epoch_us(purchase_time) - epoch_us(cart_time)) / 1000000.0 AS delay_seconds
FROM m WHERE rn = 1
"""

OUT_OF_STOCK_DEMAND_SQL = """
WITH c AS (
  SELECT product_id,
    CASE WHEN MIN(regular_price) = MAX(regular_price) THEN MIN(regular_price) END AS list_price,
    CASE WHEN MIN(in_stock::INT) = MAX(in_stock::INT) THEN bool_and(in_stock) END AS in_stock
  FROM products WHERE product_id IS NOT NULL GROUP BY 1
), e AS (
  SELECT product_id, COUNT(*) FILTER (WHERE event_type = 'add_to_cart_failure') AS failures,
    COUNT(*) FILTER (WHERE event_type = 'add_to_cart') AS carts
  FROM live_events WHERE product_id IS NOT NULL GROUP BY 1
)
SELECT e.product_id, e.failures, e.failures + e.carts AS attempts,
  e.failures / (e.failures + e.carts) AS failure_share, c.list_price,
  e.failures * c.list_price AS lost_value, c.in_stock
FROM e LEFT JOIN c ON e.product_id = c.product_id WHERE e.failures > 0
"""

TRAFFIC_PROFILE_SQL = """
WITH s AS (
  SELECT session_id, MIN(event_timestamp) AT TIME ZONE 'UTC' AS st FROM live_events
  WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY 1
)
SELECT CAST(isodow(st) AS INTEGER) AS weekday, CAST(hour(st) AS INTEGER) AS hour, COUNT(*) AS sessions,
  COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM s GROUP BY 1, 2
"""

SESSION_FACTS_SQL = """
SELECT session_id, MIN(user_id) AS user_id, MIN(source) AS source,
  MIN(event_timestamp) AS first_event, MAX(event_timestamp) AS last_event, COUNT(*) AS events,
  COUNT(*) FILTER (WHERE event_type = 'product_view') AS views,
  COUNT(*) FILTER (WHERE event_type = 'add_to_cart') AS carts,
  COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases,
  COUNT(*) FILTER (WHERE event_type = 'return_item') AS returns,
  COALESCE(SUM(CAST(ROUND(sale_price * 100) AS BIGINT) * quantity) FILTER (WHERE event_type = 'purchase'), 0)
    / 100.0 AS revenue,
  COUNT(DISTINCT product_id) AS products
FROM live_events WHERE session_id IS NOT NULL GROUP BY 1
"""

# The exact count that the sketch estimates; the estimate is checked against it within tolerance.
EXACT_ORDERS_PER_PRODUCT_SQL = """
SELECT product_id, COUNT(DISTINCT session_id) AS orders_estimate
FROM live_events WHERE event_type = 'purchase' AND product_id IS NOT NULL GROUP BY 1
"""


def returns_summary(events: DataFrame) -> DataFrame:
    """Per product with returns: returns, units sold, return rate, refunds and how returns match purchases.

    Built on :func:`match_returns` (distinct rows, as-of matching), so the
    refunds and lags are those of the matched return report.
    """
    matched = match_returns(events).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("returns"),
        F.count("purchase_event_id").alias("matched_returns"),
        F.sum(F.round(F.col("refund") * F.lit(100)).cast("long")).alias("_refund_cents"),
        F.avg("lag_seconds").alias("mean_lag_seconds"),
    )
    units = (
        # Returns are counted on distinct rows, so repeated loads must not swell the sales either.
        events.where(is_type(PURCHASE) & F.col("product_id").isNotNull())
        .distinct()
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units_sold"))
    )
    return matched.where(F.col("product_id").isNotNull()).join(units, "product_id", "left").select(
        "product_id",
        "returns",
        "matched_returns",
        F.coalesce(F.col("units_sold"), F.lit(0)).cast("long").alias("units_sold"),
        safe_divide("returns", "units_sold").alias("return_rate"),
        cents_to_amount(F.coalesce(F.col("_refund_cents"), F.lit(0))).alias("refund_value"),
        "mean_lag_seconds",
    )


def user_activity(events: DataFrame) -> DataFrame:
    """One row per user: sessions, purchase sessions, purchases, revenue, first and last activity.

    ``returning_buyer`` marks users who purchased in two or more sessions,
    the repeat customers whose recovered carts the shop tracks.
    """
    purchase = is_type(PURCHASE)
    agg = (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count_distinct("session_id").alias("sessions"),
            F.count_distinct(F.when(purchase, F.col("session_id"))).alias("purchase_sessions"),
            F.count_if(purchase).alias("purchases"),
            F.sum(F.when(purchase, line_revenue_cents())).alias("_cents"),
            F.min("event_timestamp").alias("first_seen"),
            F.max("event_timestamp").alias("last_seen"),
        )
    )
    return agg.select(
        "user_id",
        "sessions",
        "purchase_sessions",
        "purchases",
        cents_to_amount(F.coalesce(F.col("_cents"), F.lit(0))).alias("revenue"),
        "first_seen",
        "last_seen",
        (F.col("purchase_sessions") >= 2).alias("returning_buyer"),
    )


RETURNS_SUMMARY_SQL = """
WITH m AS ({match}),
u AS (SELECT product_id, SUM(quantity) AS units FROM (SELECT DISTINCT * FROM live_events)
      WHERE event_type = 'purchase' AND product_id IS NOT NULL GROUP BY 1),
g AS (
  SELECT product_id, COUNT(*) AS returns, COUNT(purchase_event_id) AS matched_returns,
    SUM(CAST(ROUND(refund * 100) AS BIGINT)) AS rc, AVG(lag_seconds) AS mean_lag_seconds
  FROM m WHERE product_id IS NOT NULL GROUP BY 1
)
SELECT g.product_id, returns, matched_returns, CAST(COALESCE(u.units, 0) AS BIGINT) AS units_sold,
  returns / NULLIF(u.units, 0) AS return_rate, COALESCE(rc, 0) / 100.0 AS refund_value, mean_lag_seconds
FROM g LEFT JOIN u ON g.product_id = u.product_id
""".replace("{match}", MATCH_RETURNS_SQL)

USER_ACTIVITY_SQL = """
SELECT user_id, COUNT(DISTINCT session_id) AS sessions,
  COUNT(DISTINCT session_id) FILTER (WHERE event_type = 'purchase') AS purchase_sessions,
  COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases,
  COALESCE(SUM(CAST(ROUND(sale_price * 100) AS BIGINT) * quantity) FILTER (WHERE event_type = 'purchase'), 0)
    / 100.0 AS revenue,
  MIN(event_timestamp) AS first_seen, MAX(event_timestamp) AS last_seen,
  COUNT(DISTINCT session_id) FILTER (WHERE event_type = 'purchase') >= 2 AS returning_buyer
FROM live_events WHERE user_id IS NOT NULL GROUP BY 1
"""

SOURCE_DAILY_FUNNEL_SQL = """
WITH s AS (
  SELECT source, session_id, MIN(event_timestamp) AS st,
    bool_or(COALESCE(event_type = 'product_view', false)) AS v,
    bool_or(COALESCE(event_type = 'add_to_cart', false)) AS c,
    bool_or(COALESCE(event_type = 'purchase', false)) AS p
  FROM live_events WHERE session_id IS NOT NULL GROUP BY 1, 2
), f AS (
  SELECT CAST(st AT TIME ZONE 'UTC' AS DATE) AS start_date, source, COUNT(*) AS sessions,
    COUNT(*) FILTER (WHERE v) AS viewed_sessions,
    COUNT(*) FILTER (WHERE v AND c) AS carted_sessions, COUNT(*) FILTER (WHERE v AND c AND p) AS purchased_sessions
  FROM s WHERE st IS NOT NULL GROUP BY 1, 2
)
SELECT *, carted_sessions / NULLIF(viewed_sessions, 0) AS view_to_cart_rate,
  purchased_sessions / NULLIF(carted_sessions, 0) AS cart_to_purchase_rate FROM f
"""
