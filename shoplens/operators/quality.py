"""Data-quality checks on the catalog and the event log.

Each rule is a count of offending rows.  Row-level rules of one table are
evaluated together in a single conditional aggregate; rules that need a
distinct count or a lookup (repeated ids, unknown products) are scalar
subqueries over pre-aggregated inputs, so the log is never joined row by
row against the catalog.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import catalog_ids, cents_to_amount, is_type, line_revenue_cents
from shoplens.schemas import (
    ADD_TO_CART,
    EVENT_COLUMNS,
    EVENT_TYPES,
    PRODUCT_COLUMNS,
    PURCHASE,
    RETURN_ITEM,
    SUBMIT_REVIEW,
)

# Catalog ids look like SKU-<three characters>-<upper-case hex digits>.
PRODUCT_ID_PATTERN = r"(?s)^SKU-.{3}-[0-9A-F]+\z"

# Event rows that one task compares with each other.
TASK_EVENTS = 250_000
# Repaired product ids up to which every executor gets them all.
BROADCAST_IDS = 500_000


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def _rules_to_rows(one_row: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row frame of rule counts into one ``(rule, violations)`` row per rule."""
    pairs = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).cast("long").alias("violations")) for n in names])
    return one_row.select(F.inline(pairs))


def _row_rules() -> dict[str, Column]:
    """Whether an event row breaks each rule that it can break by itself."""
    t = F.col("event_type")
    known = _flag(t.isin(list(EVENT_TYPES)))
    priced = t.isin(ADD_TO_CART, PURCHASE, RETURN_ITEM)
    price = F.col("sale_price")
    qty = F.col("quantity")
    rating = F.col("rating")
    price_bad = (priced & price.isNull()) | (~priced & price.isNotNull()) | (price <= 0)
    qty_bad = (
        qty.isNull()
        | (t.isin(ADD_TO_CART, PURCHASE) & ~qty.between(1, 3))
        | ((t == RETURN_ITEM) & (qty != -1))
        | (~t.isin(ADD_TO_CART, PURCHASE, RETURN_ITEM) & (qty != 1))
    )
    rating_bad = ((t == SUBMIT_REVIEW) & (rating.isNull() | ~rating.between(1, 5))) | (
        (t != SUBMIT_REVIEW) & rating.isNotNull()
    )
    missing_key = F.lit(False)
    for c in ("event_id", "event_timestamp", "user_id", "session_id", "product_id"):
        missing_key = missing_key | F.col(c).isNull()
    return {
        "unknown_event_type": ~known,
        "missing_key": missing_key,
        "price_rule": known & _flag(price_bad),
        "quantity_rule": known & _flag(qty_bad),
        "rating_rule": known & _flag(rating_bad),
    }


def validate_events(events: DataFrame, products: DataFrame) -> DataFrame:
    """Counts of event rows breaking each data rule (eight rules, always all present).

    One scan sums up each product's broken rules; those few rows then meet the catalog.
    Only the distinct event ids need a scan of their own, of that column alone.
    """
    rules = _row_rules()
    per_product = events.groupBy("product_id").agg(
        *(F.count_if(broken).alias(rule) for rule, broken in rules.items()),
        F.count("event_id").alias("_ids"),
        F.count("product_id").alias("_rows"),
    )
    catalog = catalog_ids(products).withColumn("_listed", F.lit(True))
    distinct_ids = events.select(F.count_distinct("event_id")).scalar()
    catalog_ids_repeated = products.select(
        F.count("product_id") - F.count_distinct("product_id")
    ).scalar()

    def total(column: str | Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    counts = per_product.join(catalog, "product_id", "left").agg(
        *(total(rule).alias(rule) for rule in rules),
        total("_ids").alias("_ids"),
        total(F.when(F.col("_listed").isNull(), F.col("_rows"))).alias("unknown_product"),
    ).select(
        "*",
        (F.col("_ids") - distinct_ids).alias("repeated_event_id"),
        catalog_ids_repeated.alias("repeated_catalog_id"),
    )
    return _rules_to_rows(
        counts,
        [
            "unknown_event_type",
            "missing_key",
            "price_rule",
            "quantity_rule",
            "rating_rule",
            "repeated_event_id",
            "unknown_product",
            "repeated_catalog_id",
        ],
    )


def validate_catalog(products: DataFrame) -> DataFrame:
    """Counts of catalog rows breaking each catalog rule (seven rules, always all present)."""
    any_null = F.lit(False)
    for c in PRODUCT_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    distinct_rows = products.distinct().select(F.count(F.lit(1))).scalar()
    counts = products.agg(
        F.count_if(any_null).alias("null_field"),
        F.count(F.lit(1)).alias("_rows"),
        (F.count("product_id") - F.count_distinct("product_id")).alias("repeated_id"),
        F.count_if(_flag(~F.col("product_id").rlike(PRODUCT_ID_PATTERN))).alias("bad_id_format"),
        F.count_if(_flag(F.col("regular_price") <= 0)).alias("bad_price"),
        F.count_if(_flag(~F.col("avg_rating").between(1.0, 5.0))).alias("bad_rating"),
        F.count_if(_flag(F.col("review_count") < 0)).alias("bad_review_count"),
    ).select("*", (F.col("_rows") - distinct_rows).alias("repeated_row"))
    return _rules_to_rows(
        counts,
        ["null_field", "repeated_row", "repeated_id", "bad_id_format", "bad_price", "bad_rating", "bad_review_count"],
    )


def catalog_id_conflicts(products: DataFrame) -> DataFrame:
    """Catalog ids held by more than one distinct row, with their conflicting names, categories and prices.

    Rows are first collapsed to distinct rows (nulls equal), so each id's
    arrays hold at most its few distinct values.
    """
    distinct_rows = products.where(F.col("product_id").isNotNull()).groupBy(*PRODUCT_COLUMNS).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    per_id = distinct_rows.groupBy("product_id").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.array_sort(F.collect_set("product_name")).alias("names"),
        F.array_sort(F.collect_set("category")).alias("categories"),
        F.array_sort(F.collect_set("regular_price")).alias("_prices"),
    )
    return per_id.where(F.col("distinct_rows") > 1).select(
        "product_id",
        F.col("rows").cast("long"),
        "distinct_rows",
        "names",
        "categories",
        F.transform("_prices", lambda p: F.format_string("%.2f", p)).alias("prices"),
    )


def _with_near_match(unknown: DataFrame, products: DataFrame) -> DataFrame:
    """Rows with a ``product_id`` and the smallest catalog id that equals it but for case and outer spaces."""
    normalized = catalog_ids(products).groupBy(F.upper(F.trim("product_id")).alias("_norm")).agg(
        F.min("product_id").alias("near_match")
    )
    return unknown.join(normalized, F.upper(F.trim(unknown["product_id"])) == normalized["_norm"], "left").drop("_norm")


def unknown_product_activity(events: DataFrame, products: DataFrame) -> DataFrame:
    """Activity of event product ids missing from the catalog, with a likely match after fixing case and spaces."""
    purchase = is_type(PURCHASE)
    activity = events.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(purchase).alias("purchases"),
        F.sum(F.when(purchase, line_revenue_cents())).alias("_cents"),
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
    )
    unknown = activity.join(catalog_ids(products), "product_id", "left_anti")
    return _with_near_match(unknown, products).select(
        "product_id",
        "events",
        "purchases",
        cents_to_amount(F.coalesce(F.col("_cents"), F.lit(0))).alias("purchase_revenue"),
        "first_seen",
        "last_seen",
        "near_match",
    )


def drop_repeated_events(events: DataFrame, n_events: int | None = None) -> DataFrame:
    """One copy of each distinct event row (all 11 columns, nulls equal); differing rows all stay.

    Rows are dealt to as many tasks as their number calls for, so a longer log takes
    more tasks and not more memory in each.  ``n_events`` saves counting them.
    """
    tasks = -(-(events.count() if n_events is None else n_events) // TASK_EVENTS)
    tasks = max(tasks, int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Grouping treats 0.0 and -0.0 as one price, so rows are dealt by the other columns.
    dealt_by = [c for c in EVENT_COLUMNS if c != "sale_price"]
    return events.select(*EVENT_COLUMNS).repartition(tasks, *dealt_by).dropDuplicates()


def curate_events(
    events: DataFrame, products: DataFrame, stage: Callable[[DataFrame, str], DataFrame] = lambda df, name: df
) -> DataFrame:
    """Repaired, distinct event rows with ``reason``, the first rule that a row still breaks.

    Event types lose outer spaces and capitals if that makes them known ones.
    Product ids missing from the catalog become the catalog id that differs in case
    and outer spaces only.  Rows equal in all columns after that are one row.

    ``stage`` stores the repaired ids, which are counted before they are joined: sent
    to all executors, they spare the log a shuffle by product.
    """
    plain = F.lower(F.trim("event_type"))
    event_type = F.when(plain.isin(list(EVENT_TYPES)), plain).otherwise(F.col("event_type"))
    unknown = events.where("product_id is not null").select("product_id").distinct().join(catalog_ids(products), "product_id", "left_anti")
    repairs = stage(_with_near_match(unknown, products).where("near_match is not null"), "repaired_ids")
    if repairs.count() <= BROADCAST_IDS:
        repairs = F.broadcast(repairs)
    repaired = (
        events.select(*EVENT_COLUMNS).withColumn("event_type", event_type)
        .join(repairs, "product_id", "left")
        .withColumn("product_id", F.coalesce("near_match", "product_id"))
    )
    reason = F.coalesce(*(F.when(broken, F.lit(rule)) for rule, broken in _row_rules().items()))
    return drop_repeated_events(repaired, events.count()).withColumn("reason", reason)


CURATE_EVENTS_SQL = """
WITH n AS (SELECT upper(trim(product_id, ' ')) AS k, MIN(product_id) AS near FROM products WHERE product_id IS NOT NULL GROUP BY 1),
r AS (
  SELECT DISTINCT event_id, event_timestamp,
    CASE WHEN lower(trim(event_type, ' ')) IN ('product_view', 'add_to_cart', 'add_to_cart_failure', 'purchase',
      'submit_review', 'return_item') THEN lower(trim(event_type, ' ')) ELSE event_type END AS event_type,
    user_id, session_id,
    CASE WHEN e.product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) THEN e.product_id
      ELSE COALESCE(n.near, e.product_id) END AS product_id,
    on_sale, sale_price, quantity, rating, source
  FROM live_events e LEFT JOIN n ON upper(trim(e.product_id, ' ')) = n.k
), k AS (
  SELECT *, COALESCE(event_type IN ('product_view', 'add_to_cart', 'add_to_cart_failure', 'purchase', 'submit_review',
    'return_item'), false) AS known, event_type IN ('add_to_cart', 'purchase', 'return_item') AS priced FROM r
)
SELECT * EXCLUDE (known, priced), CASE
  WHEN NOT known THEN 'unknown_event_type'
  WHEN event_id IS NULL OR event_timestamp IS NULL OR user_id IS NULL OR session_id IS NULL OR product_id IS NULL THEN 'missing_key'
  WHEN (sale_price IS NULL) = priced OR sale_price <= 0 THEN 'price_rule'
  WHEN quantity IS NULL OR (event_type IN ('add_to_cart', 'purchase') AND quantity NOT BETWEEN 1 AND 3)
    OR (event_type = 'return_item' AND quantity <> -1) OR (NOT priced AND quantity <> 1) THEN 'quantity_rule'
  WHEN (event_type = 'submit_review') = (rating IS NULL) OR rating NOT BETWEEN 1 AND 5 THEN 'rating_rule' END AS reason
FROM k
"""

VALIDATE_EVENTS_SQL = """
WITH e AS (
  SELECT *, COALESCE(event_type IN ('product_view', 'add_to_cart', 'add_to_cart_failure', 'purchase',
                                    'submit_review', 'return_item'), false) AS known,
    event_type IN ('add_to_cart', 'purchase', 'return_item') AS priced
  FROM live_events
), c AS (
  SELECT
    COUNT(*) FILTER (WHERE NOT known) AS unknown_event_type,
    COUNT(*) FILTER (WHERE event_id IS NULL OR event_timestamp IS NULL OR user_id IS NULL
                     OR session_id IS NULL OR product_id IS NULL) AS missing_key,
    COUNT(*) FILTER (WHERE known AND COALESCE((priced AND sale_price IS NULL)
      OR (NOT priced AND sale_price IS NOT NULL) OR sale_price <= 0, false)) AS price_rule,
    COUNT(*) FILTER (WHERE known AND COALESCE(quantity IS NULL
      OR (event_type IN ('add_to_cart', 'purchase') AND quantity NOT BETWEEN 1 AND 3)
      OR (event_type = 'return_item' AND quantity <> -1)
      OR (NOT priced AND quantity <> 1), false)) AS quantity_rule,
    COUNT(*) FILTER (WHERE known AND COALESCE((event_type = 'submit_review' AND (rating IS NULL
      OR rating NOT BETWEEN 1 AND 5)) OR (event_type <> 'submit_review' AND rating IS NOT NULL), false)) AS rating_rule,
    COUNT(event_id) - COUNT(DISTINCT event_id) AS repeated_event_id,
    (SELECT COUNT(*) FROM live_events l WHERE l.product_id IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)) AS unknown_product,
    (SELECT COUNT(product_id) - COUNT(DISTINCT product_id) FROM products) AS repeated_catalog_id
  FROM e
)
SELECT rule, CAST(violations AS BIGINT) AS violations FROM c
UNPIVOT (violations FOR rule IN (unknown_event_type, missing_key, price_rule, quantity_rule, rating_rule,
                                 repeated_event_id, unknown_product, repeated_catalog_id))
"""

VALIDATE_CATALOG_SQL = """
WITH c AS (
  SELECT
    COUNT(*) FILTER (WHERE product_id IS NULL OR product_name IS NULL OR category IS NULL
      OR regular_price IS NULL OR avg_rating IS NULL OR review_count IS NULL OR in_stock IS NULL) AS null_field,
    COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products)) AS repeated_row,
    COUNT(product_id) - COUNT(DISTINCT product_id) AS repeated_id,
    COUNT(*) FILTER (WHERE NOT regexp_full_match(product_id, '(?s)SKU-.{3}-[0-9A-F]+')) AS bad_id_format,
    COUNT(*) FILTER (WHERE regular_price <= 0) AS bad_price,
    COUNT(*) FILTER (WHERE avg_rating NOT BETWEEN 1.0 AND 5.0) AS bad_rating,
    COUNT(*) FILTER (WHERE review_count < 0) AS bad_review_count
  FROM products
)
SELECT rule, CAST(violations AS BIGINT) AS violations FROM c
UNPIVOT (violations FOR rule IN (null_field, repeated_row, repeated_id, bad_id_format, bad_price, bad_rating,
                                 bad_review_count))
"""

CATALOG_ID_CONFLICTS_SQL = """
WITH d AS (
  SELECT product_id, product_name, category, regular_price, avg_rating, review_count, in_stock, COUNT(*) AS n
  FROM products WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT product_id, CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS distinct_rows,
  list_sort(list_distinct(list(product_name))) AS names,
  list_sort(list_distinct(list(category))) AS categories,
  list_transform(list_sort(list_distinct(list(regular_price))), lambda x: printf('%.2f', x)) AS prices
FROM d GROUP BY 1 HAVING COUNT(*) > 1
"""

UNKNOWN_PRODUCT_ACTIVITY_SQL = """
WITH a AS (
  SELECT product_id, COUNT(*) AS events, COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases,
    COALESCE(SUM(CAST(ROUND(sale_price * 100) AS BIGINT) * quantity) FILTER (WHERE event_type = 'purchase'), 0)
      / 100.0 AS purchase_revenue,
    MIN(event_timestamp) AS first_seen, MAX(event_timestamp) AS last_seen
  FROM live_events WHERE product_id IS NOT NULL GROUP BY 1
), n AS (
  SELECT upper(trim(product_id, ' ')) AS k, MIN(product_id) AS near_match FROM products
  WHERE product_id IS NOT NULL GROUP BY 1
)
SELECT a.product_id, events, purchases, purchase_revenue, first_seen, last_seen, n.near_match
FROM a LEFT JOIN n ON upper(trim(a.product_id, ' ')) = n.k
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = a.product_id)
"""

DROP_REPEATED_EVENTS_SQL = "SELECT DISTINCT * FROM live_events"
