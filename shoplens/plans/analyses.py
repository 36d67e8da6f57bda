"""Dashboard and behaviour reports over the stored catalog and event log.

These jobs return their result without storing it; schedule them with a
writer of your choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import baskets, behaviour, customer_value, customers, outages, pricing, quality, recommend, settlement, shared_ids
from shoplens.plans.context import job_context
from shoplens.schemas import ADD_TO_CART, EVENT_COLUMNS, PURCHASE, RETURN_ITEM


def _ctx(spark: SparkSession, data_dir: str, name: str):
    return job_context(spark, data_dir, name)


def _staged_events(spark: SparkSession, data_dir: str, name: str, *event_types: str) -> DataFrame:
    """Events of these types, written apart: matching in time reads both sides several times."""
    ctx = _ctx(spark, data_dir, name)
    return ctx.warehouse.stage(ctx.events.where(F.col("event_type").isin(*event_types)), "events")


def sales_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that viewed, also carted and also purchased, with the step rates."""
    return behaviour.sales_funnel(_ctx(spark, data_dir, "sales_funnel").events)


def sales_funnel_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The viewed / carted / purchased session funnel per traffic channel."""
    return behaviour.sales_funnel_by_source(_ctx(spark, data_dir, "sales_funnel_by_source").events)


def daily_sales_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session funnel per UTC day on which each session started."""
    return behaviour.daily_sales_funnel(_ctx(spark, data_dir, "daily_sales_funnel").events)


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share and value of carted (session, product) pairs not bought in that session."""
    return behaviour.cart_abandonment(_ctx(spark, data_dir, "cart_abandonment").events)


def cart_abandonment_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart abandonment split by catalog category."""
    ctx = _ctx(spark, data_dir, "cart_abandonment_by_category")
    return behaviour.cart_abandonment_by_category(ctx.events, ctx.products)


def recovered_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases linked to the same user's latest earlier abandoned cart of the product."""
    return behaviour.recovered_carts(_staged_events(spark, data_dir, "recovered_carts", ADD_TO_CART, PURCHASE))


def match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns linked to the user's latest earlier purchase of the product, with lag and refund."""
    return behaviour.match_returns(_staged_events(spark, data_dir, "match_returns", RETURN_ITEM, PURCHASE))


def out_of_stock_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed cart adds per product, their share of attempts and their value at list price."""
    ctx = _ctx(spark, data_dir, "out_of_stock_demand")
    return behaviour.out_of_stock_demand(ctx.events, ctx.products)


def traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session starts per UTC weekday and hour with each cell's share."""
    return behaviour.traffic_profile(_ctx(spark, data_dir, "traffic_profile").events)


def session_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per shopper session."""
    return behaviour.session_facts(_ctx(spark, data_dir, "session_facts").events)


def approx_orders_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct purchasing sessions per product (HyperLogLog++)."""
    return behaviour.approx_orders_per_product(_ctx(spark, data_dir, "approx_orders_per_product").events)


def discount_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-sale against off-sale units, revenue and markdown per category."""
    ctx = _ctx(spark, data_dir, "discount_effectiveness")
    return pricing.discount_effectiveness(ctx.events, ctx.products)


def discount_effectiveness_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-sale against off-sale units, revenue and markdown per product."""
    ctx = _ctx(spark, data_dir, "discount_effectiveness_by_product")
    return pricing.discount_effectiveness_by_product(ctx.events, ctx.products)


def price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days when a product's lowest purchase price fell 10% below its previous selling day's."""
    ctx = _ctx(spark, data_dir, "price_drops")
    return pricing.price_drops(ctx.events, ctx.products)


def price_drop_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales in the week before and after every price drop, set against the rest of the category."""
    ctx = _ctx(spark, data_dir, "price_drop_impact")
    return pricing.price_drop_impact(_staged_events(spark, data_dir, "purchases", PURCHASE), ctx.products)


def settle_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross revenue, refunds and net revenue per day of sale, each returned unit charged to its sale."""
    return settlement.settle_returns(_ctx(spark, data_dir, "settle_returns").events)


def split_shared_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and revenue per distinct catalog product, told apart by price where ids are shared."""
    ctx = _ctx(spark, data_dir, "split_shared_product_ids")
    return shared_ids.split_shared_product_ids(ctx.events, ctx.products)


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of event rows breaking each data rule."""
    ctx = _ctx(spark, data_dir, "validate_events")
    return quality.validate_events(ctx.events, ctx.products)


def validate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of catalog rows breaking each catalog rule."""
    return quality.validate_catalog(_ctx(spark, data_dir, "validate_catalog").products)


def catalog_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog ids held by more than one distinct row, with the conflicting values."""
    return quality.catalog_id_conflicts(_ctx(spark, data_dir, "catalog_id_conflicts").products)


def unknown_product_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity of event product ids missing from the catalog, with a likely match."""
    ctx = _ctx(spark, data_dir, "unknown_product_activity")
    return quality.unknown_product_activity(ctx.events, ctx.products)


def drop_repeated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned event table (partitioned by UTC event date) and return it.

    The de-duplicated rows are rebalanced by event date before the write, so
    adaptive execution gives each day a few well-sized files (splitting a
    large day) instead of one small file per task per day.
    """
    ctx = _ctx(spark, data_dir, "drop_repeated_events")
    cleaned = quality.drop_repeated_events(ctx.events).withColumn("event_date", F.to_date("event_timestamp"))
    ctx.warehouse.write_full(cleaned.hint("rebalance", "event_date"), "clean_events", partition_by=["event_date"])
    return ctx.warehouse.read("clean_events").select(*EVENT_COLUMNS)


def curate_event_log(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Write the repaired log's clean rows, and the rejected ones with their reason, to tables of their own; return both."""
    ctx = job_context(spark, data_dir, "curate_event_log", warehouse_dir)
    curated = ctx.warehouse.stage(quality.curate_events(ctx.events, ctx.products, ctx.warehouse.stage), "curated_events")
    clean = curated.where("reason is null").drop("reason").withColumn("event_date", F.to_date("event_timestamp"))
    ctx.warehouse.write_full(clean.hint("rebalance", "event_date"), "clean_events", partition_by=["event_date"])
    ctx.warehouse.write_full(curated.where("reason is not null"), "rejected_events")
    return curated


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products bought in one order, with counts, confidence and lift."""
    ctx = _ctx(spark, data_dir, "bought_together")
    return baskets.bought_together(ctx.events, lambda held: ctx.warehouse.stage(held, "orders"))


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase revenue per traffic channel by first visit, last visit and all visits."""
    return customers.channel_attribution(_ctx(spark, data_dir, "channel_attribution").events)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returning customers and revenue to date per week of first purchase."""
    return customers.cohort_retention(_ctx(spark, data_dir, "cohort_retention").events)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products in stock for every shopper that they have not bought yet."""
    ctx = _ctx(spark, data_dir, "product_recommendations")
    return recommend.product_recommendations(ctx.events, ctx.products, ctx.warehouse.stage)


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shopper's chance of buying in the next 30 days, and the revenue to expect."""
    ctx = _ctx(spark, data_dir, "customer_value_forecast")
    return customer_value.customer_value_forecast(ctx.events, ctx.warehouse.stage)


def find_traffic_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of hours in which a traffic channel lay far below its usual traffic."""
    return outages.find_traffic_outages(_ctx(spark, data_dir, "find_traffic_outages").events)


def returns_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product with returns: matched returns, return rate, refunds and mean lag."""
    return behaviour.returns_summary(_staged_events(spark, data_dir, "returns_summary", RETURN_ITEM, PURCHASE))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user: sessions, purchases, revenue, first and last activity."""
    return behaviour.user_activity(_ctx(spark, data_dir, "user_activity").events)


def category_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product KPIs rolled up per catalog category."""
    from shoplens.operators import products as product_ops

    ctx = _ctx(spark, data_dir, "category_kpis")
    return product_ops.category_kpis(ctx.events, ctx.products)


def source_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session funnel per UTC start day and traffic channel."""
    return behaviour.source_daily_funnel(_ctx(spark, data_dir, "source_daily_funnel").events)


def category_health_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog category: catalog and sold rows, unsold share and the spread of health scores."""
    from shoplens.operators import products as product_ops

    ctx = _ctx(spark, data_dir, "category_health_rollup")
    sales = ctx.warehouse.stage(product_ops.product_sales(ctx.events), "sales")
    kpis = ctx.warehouse.stage(product_ops.kpis_of_sales(sales, ctx.products), "kpis")
    metrics = ctx.warehouse.stage(product_ops.health_metrics(kpis, sales, carry=["category"]), "metrics")
    scored = product_ops.product_health_score(
        metrics, carry=["category"], stage=lambda ranks: ctx.warehouse.stage(ranks, "health_ranks")
    )
    return product_ops.category_health_rollup(kpis, scored)
