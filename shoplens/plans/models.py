"""The five derived tables and the revenue and product reports built beside them.

``daily_revenue`` and ``hourly_revenue`` are stored partitioned by a coarse
bucket (the year of a day, the month of an hour) so that incremental
refreshes rewrite only the partitions they touch.  The tables hold one row
per day or hour whatever the event volume, so coarse buckets keep them to a
handful of files and partition folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators import products as product_ops
from shoplens.operators import revenue as revenue_ops
from shoplens.plans.context import JobContext, job_context
from shoplens.schemas import EVENT_COLUMNS
from shoplens.sources.tables import EVENT_DATE
from shoplens.streaming.ingest import IngestTables

DAILY_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("sale_date", T.DateType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("sale_year", T.DateType()),
    ]
)
HOURLY_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("sale_hour", T.TimestampType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("sale_month", T.DateType()),
    ]
)


def with_daily_bucket(df: DataFrame) -> DataFrame:
    """Add the storage partition of a daily row: the first day of its year."""
    return df.withColumn("sale_year", F.trunc("sale_date", "year"))


def with_hourly_bucket(df: DataFrame) -> DataFrame:
    """Add the storage partition of an hourly row: the first day of its UTC month."""
    return df.withColumn("sale_month", F.trunc(F.to_date("sale_hour"), "month"))


def daily_table(ctx: JobContext, rows: DataFrame) -> DataFrame:
    """Replace the stored daily revenue table with ``rows``."""
    return ctx.warehouse.write_full(
        with_daily_bucket(rows), "daily_revenue", partition_by=["sale_year"], one_file_per_partition=True
    )


def hourly_table(ctx: JobContext, rows: DataFrame) -> DataFrame:
    """Replace the stored hourly revenue table with ``rows``."""
    return ctx.warehouse.write_full(
        with_hourly_bucket(rows), "hourly_revenue", partition_by=["sale_month"], one_file_per_partition=True
    )


def read_daily(ctx: JobContext) -> DataFrame:
    """The stored daily revenue table without its storage bucket column."""
    return ctx.warehouse.read("daily_revenue", DAILY_TABLE_SCHEMA).select("sale_date", "total_revenue")


def read_hourly(ctx: JobContext) -> DataFrame:
    """The stored hourly revenue table without its storage bucket column."""
    return ctx.warehouse.read("hourly_revenue", HOURLY_TABLE_SCHEMA).select("sale_hour", "total_revenue")


def build_daily_revenue(ctx: JobContext, events: DataFrame | None = None) -> DataFrame:
    """Write daily revenue over ``events`` (default: the stored log) and return the table."""
    daily_table(ctx, revenue_ops.daily_revenue(ctx.events if events is None else events))
    return read_daily(ctx)


def build_hourly_revenue(ctx: JobContext, events: DataFrame | None = None) -> DataFrame:
    """Write hourly revenue over ``events`` (default: the stored log) and return the table."""
    hourly_table(ctx, revenue_ops.hourly_revenue(ctx.events if events is None else events))
    return read_hourly(ctx)


def stage_product_sales(ctx: JobContext, events: DataFrame) -> DataFrame:
    """Sales, views and returns per product, from which both product KPIs and health scores are built."""
    return ctx.warehouse.stage(product_ops.product_sales(events), "product_sales")


def build_product_kpis(ctx: JobContext, sales: DataFrame) -> DataFrame:
    """Write product KPIs over the aggregates ``sales`` and return the table."""
    return ctx.warehouse.write_full(product_ops.kpis_of_sales(sales, ctx.products), "product_kpis")


def build_product_health_score(ctx: JobContext, kpis: DataFrame, sales: DataFrame) -> DataFrame:
    """Score from this run's stored KPIs; the metrics are staged before ranking."""
    metrics = ctx.warehouse.stage(product_ops.health_metrics(kpis, sales), "health_metrics")
    scored = product_ops.product_health_score(metrics, stage=lambda ranks: ctx.warehouse.stage(ranks, "health_ranks"))
    stored = ctx.warehouse.write_full(scored, "product_health_score")
    return stored.orderBy(F.desc("health_score"))


def build_trending_score(ctx: JobContext, events: DataFrame | None = None) -> DataFrame:
    """Write trending scores over ``events`` (default: the stored log) and return the table."""
    events = ctx.events if events is None else events
    return ctx.warehouse.write_full(product_ops.trending_score(events, ctx.products), "trending_score")


def rebuild_product_tables(ctx: JobContext, events: DataFrame) -> dict[str, int]:
    """Replace product_kpis, product_health_score (from this run's KPIs) and trending_score."""
    sales = stage_product_sales(ctx, events)
    kpis = build_product_kpis(ctx, sales)
    return {
        "product_kpis": kpis.count(),
        "product_health_score": build_product_health_score(ctx, kpis, sales).count(),
        "trending_score": build_trending_score(ctx, events).count(),
    }


def daily_revenue(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Write and return gross purchase revenue per UTC day."""
    return build_daily_revenue(job_context(spark, data_dir, "daily_revenue", warehouse_dir))


def hourly_revenue(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Write and return gross purchase revenue per UTC hour."""
    return build_hourly_revenue(job_context(spark, data_dir, "hourly_revenue", warehouse_dir))


def product_kpis(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Write and return lifetime KPIs of every catalog row."""
    ctx = job_context(spark, data_dir, "product_kpis", warehouse_dir)
    return build_product_kpis(ctx, product_ops.product_sales(ctx.events))


def product_health_score(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Write product KPIs, then the health score built from them, best first."""
    ctx = job_context(spark, data_dir, "product_health_score", warehouse_dir)
    sales = stage_product_sales(ctx, ctx.events)
    return build_product_health_score(ctx, build_product_kpis(ctx, sales), sales)


def trending_score(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Write and return the trending score of every viewed catalog product."""
    return build_trending_score(job_context(spark, data_dir, "trending_score", warehouse_dir))


def full_refresh_models(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Rebuild all five derived tables from scratch; one row per table with its row count."""
    ctx = job_context(spark, data_dir, "full_refresh", warehouse_dir)
    return write_all_models(ctx)


def write_all_models(ctx: JobContext) -> DataFrame:
    """Rebuild all five derived tables; one row per table with its row count.

    Events that streams have brought into the warehouse count along with the stored log.
    """
    events = all_events(ctx)
    counts = {
        "daily_revenue": build_daily_revenue(ctx, events).count(),
        "hourly_revenue": build_hourly_revenue(ctx, events).count(),
    }
    counts.update(rebuild_product_tables(ctx, events))
    return table_counts(ctx.spark, counts)


def all_events(ctx: JobContext) -> DataFrame:
    """The stored log and the streamed events of the warehouse as one log with the UTC day of each event.

    Filters on the day prune the streamed events, and a stored log that is partitioned by it.
    """
    history = ctx.events
    if EVENT_DATE not in history.columns:
        history = history.withColumn(EVENT_DATE, F.to_date("event_timestamp"))
    columns = [*EVENT_COLUMNS, EVENT_DATE]
    return history.select(*columns).unionByName(IngestTables(ctx.warehouse).batches().select(*columns))


def table_counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """A ``(table_name, row_count)`` frame from a dict of counts."""
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def daily_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per UTC day and catalog category (input of per-category forecasts)."""
    ctx = job_context(spark, data_dir, "daily_revenue_by_category")
    return revenue_ops.daily_revenue_by_category(ctx.events, ctx.products)


def hourly_revenue_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and revenue per UTC hour and traffic channel."""
    ctx = job_context(spark, data_dir, "hourly_revenue_by_source")
    return revenue_ops.hourly_revenue_by_source(ctx.events)


def daily_revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue per UTC day and product (input of per-product forecasts)."""
    ctx = job_context(spark, data_dir, "daily_revenue_by_product")
    return revenue_ops.daily_revenue_by_product(ctx.events)


def daily_product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and viewing sessions per product and UTC day."""
    ctx = job_context(spark, data_dir, "daily_product_views")
    return product_ops.daily_product_views(ctx.events)


def product_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog row with its performance tier."""
    ctx = job_context(spark, data_dir, "product_tiers")
    return product_ops.product_tiers(ctx.products)


def on_sale_product_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales KPIs per catalog row from discounted events only."""
    ctx = job_context(spark, data_dir, "on_sale_product_kpis")
    return product_ops.on_sale_product_kpis(ctx.events, ctx.products, on_sale=True)


# The dashboard slice the shop reviews most: phones and earbuds in September 2026.
DASHBOARD_CATEGORIES = ("Phones", "Earbuds")
DASHBOARD_PERIOD = ("2026-09-01 00:00:00", "2026-10-01 00:00:00")


def slice_product_kpis(
    spark: SparkSession,
    data_dir: str,
    categories=DASHBOARD_CATEGORIES,
    period=DASHBOARD_PERIOD,
) -> DataFrame:
    """Product KPIs for a dashboard slice: chosen categories and a ``[start, end)`` UTC period."""
    ctx = job_context(spark, data_dir, "slice_product_kpis")
    start, end = period
    return product_ops.slice_product_kpis(ctx.events, ctx.products, categories, start, end)
