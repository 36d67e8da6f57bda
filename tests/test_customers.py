"""Customer reports, baskets and log curation against their DuckDB statements."""

import pytest
from pyspark.sql import functions as F

from shoplens.operators import baskets, customers, quality
from shoplens.plans import analyses
from shoplens.session import new_run_dir
from shoplens.sources.tables import Warehouse, read_events, read_products
from tests.helpers import assert_same_rows

REPORTS = [
    (analyses.bought_together, baskets.BOUGHT_TOGETHER_SQL),
    (analyses.channel_attribution, customers.CHANNEL_ATTRIBUTION_SQL),
    (analyses.cohort_retention, customers.COHORT_RETENTION_SQL),
    (analyses.curate_event_log, quality.CURATE_EVENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize(("job", "sql"), REPORTS, ids=lambda x: getattr(x, "__name__", ""))
def test_same_as_duckdb(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_large_orders_are_dealt_out(spark, sf0001, monkeypatch):
    monkeypatch.setattr(baskets, "PART_PRODUCTS", 2)
    assert_same_rows(baskets.bought_together(read_events(spark, sf0001)), sf0001, baskets.BOUGHT_TOGETHER_SQL)


def test_curating_the_clean_table_changes_nothing(spark, odd):
    warehouse = new_run_dir(spark, "curated")
    analyses.curate_event_log(spark, odd, warehouse)
    clean = Warehouse(spark, warehouse).read("clean_events").drop("event_date")
    again = quality.curate_events(clean, read_products(spark, odd))
    assert again.where("reason is not null").isEmpty()
    assert again.drop("reason").exceptAll(clean).isEmpty() and clean.exceptAll(again.drop("reason")).isEmpty()


@pytest.mark.parametrize("broadcast_ids", [0, 500_000])
def test_a_longer_log_takes_more_tasks_to_curate(spark, monkeypatch, broadcast_ids):
    monkeypatch.setattr(quality, "BROADCAST_IDS", broadcast_ids)
    monkeypatch.setattr(quality, "TASK_EVENTS", 40)
    products = spark.range(50).selectExpr("concat('SKU-ABC-', id) as product_id")
    # Events made up for this test: each is there twice, once with its product id misspelt.
    events = spark.range(4000).selectExpr(
        "cast(id div 2 as string) as event_id", "timestamp'2026-01-01' as event_timestamp", "'product_view' as event_type",
        "'u' as user_id", "'s' as session_id", "concat(if(id % 2 = 0, 'SKU', ' sku'), '-ABC-', id div 2 % 50) as product_id",
        "false as on_sale", "cast(null as double) as sale_price", "1L as quantity", "cast(null as long) as rating", "'Ads' as source",
    )
    events = spark.createDataFrame(events.collect(), events.schema)
    got = quality.curate_events(events, products)
    assert got.count() == 2000 and got.join(products, "product_id", "left_anti").isEmpty()
    assert got.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 100


def test_a_visit_without_channel_is_still_a_visit(spark):
    # Two sessions made up for this test: the first has no channel, and a purchase follows the second.
    rows = [("u", "s1", None, "2026-01-01", "product_view", None), ("u", "s2", "Ads", "2026-01-02", "purchase", 10.0)]
    events = spark.createDataFrame(
        rows, "user_id string, session_id string, source string, at string, event_type string, sale_price double"
    ).selectExpr("*", "cast(at as timestamp) as event_timestamp", "1L as quantity")
    assert {tuple(r) for r in customers.channel_attribution(events).collect()} == {(None, 1, 10.0, 0.0, 5.0), ("Ads", 1, 0.0, 10.0, 5.0)}
