"""Settled returns, shared product ids and the effect of price drops."""

import pytest
from pyspark.sql import functions as F

from shoplens.operators import pricing, settlement, shared_ids
from shoplens.plans import analyses
from shoplens.schemas import EVENT_SCHEMA, PRODUCT_SCHEMA
from tests.helpers import assert_same_rows

REPORTS = [
    (analyses.settle_returns, settlement.SETTLE_RETURNS_SQL),
    (analyses.split_shared_product_ids, shared_ids.SPLIT_SHARED_PRODUCT_IDS_SQL),
    (analyses.price_drop_impact, pricing.PRICE_DROP_IMPACT_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(("job", "sql"), REPORTS, ids=lambda x: getattr(x, "__name__", ""))
def test_same_as_duckdb(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def shop_events(spark, rows):
    """Events made up for a test: ``(day, type, session, product, on_sale, price, quantity)``."""
    columns = "day int, event_type string, session_id string, product_id string, on_sale boolean, sale_price double, quantity long"
    events = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], f"i int, {columns}").select(
        "*", F.format_string("e%d", "i").alias("event_id"), F.expr("timestamp'2026-01-01' + make_interval(0, 0, 0, day)").alias("event_timestamp")
    )
    have = set(events.columns)
    return events.select(*(F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA.fields))


def test_returned_units_go_to_the_earliest_sale(spark):
    rows = [
        (0, "purchase", "s", "p", False, 10.0, 2),
        (1, "purchase", "s", "p", False, 8.0, 2),
        (1, "purchase", "s", "p", False, None, 1),
        (2, "purchase", "s", "q", False, 5.0, 1),
        (2, "purchase", None, "p", False, 7.0, 1),
        (0, "return_item", "s", "p", None, 99.0, -1),
        (5, "return_item", "s", "p", None, 99.0, -2),
        (5, "return_item", None, "p", None, 7.0, -1),
        (5, "return_item", "s", "q", None, 5.0, -4),
        (5, "return_item", "s", "q", None, 5.0, None),
    ]
    events = shop_events(spark, rows)
    got = {r.sale_date.day: tuple(r)[1:] for r in settlement.settle_returns(events.unionAll(events)).collect()}
    assert got == {1: (20.0, 2, 20.0, 0.0), 2: (16.0, 1, 8.0, 8.0), 3: (12.0, 1, 5.0, 7.0)}
    assert settlement.settle_returns(events.limit(0)).count() == 0


def test_price_tells_products_of_one_id_apart(spark):
    catalog = [("a", "Lamp", "x", 100.0), ("a", "Desk", "x", 80.0), ("a", "Desk", "x", 80.0), ("b", None, None, None), (None, "Pen", "x", 1.0)]
    products = spark.createDataFrame([(*r, None, None, None) for r in catalog], PRODUCT_SCHEMA)
    paid = [(100.0, False), (80.0, False), (80.0, True), (80.0, None), (56.0, True), (55.99, True), (None, None)]
    rows = [(0, "purchase", "s", "a", on_sale, price, 1) for price, on_sale in paid]
    rows += [(0, "purchase", "s", "b", None, None, None), (0, "purchase", "s", "unknown", False, 80.0, 1)]
    got = shared_ids.split_shared_product_ids(shop_events(spark, rows), products).collect()
    # At 80 on sale only the lamp suits, without the flag both do, and 55.99 is too low for either.
    assert {(r.product_id, r.product_name, r.resolved): (r.purchases, r.units_sold, r.total_revenue) for r in got} == {
        ("a", "Lamp", True): (2, 2, 180.0),
        ("a", "Desk", True): (2, 2, 136.0),
        ("a", None, False): (3, 3, 135.99),
        ("b", None, True): (1, 0, 0.0),
    }


@pytest.mark.parametrize(("later", "growth", "extra"), [(2, 2.0, 0.0), (1, 1.0, 63.0)])
def test_a_drop_pays_by_what_exceeds_the_category(spark, later, growth, extra):
    products = spark.createDataFrame([(p, p, "c", 9.0, None, None, None) for p in "ab"], PRODUCT_SCHEMA)
    rows = [(d, "purchase", "s", "a", False, 9.0 if d < 7 else 4.5, 1 if d < 7 else 4) for d in range(14)]
    rows += [(d, "purchase", "s", "b", False, 9.0, 1 if d < 7 else later) for d in range(14)]
    (row,) = pricing.price_drop_impact(shop_events(spark, rows), products).collect()
    assert (row.product_id, row.units_before, row.units_after, row.revenue_before, row.revenue_after) == ("a", 7, 28, 63.0, 126.0)
    assert (row.category_growth, row.extra_revenue) == (growth, extra)
    # Without the last day, the two weeks are not all known.
    (short,) = pricing.price_drop_impact(shop_events(spark, [r for r in rows if r[0] < 13]), products).collect()
    assert short.category_growth is None and short.extra_revenue is None
