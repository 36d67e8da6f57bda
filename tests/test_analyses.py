import pytest

from shoplens.operators import behaviour, pricing, quality
from shoplens.plans import analyses
from tests.helpers import assert_same_rows, duck_rows

DATASETS = ["sf001", "odd"]


@pytest.fixture(params=DATASETS)
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_funnels_match_sql(spark, data_dir):
    assert_same_rows(analyses.sales_funnel(spark, data_dir), data_dir, behaviour.SALES_FUNNEL_SQL)
    assert_same_rows(analyses.sales_funnel_by_source(spark, data_dir), data_dir, behaviour.SALES_FUNNEL_BY_SOURCE_SQL)
    assert_same_rows(analyses.daily_sales_funnel(spark, data_dir), data_dir, behaviour.DAILY_SALES_FUNNEL_SQL)
    assert_same_rows(analyses.source_daily_funnel(spark, data_dir), data_dir, behaviour.SOURCE_DAILY_FUNNEL_SQL)


def test_cart_abandonment_matches_sql(spark, data_dir):
    assert_same_rows(analyses.cart_abandonment(spark, data_dir), data_dir, behaviour.CART_ABANDONMENT_SQL)
    assert_same_rows(
        analyses.cart_abandonment_by_category(spark, data_dir), data_dir, behaviour.CART_ABANDONMENT_BY_CATEGORY_SQL
    )


def test_asof_links_match_sql(spark, data_dir):
    assert_same_rows(analyses.match_returns(spark, data_dir), data_dir, behaviour.MATCH_RETURNS_SQL)
    got = analyses.recovered_carts(spark, data_dir)
    assert_same_rows(got, data_dir, behaviour.RECOVERED_CARTS_SQL)
    assert all(r.delay_seconds >= 0 for r in got.collect())


def test_demand_traffic_sessions_match_sql(spark, data_dir):
    assert_same_rows(analyses.out_of_stock_demand(spark, data_dir), data_dir, behaviour.OUT_OF_STOCK_DEMAND_SQL)
    assert_same_rows(analyses.traffic_profile(spark, data_dir), data_dir, behaviour.TRAFFIC_PROFILE_SQL)
    assert_same_rows(analyses.session_facts(spark, data_dir), data_dir, behaviour.SESSION_FACTS_SQL)


def test_approx_orders_within_tolerance(spark, data_dir):
    got = {r.product_id: r.orders_estimate for r in analyses.approx_orders_per_product(spark, data_dir).collect()}
    _, exact = duck_rows(data_dir, behaviour.EXACT_ORDERS_PER_PRODUCT_SQL)
    exact = dict(exact)
    assert set(got) == set(exact)
    errors = []
    for pid, n in exact.items():
        if n == 0:
            assert got[pid] == 0
            continue
        rel = (got[pid] - n) / n
        assert abs(rel) <= 0.2
        errors.append(rel * rel)
    assert (sum(errors) / max(len(errors), 1)) ** 0.5 <= 0.05


def test_discounts_match_sql(spark, data_dir):
    assert_same_rows(analyses.discount_effectiveness(spark, data_dir), data_dir, pricing.DISCOUNT_EFFECTIVENESS_SQL)
    assert_same_rows(
        analyses.discount_effectiveness_by_product(spark, data_dir),
        data_dir,
        pricing.DISCOUNT_EFFECTIVENESS_BY_PRODUCT_SQL,
    )
    assert_same_rows(analyses.price_drops(spark, data_dir), data_dir, pricing.PRICE_DROPS_SQL)


def test_quality_checks_match_sql(spark, data_dir):
    assert_same_rows(analyses.validate_events(spark, data_dir), data_dir, quality.VALIDATE_EVENTS_SQL)
    assert_same_rows(analyses.validate_catalog(spark, data_dir), data_dir, quality.VALIDATE_CATALOG_SQL)
    assert_same_rows(analyses.catalog_id_conflicts(spark, data_dir), data_dir, quality.CATALOG_ID_CONFLICTS_SQL)
    assert_same_rows(
        analyses.unknown_product_activity(spark, data_dir), data_dir, quality.UNKNOWN_PRODUCT_ACTIVITY_SQL
    )
    assert_same_rows(analyses.drop_repeated_events(spark, data_dir), data_dir, quality.DROP_REPEATED_EVENTS_SQL)
