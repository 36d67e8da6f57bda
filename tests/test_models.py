import pytest
from shoplens.operators import revenue as revenue_ops
from shoplens.plans import models
from tests.helpers import assert_same_rows

DATASETS = ["sf001", "odd"]


@pytest.fixture(params=DATASETS)
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_daily_revenue_matches_sql(spark, data_dir):
    assert_same_rows(models.daily_revenue(spark, data_dir), data_dir, revenue_ops.DAILY_REVENUE_SQL)


def test_hourly_revenue_matches_sql(spark, data_dir):
    assert_same_rows(models.hourly_revenue(spark, data_dir), data_dir, revenue_ops.HOURLY_REVENUE_SQL)


def test_revenue_breakdowns_match_sql(spark, data_dir):
    assert_same_rows(
        models.daily_revenue_by_category(spark, data_dir), data_dir, revenue_ops.DAILY_REVENUE_BY_CATEGORY_SQL
    )
    assert_same_rows(
        models.hourly_revenue_by_source(spark, data_dir), data_dir, revenue_ops.HOURLY_REVENUE_BY_SOURCE_SQL
    )
    assert_same_rows(
        models.daily_revenue_by_product(spark, data_dir), data_dir, revenue_ops.DAILY_REVENUE_BY_PRODUCT_SQL
    )
