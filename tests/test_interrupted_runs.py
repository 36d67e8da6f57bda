"""Runs that stop halfway, start afresh, or repeat in one lasting warehouse."""

import pytest
from pyspark.sql import functions as F

from shoplens.operators.pricing import price_drops
from shoplens.plans import forecasting
from shoplens.schemas import EVENT_SCHEMA, PRODUCT_SCHEMA
from shoplens.session import new_run_dir


@pytest.fixture
def warehouse_dir(spark):
    return new_run_dir(spark, "lasting")


def total(df):
    return round(df.agg(F.sum("total_revenue")).first()[0], 2)


def test_second_training_replaces_the_model(spark, sf0001, warehouse_dir):
    first = forecasting.fit_daily_forecast_model(spark, sf0001, warehouse_dir).first()["trained_at"]
    models_now = forecasting.fit_daily_forecast_model(spark, sf0001, warehouse_dir).collect()
    assert len(models_now) == 1 and models_now[0]["trained_at"] > first


def test_price_drop_share_is_exact(spark, sf0001):
    # Made-up purchases: a drop of 12.4% and one of 12.5%.
    rows = [(f"e{i}", f"2026-01-0{i % 2 + 1}", "purchase", f"p{i // 2}", price) for i, price in enumerate([10.0, 8.76, 10.0, 8.75])]
    events = spark.createDataFrame(rows, "event_id string, day string, event_type string, product_id string, sale_price double")
    events = events.withColumn("event_timestamp", F.col("day").cast("timestamp"))
    events = events.select(*(F.col(f.name) if f.name in events.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA))
    products = spark.createDataFrame([], PRODUCT_SCHEMA)
    assert [r.product_id for r in price_drops(events, products, 0.125).collect()] == ["p1"]
