"""Traffic outages and customer value on made-up shops whose truth is known."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shoplens.operators.customer_value import customer_value_forecast
from shoplens.operators.outages import find_traffic_outages
from shoplens.plans import analyses
from shoplens.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from shoplens.session import new_run_dir
from shoplens.sources.tables import Warehouse


def test_silent_hours_are_found_with_their_limits(spark):
    # Five weeks of made-up traffic with a daily and weekly rhythm; "Ads" is silent three times, the last time to the end.
    rng, hours = np.random.default_rng(3), np.arange(35 * 24)
    usual = 200 + 80 * np.sin(hours / 24 * 2 * np.pi) + 50 * (hours // 24 % 7 > 4)
    silent = {(100, 102), (400, 430), (820, 839)}
    counts = {"Ads": rng.poisson(usual), "Mail": rng.poisson(usual * 0.9), None: np.full(len(hours), 3)}
    for start, end in silent:
        counts["Ads"][start:end] = 0
    counts["Ads"][839] = 0
    rows = [(source, int(h), int(n)) for source, values in counts.items() for h, n in zip(hours, values)]
    events = spark.createDataFrame(rows, "source string, hour int, n int").select(
        "source", F.expr("timestamp'2026-01-05' + make_interval(0, 0, 0, 0, hour, 30)").alias("event_timestamp"), F.explode(F.expr("array_repeat(1, n)"))
    )
    got = find_traffic_outages(events).select("source", *(F.expr(f"cast((unix_timestamp({c}) - unix_timestamp(timestamp'2026-01-05')) / 3600 as int)") for c in ("start_hour", "end_hour")), "events")
    assert {tuple(r) for r in got.collect()} == {("Ads", start, end, 0) for start, end in silent}
    assert find_traffic_outages(events.limit(0)).count() == 0


@pytest.fixture(scope="module")
def shop():
    # 120 days of made-up habits: weekly buyers, lapsed ones (silent from day 45), visitors, and occasional buyers.
    rng, rows = np.random.default_rng(5), []
    for user in range(1600):
        kind = ("weekly", "lapsed", "views", "rare")[user % 4]
        for day in range(120):
            if kind == "lapsed" and day >= 45:
                break
            buys = (day + user) % 7 == 0 if kind in ("weekly", "lapsed") else kind == "rare" and rng.random() < 0.02
            if buys or rng.random() < 0.1:
                rows.append((f"{kind}-{user}", day + rng.random(), "purchase" if buys else "product_view", float(rng.integers(10, 90)), 1))
    return pd.DataFrame(rows, columns=["user_id", "day", "event_type", "sale_price", "quantity"])


def test_forecast_matches_the_month_that_follows(spark, shop):
    before, after = shop[shop.day < 90], shop[(shop.day >= 90) & (shop.event_type == "purchase")]
    events = spark.createDataFrame(before).select("*", F.timestamp_seconds(F.col("day") * 86400).alias("event_timestamp"))
    have = set(events.columns)
    events = events.select(*(F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA))
    got = customer_value_forecast(events.unionAll(events), Warehouse(spark, new_run_dir(spark, "value")).stage).toPandas()
    assert sorted(got.user_id) == sorted(before.user_id.unique())
    assert got.buy_probability.sum() == pytest.approx(after.user_id.nunique(), rel=0.2)
    assert got.expected_revenue.sum() == pytest.approx(after.sale_price.sum(), rel=0.2)
    kind = got.user_id.str.split("-").str[0]
    for column in ("buy_probability", "expected_revenue"):
        others = got[column][kind.isin(["lapsed", "views"])].max()
        assert (got[column][kind == "weekly"] > others).mean() >= 0.95


def test_every_shopper_gets_a_value(spark, odd, tmp_path):
    got = analyses.customer_value_forecast(spark, odd)
    events = spark.read.parquet(f"{odd}/live_events.parquet")
    assert got.select("user_id").exceptAll(events.where("user_id is not null").select("user_id").distinct()).isEmpty()
    assert got.count() == events.where("user_id is not null").select("user_id").distinct().count()
    assert got.where("buy_probability between 0 and 1 and expected_revenue >= 0").count() == got.count()
    spark.createDataFrame([], EVENT_SCHEMA).select(*EVENT_COLUMNS).write.parquet(f"{tmp_path}/live_events.parquet")
    assert analyses.customer_value_forecast(spark, str(tmp_path)).count() == 0
