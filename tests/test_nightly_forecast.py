"""Nightly forecasts on revenue histories made up for these tests."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.operators.forecast import level_shifts
from shoplens.plans.forecasting import nightly_forecast_run
from shoplens.schemas import EVENT_SCHEMA, FORECAST_SCHEMA, PRODUCT_SCHEMA
from shoplens.session import new_run_dir
from shoplens.sources.tables import Warehouse

START = dt.date(2026, 1, 5)
SURGE = [1.0, 1.0, 1.0, 1.0, 1.5, 2.0, 1.2]
# Revenue per finished day; the newest day is added with an amount that must not matter.
HISTORIES = {
    "flat": [100.0] * 40,
    "line": [round((200 + 2 * t) * SURGE[t % 7], 2) for t in range(70)],
    "up": [100.0] * 60 + [200.0] * 28,
    "down": [300.0] * 15 + [90.0] * 28,
    "short up": [50.0] * 3 + [400.0] * 28,
    "short down": [500.0] * 9 + [100.0] * 28,
    "long up": [100.0] * 200 + [160.0] * 28,
    "one day": [70.0],
}


def write_shop(spark, folder, unfinished):
    end, rows, products = max(map(len, HISTORIES.values())), [], []
    for i, (name, history) in enumerate(HISTORIES.items()):
        products.append((f"p{i}", name, name, 1.0, 1.0, 1, True))
        days = [*history, unfinished]
        for d, amount in enumerate(days, end - len(history)):
            at = dt.datetime.combine(START + dt.timedelta(d), dt.time(12))
            rows.append((f"{i}-{d}", at, "purchase", "u", "s", f"p{i}", False, amount, 1, None, "Ads"))
    spark.createDataFrame(rows, EVENT_SCHEMA).write.parquet(f"{folder}/live_events.parquet")
    spark.createDataFrame(products, PRODUCT_SCHEMA).write.parquet(f"{folder}/products.parquet")
    newest = dt.datetime.combine(START + dt.timedelta(end), dt.time())
    stored = [("revenue_daily", s, newest - dt.timedelta(age), newest, 10.0 * age, None, None) for s in (None, "flat") for age in (2, 1)]
    spark.createDataFrame([*stored, stored[0]], FORECAST_SCHEMA).write.parquet(f"{folder}/revenue_forecasts.parquet")
    return newest.date()


@pytest.fixture(scope="module")
def outlooks(spark):
    found = []
    for unfinished in (0.01, 9000.0):
        folder = new_run_dir(spark, "nightly")
        newest = write_shop(spark, folder, unfinished)
        rows = nightly_forecast_run(spark, folder, folder).collect()
        found.append((folder, newest, {(r.series_id, (r.forecast_date - newest).days): r for r in rows}))
    return found


def test_histories_go_on(outlooks):
    _, _, rows = outlooks[0]
    assert set(rows) == {(s, d) for s in [None, *HISTORIES] for d in range(30)}
    for (series, day), r in rows.items():
        assert r.lower_bound <= r.forecast <= r.upper_bound
        if series == "line":
            t = 70 + day
            assert r.forecast == pytest.approx((200 + 2 * t) * SURGE[t % 7], rel=0.1)
        elif series:
            assert r.forecast == pytest.approx(HISTORIES[series][-1], rel=1e-6 if series in ("flat", "one day") else 0.15), (series, day)


def test_unfinished_day_changes_nothing(outlooks):
    (_, _, a), (_, _, b) = outlooks
    assert {k: r.forecast for k, r in a.items()} == {k: r.forecast for k, r in b.items()}


def test_runs_add_up(spark, outlooks):
    folder, newest, first = outlooks[0]
    assert {k for k, r in first.items() if r.previous_forecast is not None} == {(None, 0), ("flat", 0)}
    assert first[None, 0].previous_forecast == 10.0
    again = nightly_forecast_run(spark, folder, folder).collect()
    assert {(r.series_id, (r.forecast_date - newest).days): r.previous_forecast for r in again} == {k: r.forecast for k, r in first.items()}
    warehouse = Warehouse(spark, folder)
    assert warehouse._version("revenue_forecasts") and warehouse.read("revenue_forecasts").count() == 2 * len(first)
    assert warehouse.read("model_nightly_revenue").groupBy("scope", "series_id").count().where(F.col("count") > 1).isEmpty()


def test_noise_is_no_shift():
    rng = np.random.default_rng(1)
    shifts = [bool(level_shifts(rng.normal(1000, 100, 90), 7, 3).any()) for _ in range(60)]
    assert sum(shifts) <= 6
    noisy = np.repeat([1000.0, 2000.0], [60, 30]) + rng.normal(0, 100, 90)
    assert level_shifts(noisy, 7, 3)[:55].mean() == pytest.approx(1000, rel=0.25)
