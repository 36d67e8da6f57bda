import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.operators import forecast as fc
from shoplens.plans import forecasting
from tests.helpers import assert_same_rows


def test_regularize_matches_sql(spark, sf001, odd):
    for d in (sf001, odd):
        assert_same_rows(forecasting.regularize_daily_revenue(spark, d), d, fc.REGULARIZE_DAILY_SQL)
        assert_same_rows(forecasting.regularize_hourly_revenue(spark, d), d, fc.REGULARIZE_HOURLY_SQL)


def test_decompose_matches_sql_and_laws(spark, sf001):
    daily = forecasting.decompose_daily_revenue(spark, sf001)
    assert_same_rows(daily, sf001, fc.DECOMPOSE_DAILY_SQL, rel=1e-6)
    hourly = forecasting.decompose_hourly_revenue(spark, sf001)
    assert_same_rows(hourly, sf001, fc.DECOMPOSE_HOURLY_SQL, rel=1e-6)
    for r in daily.collect():
        assert r.trend + r.seasonal + r.remainder == pytest.approx(r.total_revenue, rel=1e-9, abs=1e-6)
    sums = daily.groupBy("position").agg(F.sum("remainder").alias("s")).collect()
    assert all(abs(r.s) < 1e-6 for r in sums)


def _series(spark, rows, kind="date"):
    """A revenue series frame from made-up rows built by each test."""
    schema = f"series_id string, ts {kind}, value double"
    return spark.createDataFrame(rows, schema)


def test_gappy_series_is_filled_with_zeros(spark):
    start = dt.date(2025, 1, 1)
    rows = [("gappy", start + dt.timedelta(days=i), 100.0 + i) for i in range(40) if i % 10 != 3]
    out = fc.regularize(_series(spark, rows), "ts", "value", "day", ["series_id"]).orderBy("ts").collect()
    assert len(out) == 40
    assert [r.value for r in out if (r.ts - start).days % 10 == 3] == [0.0] * 4


def _forecast(spark, rows, step="day", horizon=30, kind="date"):
    series = fc.regularize(_series(spark, rows, kind), "ts", "value", step, ["series_id"])
    models = fc.fit_models(series, "ts", "value", step, ["series_id"])
    return models, fc.forecast(models, step, horizon, ["series_id"]).orderBy("ts").collect()


def test_trend_and_weekend_surge_continue(spark):
    start = dt.date(2025, 6, 2)
    def level(i):
        d = start + dt.timedelta(days=i)
        return 1000 + 5 * i + (500 if d.weekday() >= 4 else 0)
    rows = [("weekly", start + dt.timedelta(days=i), float(level(i))) for i in range(91)]
    _, out = _forecast(spark, rows)
    assert len(out) == 30
    for k, r in enumerate(out):
        expected = level(91 + k)
        assert abs(r.forecast - expected) <= 0.1 * expected
        assert r.lower_bound <= r.forecast <= r.upper_bound
    days = [r.ts.date() for r in out]
    assert days == [start + dt.timedelta(days=91 + k) for k in range(30)]


def test_intraday_profile_repeats(spark):
    weights = [3 + min(abs(h - 5), abs(h - 17)) for h in range(24)]  # made up: two lows a day
    start = dt.datetime(2025, 6, 2)
    rows = [("intraday", start + dt.timedelta(hours=h), 10.0 * weights[h % 24]) for h in range(28 * 24)]
    _, out = _forecast(spark, rows, step="hour", horizon=24, kind="timestamp")
    assert len(out) == 24
    for k, r in enumerate(out):
        expected = 10.0 * weights[k]
        assert abs(r.forecast - expected) <= 0.1 * expected


def test_ar1_coefficient_recovered_and_intervals_widen(spark):
    rng = np.random.default_rng(7)
    x = np.zeros(500)
    for i in range(1, 500):
        x[i] = 0.7 * x[i - 1] + rng.normal()
    start = dt.date(2020, 1, 1)
    rows = [("ar1", start + dt.timedelta(days=i), float(1000 + x[i])) for i in range(500)]
    models, out = _forecast(spark, rows)
    phi = models.collect()[0].ar
    assert len(phi) >= 1 and abs(phi[0] - 0.7) < 0.15
    widths = [r.upper_bound - r.lower_bound for r in out]
    assert widths == sorted(widths) and widths[-1] > widths[0]


def test_constant_and_short_series_forecast_their_mean(spark):
    start = dt.date(2025, 1, 1)
    rows = [("constant", start + dt.timedelta(days=i), 42.0) for i in range(30)]
    rows += [("short", start, 10.0), ("short", start + dt.timedelta(days=1), 20.0)]
    series = fc.regularize(_series(spark, rows), "ts", "value", "day", ["series_id"])
    models = fc.fit_models(series, "ts", "value", "day", ["series_id"])
    out = fc.forecast(models, "day", 30, ["series_id"]).collect()
    for r in out:
        expected = 42.0 if r.series_id == "constant" else 15.0
        assert r.forecast == pytest.approx(expected, abs=1e-6)
        assert r.upper_bound - r.lower_bound == pytest.approx(0.0, abs=1e-6)


def test_series_are_independent(spark):
    start = dt.date(2025, 1, 1)
    a = [("a", start + dt.timedelta(days=i), 100.0 + (i % 7) * 3 + i) for i in range(60)]
    b = [("b", start + dt.timedelta(days=i), 50.0 + math.sin(i)) for i in range(45)]
    _, both = _forecast(spark, a + b)
    _, alone = _forecast(spark, a)
    assert [(r.ts, r.forecast) for r in both if r.series_id == "a"] == [(r.ts, r.forecast) for r in alone]


def test_retrain_jobs_laws(spark, sf001):
    daily = forecasting.daily_forecast_retrain(spark, sf001).orderBy("forecast_date").collect()
    assert len(daily) == 30
    assert all(r.lower_bound <= r.forecast <= r.upper_bound for r in daily)
    assert all((b.forecast_date - a.forecast_date).days == 1 for a, b in zip(daily, daily[1:]))
    hourly = forecasting.hourly_forecast_retrain(spark, sf001).orderBy("forecast_hour").collect()
    assert len(hourly) == 24
    cats = forecasting.category_daily_forecast(spark, sf001)
    per = cats.groupBy("category").count().collect()
    assert per and all(r["count"] == 30 for r in per)
    prods = forecasting.product_daily_forecast(spark, sf001)
    assert prods.where(F.col("lower_bound") > F.col("forecast")).count() == 0
    assert {r["count"] for r in prods.groupBy("product_id").count().collect()} == {30}


def test_forecast_errors_and_accuracy_match_sql(spark, sf001, odd):
    for d in (sf001, odd):
        assert_same_rows(forecasting.forecast_errors(spark, d), d, forecasting.FORECAST_ERRORS_SQL, rel=1e-9)
        acc = forecasting.forecast_accuracy(spark, d)
        assert_same_rows(acc, d, forecasting.FORECAST_ACCURACY_SQL, rel=1e-6)
        assert all(r.mae <= r.rmse + 1e-9 for r in acc.collect() if r.mae is not None)


def test_backtest_matches_a_direct_fit_per_origin(spark, sf001):
    from shoplens.plans.context import job_context

    ctx = job_context(spark, sf001, "backtest-check")
    regular = ctx.warehouse.stage(forecasting.regular_daily(ctx.events), "regular")
    rows = forecasting.backtest_daily(regular, origins=3, horizon=5).collect()
    assert len(rows) == 15 and {r.step for r in rows} == set(range(1, 6))
    origin = max(r.origin for r in rows)
    prefix = regular.where(F.col("sale_date") <= F.lit(origin))
    direct = fc.forecast(fc.fit_models(prefix, "sale_date", "total_revenue", "day"), "day", 5).orderBy("ts").collect()
    mine = sorted((r for r in rows if r.origin == origin), key=lambda r: r.step)
    assert [round(r.forecast, 6) for r in mine] == [round(r.forecast, 6) for r in direct]
    summary = forecasting.daily_forecast_backtest(spark, sf001).collect()
    assert {r.step for r in summary} == set(range(1, forecasting.BACKTEST_HORIZON + 1))
    assert all(r.origins == forecasting.BACKTEST_ORIGINS and r.mae <= r.rmse + 1e-9 for r in summary)


def test_category_backtest_agrees_with_the_shop_backtest_on_one_series(spark, sf001):
    from shoplens.plans.context import job_context

    ctx = job_context(spark, sf001, "backtest-by-check")
    regular = ctx.warehouse.stage(forecasting.regular_daily(ctx.events), "regular")
    keyed = regular.withColumn("series", F.lit("shop"))
    by = forecasting.backtest_daily_by(keyed, ["series"], origins=3, horizon=4).collect()
    plain = forecasting.backtest_daily(regular, origins=3, horizon=4).collect()
    assert sorted((r.origin, r.step, round(r.forecast, 6)) for r in by) == sorted(
        (r.origin, r.step, round(r.forecast, 6)) for r in plain
    )
    summary = forecasting.category_forecast_backtest(spark, sf001).collect()
    assert summary and all(r.mae <= r.rmse + 1e-9 for r in summary)


def test_finished_only_leaves_the_newest_day_out_of_training(spark, sf001):
    whole = forecasting.fit_daily_forecast_model(spark, sf001).first()
    finished = forecasting.fit_daily_forecast_model(spark, sf001, finished_only=True).first()
    assert (finished.n, finished.last_t) == (whole.n - 1, whole.last_t - 1)
