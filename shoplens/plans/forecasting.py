"""Forecast jobs: regular series, decomposition, model fits, retraining and accuracy.

Stored models are parameter tables, one row per series, replaced on every
training run; forecasts are computed from them without refitting.  Training
jobs use the whole series unless ``finished_only`` leaves out its newest day or hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import cents_to_amount
from shoplens.operators import forecast as fc
from shoplens.operators.revenue import (
    daily_revenue,
    daily_revenue_by_category,
    daily_revenue_by_product,
    hourly_category_cents,
    hourly_revenue,
)
from shoplens.plans.context import JobContext, job_context
from shoplens.schemas import FORECAST_SCHEMA

DAILY_HORIZON = 30
HOURLY_HORIZON = 24
BACKTEST_ORIGINS = 28
BACKTEST_HORIZON = 7
# Lasting changes of level that a nightly model may take out of its history.
MOST_SHIFTS = 3


def regular_daily(events: DataFrame) -> DataFrame:
    """Gap-free shop-wide daily revenue series."""
    daily = daily_revenue(events).where(F.col("sale_date").isNotNull())
    return fc.regularize(daily, "sale_date", "total_revenue", "day")


def regular_hourly(events: DataFrame) -> DataFrame:
    """Gap-free shop-wide hourly revenue series."""
    hourly = hourly_revenue(events).where(F.col("sale_hour").isNotNull())
    return fc.regularize(hourly, "sale_hour", "total_revenue", "hour")


def regular_by_category(events: DataFrame, products: DataFrame) -> DataFrame:
    """Gap-free daily revenue series per non-null catalog category."""
    per_category = daily_revenue_by_category(events, products).where(
        F.col("category").isNotNull() & F.col("sale_date").isNotNull()
    )
    return fc.regularize(per_category, "sale_date", "total_revenue", "day", ["category"])


def regular_by_product(events: DataFrame) -> DataFrame:
    """Gap-free daily revenue series per sold product id."""
    per_product = daily_revenue_by_product(events).where(
        F.col("product_id").isNotNull() & F.col("sale_date").isNotNull() & F.col("total_revenue").isNotNull()
    )
    return fc.regularize(per_product.select("sale_date", "product_id", "total_revenue"), "sale_date", "total_revenue", "day", ["product_id"])


def regularize_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free daily revenue from the first to the last sale day (missing days are 0)."""
    return regular_daily(job_context(spark, data_dir, "regularize_daily").events)


def regularize_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free hourly revenue from the first to the last sale hour (missing hours are 0)."""
    return regular_hourly(job_context(spark, data_dir, "regularize_hourly").events)


def _decomposed(ctx: JobContext, regular: DataFrame, ts: str, step: str) -> DataFrame:
    staged = ctx.warehouse.stage(regular, f"regular_{step}")
    out = fc.decompose(fc.with_index(staged, ts, step), "total_revenue", step)
    return out.select(ts, "total_revenue", "position", "trend", "seasonal", "remainder")


def decompose_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend, weekly profile and remainder of the regular daily revenue series."""
    ctx = job_context(spark, data_dir, "decompose_daily")
    return _decomposed(ctx, regular_daily(ctx.events), "sale_date", "day")


def decompose_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend, weekly or daily profile and remainder of the regular hourly series."""
    ctx = job_context(spark, data_dir, "decompose_hourly")
    return _decomposed(ctx, regular_hourly(ctx.events), "sale_hour", "hour")


def _fit_and_store(
    ctx: JobContext, regular: DataFrame, ts: str, step: str, model: str, keys=(), finished_only: bool = False
) -> DataFrame:
    """Fit and store one model per series; ``finished_only`` leaves out the newest day or hour, which may still fill up."""
    staged = ctx.warehouse.stage(regular, f"training_{model}")
    if finished_only:
        staged = staged.where(F.col(ts) < staged.select(F.max(ts)).scalar())
    params = fc.fit_models(staged, ts, "total_revenue", step, keys).withColumn("trained_at", F.current_timestamp())
    return ctx.warehouse.write_full(params, f"model_{model}")


def fit_daily_forecast_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, finished_only: bool = False
) -> DataFrame:
    """Fit the shop-wide daily model and store its parameters, replacing the previous model."""
    ctx = job_context(spark, data_dir, "fit_daily_model", warehouse_dir)
    return _fit_and_store(ctx, regular_daily(ctx.events), "sale_date", "day", "revenue_daily", finished_only=finished_only)


def fit_hourly_forecast_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, finished_only: bool = False
) -> DataFrame:
    """Fit the shop-wide hourly model and store its parameters, replacing the previous model."""
    ctx = job_context(spark, data_dir, "fit_hourly_model", warehouse_dir)
    return _fit_and_store(ctx, regular_hourly(ctx.events), "sale_hour", "hour", "revenue_hourly", finished_only=finished_only)


def daily_forecast_retrain(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, finished_only: bool = False
) -> DataFrame:
    """Retrain the daily model, replace it, and write and return the next 30 days' forecast."""
    ctx = job_context(spark, data_dir, "daily_forecast_retrain", warehouse_dir)
    model = _fit_and_store(ctx, regular_daily(ctx.events), "sale_date", "day", "revenue_daily", finished_only=finished_only)
    out = fc.forecast(model, "day", DAILY_HORIZON).select(
        F.to_date("ts").alias("forecast_date"), "forecast", "lower_bound", "upper_bound"
    )
    return ctx.warehouse.write_full(out, "forecast_revenue_daily")


def hourly_forecast_retrain(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, finished_only: bool = False
) -> DataFrame:
    """Retrain the hourly model, replace it, and write and return the next 24 hours' forecast."""
    ctx = job_context(spark, data_dir, "hourly_forecast_retrain", warehouse_dir)
    model = _fit_and_store(ctx, regular_hourly(ctx.events), "sale_hour", "hour", "revenue_hourly", finished_only=finished_only)
    out = fc.forecast(model, "hour", HOURLY_HORIZON).select(
        F.col("ts").alias("forecast_hour"), "forecast", "lower_bound", "upper_bound"
    )
    return ctx.warehouse.write_full(out, "forecast_revenue_hourly")


def category_daily_forecast(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, finished_only: bool = False
) -> DataFrame:
    """One model per catalog category, fitted in parallel; the next 30 days of each."""
    ctx = job_context(spark, data_dir, "category_daily_forecast", warehouse_dir)
    model = _fit_and_store(
        ctx, regular_by_category(ctx.events, ctx.products), "sale_date", "day", "revenue_daily_category", ["category"],
        finished_only,
    )
    return fc.forecast(model, "day", DAILY_HORIZON, ["category"]).select(
        "category", F.to_date("ts").alias("forecast_date"), "forecast", "lower_bound", "upper_bound"
    )


def product_daily_forecast(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, finished_only: bool = False
) -> DataFrame:
    """One model per sold product (weekly season from 14 days of history); the next 30 days of each."""
    ctx = job_context(spark, data_dir, "product_daily_forecast", warehouse_dir)
    model = _fit_and_store(
        ctx, regular_by_product(ctx.events), "sale_date", "day", "revenue_daily_product", ["product_id"], finished_only
    )
    return fc.forecast(model, "day", DAILY_HORIZON, ["product_id"]).select(
        "product_id", F.to_date("ts").alias("forecast_date"), "forecast", "lower_bound", "upper_bound"
    )


def finished_days(events: DataFrame, products: DataFrame, ctx: JobContext) -> tuple[DataFrame, dt.date | None]:
    """Regular daily revenue of the shop and every category up to the day before the newest, and that newest day.

    The newest day may still fill up.  Rows of the shop have the scope ``shop`` and an empty ``series_id``.
    """
    sold = ctx.warehouse.stage(daily_revenue_by_category(events, products).where("sale_date is not null"), "category_days")
    newest = sold.agg(F.max("sale_date")).first()[0]
    cents = F.sum(F.round(F.col("total_revenue") * 100).cast("decimal(38,0)"))
    shop = sold.groupBy("sale_date").agg((cents / 100).cast("double").alias("total_revenue"))
    series = shop.select(F.lit("shop").alias("scope"), F.lit("").alias("series_id"), "sale_date", "total_revenue").unionByName(
        sold.where("category is not null").select(F.lit("category").alias("scope"), F.col("category").alias("series_id"), "sale_date", "total_revenue")
    )
    finished = series.where(F.col("sale_date") < F.lit(newest))
    # An empty amount on the last finished day makes every series reach it.
    last = F.date_sub(F.lit(newest), 1).alias("sale_date")
    ends = finished.select("scope", "series_id").distinct().select("*", last, F.lit(0.0).alias("total_revenue"))
    return fc.regularize(finished.unionByName(ends), "sale_date", "total_revenue", "day", ["scope", "series_id"]), newest


def nightly_forecast_run(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Retrain shop and category revenue on finished days and forecast 30 days beside the previous outlook.

    One model per series replaces the one before.  The forecasts are added to those
    of earlier runs, from which ``previous_forecast`` takes the latest for each day.
    """
    ctx = job_context(spark, data_dir, "nightly_forecast_run", warehouse_dir)
    regular, newest = finished_days(ctx.events, ctx.products, ctx)
    keys = ["scope", "series_id"]
    models = fc.fit_models(
        ctx.warehouse.stage(regular, "finished_days"), "sale_date", "total_revenue", "day", keys, most_shifts=MOST_SHIFTS
    ).withColumn("trained_at", F.current_timestamp())
    models = ctx.warehouse.write_full(models, "model_nightly_revenue")
    earlier = ctx.forecasts
    own = ctx.warehouse.read("revenue_forecasts", FORECAST_SCHEMA) if ctx.warehouse.exists("revenue_forecasts") else None
    earlier = earlier if own is None else earlier.unionByName(own)
    new = ctx.warehouse.stage(
        fc.forecast(models, "day", DAILY_HORIZON, keys)
        .select(
            F.lit("revenue_daily").alias("model_name"),
            F.when(F.col("scope") == "category", F.col("series_id")).alias("series_id"),
            F.lit(models.agg(F.max("trained_at")).first()[0]).cast("timestamp").alias("trained_at"),
            F.col("ts").alias("forecast_ts"),
            "forecast",
            "lower_bound",
            "upper_bound",
        ),
        "new_forecasts",
    )
    previous = (
        earlier.where("model_name = 'revenue_daily'")
        .groupBy(F.col("series_id").alias("_series"), F.col("forecast_ts").alias("_ts"))
        .agg(F.max(F.struct("trained_at", "forecast"))["forecast"].alias("previous_forecast"))
    )
    same = F.col("series_id").eqNullSafe(F.col("_series")) & (F.col("forecast_ts") == F.col("_ts"))
    result = ctx.warehouse.stage(
        new.join(previous, same, "left").select(
            "series_id", F.to_date("forecast_ts").alias("forecast_date"), "forecast", "lower_bound", "upper_bound", "previous_forecast"
        ),
        "outlook",
    )
    ctx.warehouse.write_full(new if own is None else own.unionByName(new), "revenue_forecasts")
    return result


def actual_revenue_series(events: DataFrame, products: DataFrame, stage=lambda df: df) -> DataFrame:
    """``(model_name, series_id, bucket, actual)`` of every series the stored forecasts may name.

    ``stage`` may store the hourly revenue per category, from which all series are summed.
    """
    sold = stage(hourly_category_cents(events, products).where("sale_hour is not null"))

    def series(rows: DataFrame, model: str, bucket, step: str, keys: list[str]) -> DataFrame:
        totals = rows.groupBy(bucket.alias("bucket"), *keys).agg(cents_to_amount(F.sum("cents")).alias("actual"))
        name = F.col(keys[0]) if keys else F.lit(None).cast("string")
        return fc.regularize(totals, "bucket", "actual", step, keys).select(
            F.lit(model).alias("model_name"), name.alias("series_id"), F.col("bucket").cast("timestamp").alias("bucket"), "actual"
        )

    day, hour = F.to_date("sale_hour"), F.col("sale_hour")
    return (
        series(sold, "revenue_daily", day, "day", [])
        .unionByName(series(sold.where("category is not null"), "revenue_daily", day, "day", ["category"]))
        .unionByName(series(sold, "revenue_hourly", hour, "hour", []))
    )


def forecast_errors_of(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Each distinct stored forecast beside its actual revenue, with the error and absolute percentage error."""
    f = forecasts.dropDuplicates()
    a = actuals.withColumnRenamed("model_name", "_m").withColumnRenamed("series_id", "_s")
    cond = (f["model_name"] == a["_m"]) & f["series_id"].eqNullSafe(a["_s"]) & (f["forecast_ts"] == a["bucket"])
    joined = f.join(a, cond, "left")
    error = F.col("actual") - F.col("forecast")
    return joined.select(
        "model_name",
        "series_id",
        "trained_at",
        "forecast_ts",
        "forecast",
        "actual",
        error.alias("error"),
        F.when(F.col("actual") != 0, F.abs(error) / F.abs(F.col("actual"))).alias("abs_pct_error"),
    )


def accuracy_of(errors: DataFrame) -> DataFrame:
    """Per model and series: rows scored, mean absolute error, root mean squared error and MAPE."""
    scored = F.col("error").isNotNull()
    return errors.groupBy("model_name", "series_id").agg(
        F.count("error").alias("scored"),
        F.avg(F.abs("error")).alias("mae"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        F.avg(F.when(scored, F.col("abs_pct_error"))).alias("mape"),
    )


def _actuals(ctx: JobContext) -> DataFrame:
    return actual_revenue_series(ctx.events, ctx.products, lambda sold: ctx.warehouse.stage(sold, "hourly_category_revenue"))


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored forecast beside the actual revenue of its bucket, with its error."""
    ctx = job_context(spark, data_dir, "forecast_errors")
    return forecast_errors_of(ctx.forecasts, _actuals(ctx))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and MAPE of the stored forecasts per model and series."""
    ctx = job_context(spark, data_dir, "forecast_accuracy")
    return accuracy_of(forecast_errors_of(ctx.forecasts, _actuals(ctx)))


_ACTUALS_SQL = """
WITH pur AS (
  SELECT *, CAST(ROUND(sale_price * 100) AS BIGINT) * quantity AS rc FROM live_events
  WHERE event_type = 'purchase' AND event_timestamp IS NOT NULL
), cat AS (
  SELECT product_id, CASE WHEN MIN(category) = MAX(category) THEN MIN(category) END AS category
  FROM products WHERE product_id IS NOT NULL GROUP BY 1
), sd AS (SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS d, SUM(rc) / 100.0 AS v FROM pur GROUP BY 1),
sd_g AS (SELECT unnest(generate_series(MIN(d)::TIMESTAMP, MAX(d)::TIMESTAMP, INTERVAL 1 DAY)) AS b FROM sd),
cd AS (
  SELECT c.category AS s, CAST(p.event_timestamp AT TIME ZONE 'UTC' AS DATE) AS d, SUM(p.rc) / 100.0 AS v
  FROM pur p JOIN cat c ON p.product_id = c.product_id WHERE c.category IS NOT NULL GROUP BY 1, 2
),
cd_g AS (SELECT s, unnest(generate_series(MIN(d)::TIMESTAMP, MAX(d)::TIMESTAMP, INTERVAL 1 DAY)) AS b FROM cd GROUP BY 1),
sh AS (SELECT date_trunc('hour', event_timestamp AT TIME ZONE 'UTC') AS h, SUM(rc) / 100.0 AS v FROM pur GROUP BY 1),
sh_g AS (SELECT unnest(generate_series(MIN(h), MAX(h), INTERVAL 1 HOUR)) AS b FROM sh),
actuals AS (
  SELECT 'revenue_daily' AS model_name, NULL::VARCHAR AS series_id, g.b AS bucket, COALESCE(sd.v, 0) AS actual
  FROM sd_g g LEFT JOIN sd ON CAST(g.b AS DATE) = sd.d
  UNION ALL
  SELECT 'revenue_daily', g.s, g.b, COALESCE(cd.v, 0) FROM cd_g g LEFT JOIN cd ON g.s = cd.s AND CAST(g.b AS DATE) = cd.d
  UNION ALL
  SELECT 'revenue_hourly', NULL, g.b, COALESCE(sh.v, 0) FROM sh_g g LEFT JOIN sh ON g.b = sh.h
), f AS (SELECT DISTINCT * FROM revenue_forecasts)
SELECT f.model_name, f.series_id, f.trained_at, f.forecast_ts, f.forecast, a.actual,
  a.actual - f.forecast AS error,
  CASE WHEN a.actual <> 0 THEN ABS(a.actual - f.forecast) / ABS(a.actual) END AS abs_pct_error
FROM f LEFT JOIN actuals a ON f.model_name = a.model_name AND f.series_id IS NOT DISTINCT FROM a.series_id
  AND (f.forecast_ts AT TIME ZONE 'UTC') = a.bucket
"""

FORECAST_ERRORS_SQL = _ACTUALS_SQL

FORECAST_ACCURACY_SQL = f"""
WITH e AS ({_ACTUALS_SQL})
SELECT model_name, series_id, COUNT(error) AS scored, AVG(ABS(error)) AS mae, SQRT(AVG(error * error)) AS rmse,
  AVG(abs_pct_error) FILTER (WHERE error IS NOT NULL) AS mape
FROM e GROUP BY 1, 2
"""


def backtest_daily(regular: DataFrame, origins: int = BACKTEST_ORIGINS, horizon: int = BACKTEST_HORIZON) -> DataFrame:
    """Rolling-origin backtest of the daily model on a regular daily series.

    Each of the last ``origins`` days that still has ``horizon`` actual days
    after it becomes its own series (the days up to it), so all origins are
    fitted in parallel by the keyed fitter.  Returns one row per
    (origin, step): the forecast and the actual value.
    """
    last = regular.select(F.max("sale_date")).scalar()
    origin_days = F.sequence(F.date_sub(last, horizon + origins - 1), F.date_sub(last, horizon))
    training = (
        regular.select("*", F.explode(origin_days).alias("origin"))
        .where(F.col("sale_date") <= F.col("origin"))
        .select("origin", "sale_date", "total_revenue")
    )
    models = fc.fit_models(training, "sale_date", "total_revenue", "day", ["origin"])
    predicted = fc.forecast(models, "day", horizon, ["origin"]).select(
        "origin", F.to_date("ts").alias("sale_date"), "forecast"
    )
    return predicted.join(regular, "sale_date").select(
        "origin",
        F.datediff("sale_date", "origin").alias("step"),
        "sale_date",
        "forecast",
        F.col("total_revenue").alias("actual"),
    )


def daily_forecast_backtest(
    spark: SparkSession, data_dir: str, origins: int = BACKTEST_ORIGINS, horizon: int = BACKTEST_HORIZON
) -> DataFrame:
    """Error of the daily model per forecast step over rolling origins (MAE, RMSE, MAPE)."""
    ctx = job_context(spark, data_dir, "daily_forecast_backtest")
    regular = ctx.warehouse.stage(regular_daily(ctx.events), "regular_daily")
    error = F.col("actual") - F.col("forecast")
    return (
        backtest_daily(regular, origins, horizon)
        .groupBy("step")
        .agg(
            F.count(F.lit(1)).alias("origins"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.when(F.col("actual") != 0, F.abs(error) / F.abs(F.col("actual")))).alias("mape"),
        )
    )


def backtest_daily_by(
    regular: DataFrame, keys: list[str], origins: int = BACKTEST_ORIGINS, horizon: int = BACKTEST_HORIZON
) -> DataFrame:
    """The rolling-origin backtest of :func:`backtest_daily` for every series of a keyed regular frame.

    Origins are counted back from each series' own last day; every
    (series, origin) pair is its own model, fitted in parallel.
    """
    lasts = regular.groupBy(*keys).agg(F.max("sale_date").alias("_last"))
    origin_days = lasts.select(
        *keys,
        F.explode(
            F.sequence(F.date_sub("_last", horizon + origins - 1), F.date_sub("_last", horizon))
        ).alias("origin"),
    )
    training = (
        regular.join(origin_days, keys)
        .where(F.col("sale_date") <= F.col("origin"))
        .select(*keys, "origin", "sale_date", "total_revenue")
    )
    models = fc.fit_models(training, "sale_date", "total_revenue", "day", [*keys, "origin"])
    predicted = fc.forecast(models, "day", horizon, [*keys, "origin"]).select(
        *keys, "origin", F.to_date("ts").alias("sale_date"), "forecast"
    )
    return predicted.join(regular, [*keys, "sale_date"]).select(
        *keys,
        "origin",
        F.datediff("sale_date", "origin").alias("step"),
        "sale_date",
        "forecast",
        F.col("total_revenue").alias("actual"),
    )


def category_forecast_backtest(
    spark: SparkSession, data_dir: str, origins: int = BACKTEST_ORIGINS, horizon: int = BACKTEST_HORIZON
) -> DataFrame:
    """Error of the per-category daily models per forecast step over rolling origins."""
    ctx = job_context(spark, data_dir, "category_forecast_backtest")
    regular = ctx.warehouse.stage(regular_by_category(ctx.events, ctx.products), "regular_by_category")
    error = F.col("actual") - F.col("forecast")
    return (
        backtest_daily_by(regular, ["category"], origins, horizon)
        .groupBy("category", "step")
        .agg(
            F.count(F.lit(1)).alias("origins"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.when(F.col("actual") != 0, F.abs(error) / F.abs(F.col("actual")))).alias("mape"),
        )
    )
