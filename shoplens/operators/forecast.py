"""Revenue forecasting for many series at once.

A series is a long frame ``(keys..., ts, value)``.  The pipeline of a fit:

1. :func:`regularize` -- one row per step from each series' first to last
   bucket, missing steps filled with 0 (``lead`` + ``sequence`` + ``explode``);
2. :func:`decompose` -- least-squares trend ``a + b*t``, the mean detrended
   value per position in the season, and the remainder (all DataFrame
   aggregates: ``regr_slope``/``regr_intercept`` and a grouped mean);
3. :func:`fit_models` -- per series, an autoregressive model of the
   remainder whose order is chosen by AICc (Hurvich and Tsai 1989), fitted
   by least squares and rejected when not stationary; one parameter row per
   series (``groupBy(keys).applyInPandas``);
4. :func:`forecast` -- trend + season + AR recursion of the remainder, with
   a normal interval from the AR's psi-weights (``mapInPandas`` over the
   parameter rows).

Series never mix: each group sees only its own rows, so adding or removing a
series changes no other forecast.  A constant series has zero remainder and
forecasts its value with zero width; fewer than three points forecast their
mean with zero width; below two full seasons the season is dropped.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The per-series fit and forecast functions travel to the Python workers by
# value, so executors need NumPy and pandas but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEPS = {"day": "1 day", "hour": "1 hour"}
STEP_MICROS = {"day": 86_400_000_000, "hour": 3_600_000_000}
Z_95 = 1.959963984540054
MAX_AR_ORDER = 8


SERIES = "_series"


def _keys(keys: Sequence[str]) -> list[str]:
    return list(keys)


def _keyed(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """A single unkeyed series gets a constant key so every step can group by series."""
    keys = list(keys)
    if keys:
        return df, keys
    return df.withColumn(SERIES, F.lit(0)), [SERIES]


def regularize(series: DataFrame, ts: str, value: str, step: str, keys: Sequence[str] = ()) -> DataFrame:
    """One row per ``step`` from each series' first to last non-null ``ts``; gaps and null values become 0.

    Output ``(keys..., ts, value)`` with the input's column names.  Every bucket
    brings the empty ones up to the next along, so the input is read once.
    """
    present = series.where(F.col(ts).isNotNull())
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    present, by = _keyed(present, keys)
    totals = present.groupBy(*by, F.col(ts).cast("timestamp").alias("_ts")).agg(F.sum(value).alias("_v"))
    one = F.expr(f"INTERVAL {STEPS[step]}")
    following = F.lead("_ts").over(Window.partitionBy(*by).orderBy("_ts"))
    filled = totals.withColumn("_until", F.coalesce(following - one, F.col("_ts"))).select(
        *keys, "_ts", "_v", F.explode(F.sequence("_ts", "_until", one)).alias("_bucket")
    )
    out_ts = F.to_date("_bucket") if isinstance(series.schema[ts].dataType, T.DateType) else F.col("_bucket")
    amount = F.when(F.col("_bucket") == F.col("_ts"), F.col("_v"))
    return filled.select(*keys, out_ts.alias(ts), F.coalesce(amount, F.lit(0.0)).cast("double").alias(value))


def with_index(series: DataFrame, ts: str, step: str, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``t``: whole steps since the series' first bucket."""
    keyed, by = _keyed(series, keys)
    micros = F.unix_micros(F.col(ts).cast("timestamp"))
    first = F.min(micros).over(Window.partitionBy(*by))
    out = keyed.withColumn("t", ((micros - first) / F.lit(STEP_MICROS[step])).cast("long"))
    return out if keys else out.drop(SERIES)


def season_period(step: str, n_rows) -> F.Column:
    """Weekly season: 7 days; hourly data takes 168 hours with two full weeks, else 24."""
    if step == "day":
        return F.lit(7)
    return F.when(n_rows >= 336, F.lit(168)).otherwise(F.lit(24))


def decompose(indexed: DataFrame, value: str, step: str, keys: Sequence[str] = ()) -> DataFrame:
    """Trend, seasonal profile and remainder of each indexed series (``t`` column from :func:`with_index`).

    trend = a + b*t by ordinary least squares (one point: b = 0, a = y);
    position = t mod period; seasonal = mean of (y - trend) per position;
    remainder = y - trend - seasonal.
    """
    indexed, keys_in = indexed, list(keys)
    indexed, keys = _keyed(indexed, keys_in)
    y = F.col(value)
    fits = indexed.groupBy(*keys).agg(
        F.regr_slope(y, F.col("t").cast("double")).alias("_b"),
        F.regr_intercept(y, F.col("t").cast("double")).alias("_a"),
        F.avg(y).alias("_mean"),
        F.count(F.lit(1)).alias("_n"),
    )
    fits = fits.select(
        *keys,
        F.coalesce(F.col("_b"), F.lit(0.0)).alias("_b"),
        F.when(F.col("_b").isNull(), F.col("_mean")).otherwise(F.col("_a")).alias("_a"),
        season_period(step, F.col("_n")).alias("_period"),
    )
    joined = indexed.join(fits, keys, "inner")
    detrended = joined.withColumn("trend", F.col("_a") + F.col("_b") * F.col("t")).withColumn(
        "position", (F.col("t") % F.col("_period")).cast("int")
    )
    profile = detrended.groupBy(*keys, "position").agg(F.avg(y - F.col("trend")).alias("seasonal"))
    out = (
        detrended.join(profile, [*keys, "position"], "left")
        .withColumn("remainder", y - F.col("trend") - F.col("seasonal"))
        .drop("_a", "_b", "_period")
    )
    return out if keys_in else out.drop(SERIES)


PARAMETER_FIELDS = [
    T.StructField("n", T.LongType()),
    T.StructField("start_ts", T.TimestampType()),
    T.StructField("last_t", T.LongType()),
    T.StructField("period", T.IntegerType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("slope", T.DoubleType()),
    T.StructField("seasonal", T.ArrayType(T.DoubleType())),
    T.StructField("ar", T.ArrayType(T.DoubleType())),
    T.StructField("tail", T.ArrayType(T.DoubleType())),
    T.StructField("sigma", T.DoubleType()),
    T.StructField("method", T.StringType()),
]


def _stationary(phi: np.ndarray) -> bool:
    if len(phi) == 0:
        return True
    companion = np.zeros((len(phi), len(phi)))
    companion[0, :] = phi
    if len(phi) > 1:
        companion[1:, :-1] = np.eye(len(phi) - 1)
    return bool(np.all(np.abs(np.linalg.eigvals(companion)) < 0.999))


def fit_ar(remainder: np.ndarray, max_order: int = MAX_AR_ORDER) -> tuple[np.ndarray, float]:
    """AR coefficients and the innovation standard deviation.

    AICc chooses the order on a common sample, from 0 to ``max_order`` or to
    what leaves more points than parameters.
    """
    r = np.asarray(remainder, dtype=float)
    n = len(r)
    pmax = min(max_order, max(0, (n - 3) // 2))
    if n < 3:
        return np.zeros(0), 0.0
    target = r[pmax:]
    m = len(target)
    best = (np.inf, np.zeros(0), float(np.sqrt(np.mean(target**2))) if m else 0.0)
    for p in range(0, pmax + 1):
        if p == 0:
            phi = np.zeros(0)
            resid = target
        else:
            x = np.column_stack([r[pmax - i : n - i] for i in range(1, p + 1)])
            phi, *_ = np.linalg.lstsq(x, target, rcond=None)
            resid = target - x @ phi
            if not _stationary(phi):
                continue
        sse = float(np.sum(resid**2))
        k = p + 1
        if sse <= 1e-12 * max(1.0, float(np.sum(target**2))):
            return phi, 0.0
        if m - k - 1 <= 0:
            continue
        aicc = m * np.log(sse / m) + 2 * k + 2 * k * (k + 1) / (m - k - 1)
        if aicc < best[0]:
            best = (aicc, phi, float(np.sqrt(sse / max(m - p, 1))))
    return best[1], best[2]


def level_shifts(y: np.ndarray, period: int, most: int) -> np.ndarray:
    """What lifts every value of a series to its latest level.

    Up to ``most`` lasting steps are searched for beside trend and season, the one
    that explains most first.  A step counts when it lowers the Bayesian information
    criterion clearly and at least a week (or a season) of values follows it.
    """
    n, after = len(y), max(period, 7)
    lift = np.zeros(n)
    columns = [np.ones(n), np.arange(n) / n]
    if period and n >= 2 * period:
        columns += [(np.arange(n) % period == p).astype(float) for p in range(1, period)]
    before = np.tril(np.ones((n, n)), -1).T[:, 1 : n - after + 1]  # column c is 1 before day c + 1
    steps: list[int] = []
    while len(steps) < most and before.shape[1] and n > len(columns) + 3:
        basis, _ = np.linalg.qr(np.column_stack(columns))
        rest = y - basis @ (basis.T @ y)
        error = float(rest @ rest)
        if error <= 1e-9 * max(1.0, float(y @ y)):
            break
        free = before - basis @ (basis.T @ before)
        size = (free**2).sum(axis=0)
        gain = np.where(size > 1e-6, (rest @ free) ** 2 / np.maximum(size, 1e-6), 0)
        best = int(gain.argmax())
        if n * np.log(error / max(error - gain[best], 1e-12 * error)) < 4 * np.log(n):
            break
        steps.append(best)
        columns.append(before[:, best])
    if steps:
        weights, *_ = np.linalg.lstsq(np.column_stack(columns), y, rcond=None)
        lift = -before[:, steps] @ weights[-len(steps) :]
    return lift


def _fit_one(keys: list[str], step: str, min_season_cycles: int, max_order: int, most_shifts: int):
    step_delta = pd.Timedelta(days=1) if step == "day" else pd.Timedelta(hours=1)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts")
        y = pdf["value"].to_numpy(dtype=float)
        start = pdf["ts"].iloc[0]
        t = ((pdf["ts"] - start) / step_delta).to_numpy(dtype=float).round()
        n = len(y)
        key_values = {k: pdf[k].iloc[0] for k in keys}
        row = dict(key_values, n=n, start_ts=start, last_t=int(t[-1]) if n else 0)
        if n < 3:
            mean = float(np.mean(y)) if n else 0.0
            row.update(period=0, intercept=mean, slope=0.0, seasonal=[], ar=[], tail=[], sigma=0.0, method="mean")
            return pd.DataFrame([row])
        if most_shifts:
            y = y + level_shifts(y, 7 if step == "day" else 24, most_shifts)
        b, a = np.polyfit(t, y, 1) if np.ptp(t) > 0 else (0.0, float(np.mean(y)))
        trend = a + b * t
        if step == "day":
            period = 7
        else:
            period = 168 if n >= 336 else 24
        if n < min_season_cycles * period:
            period = 0
        seasonal = np.zeros(period)
        if period:
            detr = y - trend
            pos = (t.astype(np.int64)) % period
            for p_ in range(period):
                sel = pos == p_
                seasonal[p_] = float(np.mean(detr[sel])) if sel.any() else 0.0
            season_t = seasonal[pos]
        else:
            season_t = np.zeros(n)
        remainder = y - trend - season_t
        scale = max(1.0, float(np.max(np.abs(y))))
        if float(np.max(np.abs(remainder))) <= 1e-9 * scale:
            phi, sigma = np.zeros(0), 0.0
        else:
            phi, sigma = fit_ar(remainder, max_order)
        tail = remainder[-len(phi):].tolist() if len(phi) else []
        row.update(
            period=period,
            intercept=float(a),
            slope=float(b),
            seasonal=seasonal.tolist(),
            ar=phi.tolist(),
            tail=tail,
            sigma=float(sigma),
            method=f"trend+season{period}+ar{len(phi)}",
        )
        return pd.DataFrame([row])

    return fit


def fit_models(
    series: DataFrame,
    ts: str,
    value: str,
    step: str,
    keys: Sequence[str] = (),
    min_season_cycles: int = 2,
    max_order: int = MAX_AR_ORDER,
    most_shifts: int = 0,
) -> DataFrame:
    """One parameter row per series of a regular series frame (see :func:`regularize`).

    A season needs ``min_season_cycles`` full cycles; ``max_order`` is the
    longest lag that the autoregressive part may use.  With ``most_shifts``, so
    many lasting changes of level are taken out first and forecasts follow the
    latest level.
    """
    keys = _keys(keys)
    key_fields = [series.schema[k] for k in keys]
    keyed, by = _keyed(series, keys)
    rows = keyed.select(*by, F.col(ts).cast("timestamp").alias("ts"), F.col(value).cast("double").alias("value"))
    schema = T.StructType([*key_fields, *PARAMETER_FIELDS])
    # The fits are CPU work in Python, not bytes: spread the series over the
    # session's shuffle partitions with an explicit repartition, which adaptive execution
    # does not coalesce (it would merge a small input into a single task).
    # Its hash partitioning on the series keys already satisfies the
    # grouping, so no second shuffle follows.
    spread = rows.repartition(python_slots(series), *by)
    return spread.groupBy(*by).applyInPandas(_fit_one(keys, step, min_season_cycles, max_order, most_shifts), schema)


def python_slots(df: DataFrame) -> int:
    """Tasks to spread Python work over: as many as the session shuffles into."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _psi(phi: np.ndarray, horizon: int) -> np.ndarray:
    psi = np.zeros(horizon)
    psi[0] = 1.0
    for j in range(1, horizon):
        psi[j] = sum(phi[i - 1] * psi[j - i] for i in range(1, min(j, len(phi)) + 1))
    return psi


def forecast(models: DataFrame, step: str, horizon: int, keys: Sequence[str] = (), level_z: float = Z_95) -> DataFrame:
    """``(keys..., ts, forecast, lower_bound, upper_bound)`` for ``horizon`` steps after each series' last bucket."""
    keys = _keys(keys)
    key_fields = [models.schema[k] for k in keys]
    schema = T.StructType(
        [
            *key_fields,
            T.StructField("ts", T.TimestampType()),
            T.StructField("forecast", T.DoubleType()),
            T.StructField("lower_bound", T.DoubleType()),
            T.StructField("upper_bound", T.DoubleType()),
        ]
    )
    step_delta = pd.Timedelta(days=1) if step == "day" else pd.Timedelta(hours=1)

    def run(batches):
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                phi = np.asarray(rec["ar"] if rec["ar"] is not None else [], dtype=float)
                tail = list(rec["tail"] if rec["tail"] is not None else [])
                seasonal = np.asarray(rec["seasonal"] if rec["seasonal"] is not None else [], dtype=float)
                period = int(rec["period"] or 0)
                psi = _psi(phi, horizon)
                sd = rec["sigma"] * np.sqrt(np.cumsum(psi**2))
                history = tail[:]
                start = pd.Timestamp(rec["start_ts"])
                for h in range(1, horizon + 1):
                    t = rec["last_t"] + h
                    rem = float(np.dot(phi, history[::-1][: len(phi)])) if len(phi) else 0.0
                    history.append(rem)
                    value = rec["intercept"] + rec["slope"] * t + (seasonal[t % period] if period else 0.0) + rem
                    width = level_z * sd[h - 1]
                    row = {k: rec[k] for k in keys}
                    row.update(ts=start + step_delta * t, forecast=value, lower_bound=value - width, upper_bound=value + width)
                    out.append(row)
            yield pd.DataFrame(out, columns=[f.name for f in schema.fields])

    # Round-robin the parameter rows so a large model table stored in few
    # files still forecasts on every core.
    return models.repartition(python_slots(models)).mapInPandas(run, schema)


REGULARIZE_DAILY_SQL = """
WITH d AS (
  SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS sale_date,
         SUM(CAST(ROUND(sale_price * 100) AS BIGINT) * quantity) / 100.0 AS total_revenue
  FROM live_events WHERE event_type = 'purchase' AND event_timestamp IS NOT NULL GROUP BY 1
), g AS (
  SELECT CAST(unnest(generate_series(MIN(sale_date)::TIMESTAMP, MAX(sale_date)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS sale_date
  FROM d
)
SELECT g.sale_date, COALESCE(d.total_revenue, 0) AS total_revenue FROM g LEFT JOIN d ON g.sale_date = d.sale_date
"""

REGULARIZE_HOURLY_SQL = """
WITH d AS (
  SELECT date_trunc('hour', event_timestamp AT TIME ZONE 'UTC') AS sale_hour,
         SUM(CAST(ROUND(sale_price * 100) AS BIGINT) * quantity) / 100.0 AS total_revenue
  FROM live_events WHERE event_type = 'purchase' AND event_timestamp IS NOT NULL GROUP BY 1
), g AS (SELECT unnest(generate_series(MIN(sale_hour), MAX(sale_hour), INTERVAL 1 HOUR)) AS sale_hour FROM d)
SELECT g.sale_hour AT TIME ZONE 'UTC' AS sale_hour, COALESCE(d.total_revenue, 0) AS total_revenue
FROM g LEFT JOIN d ON g.sale_hour = d.sale_hour
"""


def _decompose_sql(regular_sql: str, ts: str, period_expr: str) -> str:
    return f"""
WITH r AS ({regular_sql}),
i AS (SELECT *, ROW_NUMBER() OVER (ORDER BY {ts}) - 1 AS t FROM r),
f AS (SELECT regr_slope(total_revenue, t) AS b, regr_intercept(total_revenue, t) AS a, AVG(total_revenue) AS m,
             COUNT(*) AS n FROM i),
x AS (
  SELECT i.*, CASE WHEN f.b IS NULL THEN f.m ELSE f.a + f.b * i.t END AS trend,
         CAST(i.t % ({period_expr}) AS INTEGER) AS position
  FROM i, f
),
s AS (SELECT position, AVG(total_revenue - trend) AS seasonal FROM x GROUP BY 1)
SELECT x.{ts}, x.total_revenue, x.position, x.trend, s.seasonal, x.total_revenue - x.trend - s.seasonal AS remainder
FROM x JOIN s ON x.position = s.position
"""


DECOMPOSE_DAILY_SQL = _decompose_sql(REGULARIZE_DAILY_SQL, "sale_date", "7")
DECOMPOSE_HOURLY_SQL = _decompose_sql(
    REGULARIZE_HOURLY_SQL, "sale_hour", "CASE WHEN (SELECT n FROM f) >= 336 THEN 168 ELSE 24 END"
)
