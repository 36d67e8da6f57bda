"""Forecast who buys in the next 30 days, and for how much.

The model looks back from a moment at what each shopper did in the weeks before.  It
learns from moments whose following 30 days are known, and then looks back from the
end of the log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import is_type, line_revenue_cents, safe_divide
from shoplens.schemas import EVENT_COLUMNS, PURCHASE

HORIZON = 30
# The weeks before a moment that its features describe, as days back.
SPANS = ((0, 7), (7, 14), (14, 30), (30, 60))
# Moments to learn from, as days before the end of the log.
MOMENTS = (30, 37, 44)
# Buying months with the shop's mean spending that are added to a shopper's own.
PRIOR_MONTHS = 1.0


def _shopper_days(events: DataFrame) -> DataFrame:
    """Per shopper and day back from the log's end (0 is the last 24 hours): whether they bought, and for how much."""
    last = events.select(F.max("event_timestamp")).scalar()
    day = F.floor((F.unix_micros(last) - F.unix_micros("event_timestamp")) / 86_400_000_000).cast("int")
    return (
        events.where("user_id is not null")
        .select(*EVENT_COLUMNS)
        .distinct()
        .groupBy("user_id", day.alias("back"))
        .agg(
            F.count_if(is_type(PURCHASE)).alias("purchases"),
            F.greatest(F.coalesce(F.sum(F.when(is_type(PURCHASE), line_revenue_cents())), F.lit(0)), F.lit(0)).alias("cents"),
        )
    )


def _seen_from(days: DataFrame, moments: tuple[int, ...]) -> DataFrame:
    """One row per moment and shopper seen by then: features before it, and purchases in the 30 days after it."""
    since = F.col("back") - F.col("moment")
    ahead = (since < 0) & (since >= -HORIZON)
    bought = F.col("purchases") > 0

    def within(start: int, end: int) -> Column:
        return (since >= start) & (since < end)

    buying_days = [F.log1p(F.count_if(bought & within(*span)).cast("double")).alias(f"bought_{span[0]}") for span in SPANS]
    visits = [F.log1p(F.count_if(within(*span)).cast("double")).alias(f"seen_{span[0]}") for span in SPANS]
    months = [F.max((bought & within(s, s + HORIZON)).cast("int")) for s in (0, HORIZON)]
    return (
        days.select("*", F.explode(F.array(*map(F.lit, moments))).alias("moment"))
        .groupBy("moment", "user_id")
        .agg(
            *buying_days,
            *visits,
            (months[0] + months[1]).alias("months"),
            F.coalesce(F.sum(F.when(within(0, 2 * HORIZON), F.col("cents"))), F.lit(0)).alias("spent"),
            F.max((ahead & bought).cast("int")).alias("label"),
            F.coalesce(F.sum(F.when(ahead, F.col("cents"))), F.lit(0)).alias("spends"),
            F.coalesce(F.bool_or((since >= 0) | F.col("back").isNull()), F.lit(False)).alias("known"),
        )
        .where("known")
    )


def _spending(mean: float) -> Column:
    """What a shopper spends in a month in which they buy: their own mean, drawn towards the shop's."""
    return (F.col("spent") + PRIOR_MONTHS * mean) / (F.col("months") + PRIOR_MONTHS)


def customer_value_forecast(events: DataFrame, stage: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Chance of a purchase and expected revenue in the next 30 days, per shopper.

    A logistic model of how often a shopper bought and came by in recent weeks gives the
    chance.  Revenue is that chance times the shopper's spending in months in which they
    bought, scaled so that the totals of the moments learned from come out right.
    Shoppers without any event time are kept, as ones who did nothing lately.  In a shop
    where nobody, or everybody, bought in those 30 days, that share is everyone's chance.
    """
    days = stage(_shopper_days(events), "shopper-days")
    past = stage(_seen_from(days, MOMENTS), "past-moments")
    now = _seen_from(days, (0,))
    buyers, shoppers, spent = past.agg(F.sum("label"), F.count(F.lit(1)), F.sum("spends")).first()
    mean = float(spent) / buyers if buyers else 0.0
    if not buyers or buyers == shoppers:
        chance = F.lit(float(buyers or 0) / (shoppers or 1))
        return now.select("user_id", chance.alias("buy_probability"), (chance * _spending(mean) / 100).alias("expected_revenue"))
    features = [c for c in past.columns if c.startswith(("bought_", "seen_"))]
    learned = Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"), LogisticRegression(regParam=1e-4)]).fit(past)

    def forecast(seen: DataFrame) -> DataFrame:
        chance = vector_to_array("probability")[1]
        return learned.transform(seen).select("*", chance.alias("buy_probability"), (chance * _spending(mean)).alias("cents"))

    scale = forecast(past).agg(safe_divide(F.sum("spends"), F.sum("cents"))).first()[0] or 0.0
    return forecast(now).select("user_id", "buy_probability", (F.col("cents") * scale / 100).alias("expected_revenue"))
