"""Hours in which a traffic channel broke down or its events were lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.functions import event_hour

# An hour is suspicious at up to this share of its usual traffic.
LOW_SHARE = 0.5
# Standard deviations of the channel's traffic by which a run of such hours must fall short.
DEVIATIONS = 4.0
# Half of all squared deviations of a normal variable lie below this share of its variance.
MEDIAN_OF_SQUARES = 0.455


def find_traffic_outages(events: DataFrame) -> DataFrame:
    """Unbroken runs of hours in which a channel's traffic lies far below what is usual.

    Usual is the channel's median for that hour of the week, silent hours included.  A
    run is reported if it also falls short by more than the channel's usual ups and
    downs explain, so a quiet or restless channel needs a longer silence than others.  The hour in which a channel first
    appears and the log's last hour are not complete and do not count.

    Events are summed per channel and hour first; all else works on those few rows.
    """
    one_hour = F.expr("interval 1 hour")
    hourly = events.where("event_timestamp is not null").groupBy("source", event_hour().alias("hour")).agg(F.count(F.lit(1)).alias("events"))
    last = hourly.select(F.max("hour")).scalar()
    channels = hourly.where("source is not null").groupBy("source").agg((F.min("hour") + one_hour).alias("first"))
    grid = channels.where(F.col("first") < last).select("source", F.explode(F.sequence("first", last - one_hour, one_hour)).alias("hour"))
    traffic = grid.join(hourly, ["source", "hour"], "left").fillna(0, ["events"])
    same_hour = Window.partitionBy("source", F.dayofweek("hour"), F.hour("hour"))
    by_time = Window.partitionBy("source").orderBy("hour")
    usual = traffic.withColumn("usual", F.percentile("events", F.lit(0.5)).over(same_hour))
    # Variance as a multiple of the mean; 1 for visitors who come one by one, more for bursts.
    swing = F.percentile(F.pow(F.col("events") - F.col("usual"), 2) / F.nullif(F.col("usual"), F.lit(0.0)), F.lit(0.5))
    usual = usual.withColumn("swing", F.greatest(swing.over(Window.partitionBy("source")) / MEDIAN_OF_SQUARES, F.lit(1.0)))
    low = (F.col("usual") > 0) & (F.col("events") <= LOW_SHARE * F.col("usual"))
    # Hours of one run have equally many usual hours before them.
    runs = usual.withColumn("low", low).withColumn("run", F.count_if(~F.col("low")).over(by_time))
    missing = F.col("expected_events") - F.col("events")
    return (
        runs.where("low")
        .groupBy("source", "run")
        .agg(
            F.min("hour").alias("start_hour"),
            (F.max("hour") + one_hour).alias("end_hour"),
            F.sum("events").alias("events"),
            F.sum("usual").alias("expected_events"),
            F.max("swing").alias("swing"),
        )
        .where(missing >= DEVIATIONS * F.sqrt(F.col("swing") * F.col("expected_events")))
        .drop("run", "swing")
    )
