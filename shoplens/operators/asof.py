"""As-of lookup: for each probe row, the latest candidate row at or before it.

Spark has no as-of join.  A range join on ``(keys, ts)`` would pair every
probe with every earlier candidate; instead both sides are cut into time
buckets (hours by default) and scanned in order:

* inside a bucket, a running ``max(struct(ts, id, ...))`` over the rows of
  one ``(keys, bucket)`` group ordered by time, with candidates ahead of
  probes at equal times, gives each probe the latest candidate so far;
* a *carry* row per ``(keys, bucket)`` holds the best candidate of all
  earlier buckets, from a small window over one row per active bucket.

A hot key (a very active user, the best-selling product) is therefore split
into many independent hour groups instead of one giant window partition,
and nothing pairs rows with each other.  Struct ordering compares the
timestamp first and then the tie-break column, so the maximum is the latest
candidate with the greatest tie-break.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_at_or_before(
    probes: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    probe_ts: str,
    candidate_ts: str,
    match: Column,
    match_name: str = "match",
    bucket: str = "hour",
) -> DataFrame:
    """Return ``probes`` with ``match_name`` = the best candidate struct, or null.

    ``match`` is a struct expression over ``candidates`` whose first field is
    the candidate time and second the tie-break.  Probes with a null key or
    time, and candidates with a null key or time, never match.
    """
    keys = list(keys)
    valid_probe = F.col(probe_ts).isNotNull()
    for k in keys:
        valid_probe = valid_probe & F.col(k).isNotNull()
    valid_cand = F.col(candidate_ts).isNotNull()
    for k in keys:
        valid_cand = valid_cand & F.col(k).isNotNull()

    probe_cols = probes.columns
    p = probes.where(valid_probe).select(
        *probe_cols,
        F.col(probe_ts).alias("_ts"),
        F.date_trunc(bucket, F.col(probe_ts)).alias("_bucket"),
        F.lit(1).alias("_kind"),
    )
    c = candidates.where(valid_cand).select(
        *[F.col(k) for k in keys],
        F.col(candidate_ts).alias("_ts"),
        F.date_trunc(bucket, F.col(candidate_ts)).alias("_bucket"),
        F.lit(0).alias("_kind"),
        match.alias("_match"),
    )

    best_per_bucket = c.groupBy(*keys, "_bucket").agg(F.max("_match").alias("_match"), F.lit(False).alias("_probed"))
    probed_buckets = p.select(*keys, "_bucket").distinct().withColumn("_probed", F.lit(True))
    buckets = best_per_bucket.unionByName(probed_buckets, allowMissingColumns=True)
    buckets = buckets.groupBy(*keys, "_bucket").agg(F.max("_match").alias("_match"), F.max("_probed").alias("_probed"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        buckets.select(*keys, "_bucket", "_probed", F.max("_match").over(earlier).alias("_match"))
        .where(F.col("_probed") & F.col("_match").isNotNull())
        .select(*keys, "_bucket", F.lit(None).cast("timestamp").alias("_ts"), F.lit(-1).alias("_kind"), "_match")
    )

    rows = p.unionByName(c, allowMissingColumns=True).unionByName(carry, allowMissingColumns=True)
    so_far = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(F.col("_ts").asc_nulls_first(), "_kind")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matched = (
        rows.withColumn("_best", F.max("_match").over(so_far))
        .where(F.col("_kind") == 1)
        .select(*probe_cols, F.col("_best").alias(match_name))
    )
    unmatched = probes.where(~F.coalesce(valid_probe, F.lit(False))).withColumn(
        match_name, F.lit(None).cast(c.schema["_match"].dataType)
    )
    return matched.unionByName(unmatched)
