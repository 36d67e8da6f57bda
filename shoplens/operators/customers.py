"""What brings customers in and how many come back: channel attribution and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.functions import cents_to_amount, event_date, is_type, line_revenue_cents, safe_divide
from shoplens.schemas import PURCHASE


def channel_attribution(events: DataFrame) -> DataFrame:
    """Purchase revenue per traffic channel, credited to the visits that led to it.

    A visit is one user's session.  A purchase is credited to its user's visits that
    started by then: in full to the first one, in full to the last one, and in equal
    shares to all.  Without such a visit the null channel gets it.

    Purchases are never joined with visits.  Along a user's timeline, the number of
    visits so far gives the share of a purchase, and the shares of all purchases
    from a visit on are that visit's credit.
    """
    known = events.where("user_id is not null and event_timestamp is not null")
    visits = (
        known.where("session_id is not null")
        .groupBy("user_id", "session_id")
        .agg(F.min("event_timestamp").alias("at"), F.min("source").alias("source"))
        .select("user_id", "at", F.lit(0).alias("kind"), "session_id", "source", F.lit(0).cast("long").alias("cents"))
    )
    purchases = (
        known.where(is_type(PURCHASE))
        .groupBy("user_id", F.col("event_timestamp").alias("at"))
        .agg(F.coalesce(F.sum(line_revenue_cents()), F.lit(0)).alias("cents"))
        .select("user_id", "at", F.lit(1).alias("kind"), F.lit(None).cast("string").alias("session_id"),
                F.lit(None).cast("string").alias("source"), "cents")
    )
    order = ["at", "kind", "session_id"]
    is_visit = F.col("kind") == 0
    # A struct keeps a visit without a channel apart from no visit at all.
    channel = F.when(is_visit, F.struct("source"))
    so_far = Window.partitionBy("user_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    from_here = Window.partitionBy("user_id").orderBy(*[F.desc(c) for c in order]).rowsBetween(Window.unboundedPreceding, 0)
    timeline = visits.unionByName(purchases).select(
        "*",
        F.count_if(is_visit).over(so_far).alias("visits"),
        F.first(channel, ignorenulls=True).over(so_far).alias("first"),
        F.last(channel, ignorenulls=True).over(so_far).alias("last"),
    )
    share = F.when(~is_visit & (F.col("visits") > 0), F.col("cents") / F.col("visits"))
    timeline = timeline.withColumn("credit", F.coalesce(F.sum(share).over(from_here), F.lit(0.0)))

    def row(source, visits=0, first=0, last=0, shared=0.0):
        amounts = [F.lit(x) if isinstance(x, (int, float)) else x for x in (visits, first, last, shared)]
        types = ("long", "long", "long", "double")
        names = ("visits", "first_cents", "last_cents", "shared_cents")
        return F.struct(source.alias("source"), *(a.cast(t).alias(n) for a, t, n in zip(amounts, types, names)))

    cents, nobody = F.col("cents"), F.lit(None).cast("string")
    credited = F.when(is_visit, F.array(row(F.col("source"), visits=1, shared=F.col("credit")))).otherwise(
        F.array(
            row(F.col("first.source"), first=cents),
            row(F.col("last.source"), last=cents),
            row(nobody, shared=F.when(F.col("visits") == 0, cents).otherwise(0)),
        )
    )
    # Purchases reach the null channel's row only with something to credit there.
    totals = timeline.select("kind", F.col("visits").alias("seen"), F.inline(credited)).where(
        "kind = 0 or seen = 0 or source is not null or first_cents != 0 or last_cents != 0 or shared_cents != 0"
    )
    return totals.groupBy("source").agg(
        F.sum("visits").alias("visits"),
        cents_to_amount(F.sum("first_cents")).alias("first_visit_revenue"),
        cents_to_amount(F.sum("last_cents")).alias("last_visit_revenue"),
        cents_to_amount(F.sum("shared_cents")).alias("shared_revenue"),
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Per week of first purchase, customers who buy again in each later week and what they have spent.

    Every cohort has a row for each week up to the newest purchase week, quiet weeks
    included.  Weeks start on Monday, UTC.
    """
    week = F.to_date(F.date_trunc("week", event_date()))
    weekly = (
        events.where(is_type(PURCHASE) & F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
        .groupBy("user_id", week.alias("week"))
        .agg(F.coalesce(F.sum(line_revenue_cents()), F.lit(0)).alias("cents"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    cells = weekly.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active"), F.sum("cents").alias("cents"))
    # From here on there is one row per pair of weeks at most.
    newest = F.max("week").over(Window.partitionBy())
    grid = cells.withColumn("newest", newest).where("week = cohort_week").select(
        "cohort_week",
        F.col("active").alias("customers"),
        F.explode(F.sequence("cohort_week", "newest", F.expr("interval 7 days"))).alias("week"),
    )
    so_far = Window.partitionBy("cohort_week").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    active, cents = (F.coalesce(c, F.lit(0)) for c in ("active", "cents"))
    return grid.join(cells, ["cohort_week", "week"], "left").select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("long").alias("weeks_since"),
        "customers",
        active.alias("active_customers"),
        safe_divide(active, "customers").alias("retention_rate"),
        cents_to_amount(cents).alias("revenue"),
        cents_to_amount(F.sum(cents).over(so_far)).alias("revenue_to_date"),
    )


COHORT_RETENTION_SQL = """
WITH p AS (
  SELECT user_id, CAST(date_trunc('week', event_timestamp AT TIME ZONE 'UTC') AS DATE) AS week,
    CAST(ROUND(sale_price * 100) AS BIGINT) * quantity AS cents
  FROM live_events WHERE event_type = 'purchase' AND user_id IS NOT NULL AND event_timestamp IS NOT NULL
), f AS (SELECT user_id, MIN(week) AS cohort_week FROM p GROUP BY 1),
s AS (SELECT cohort_week, COUNT(*) AS customers FROM f GROUP BY 1),
g AS (
  SELECT s.*, CAST(unnest(generate_series(cohort_week::TIMESTAMP, (SELECT MAX(week) FROM p)::TIMESTAMP, INTERVAL 7 DAY)) AS DATE) AS week
  FROM s
), c AS (
  SELECT cohort_week, week, COUNT(DISTINCT user_id) AS active, SUM(COALESCE(cents, 0)) AS cents
  FROM p JOIN f USING (user_id) GROUP BY 1, 2
)
SELECT g.cohort_week, (g.week - g.cohort_week) // 7 AS weeks_since, g.customers, COALESCE(c.active, 0) AS active_customers,
  COALESCE(c.active, 0) / g.customers AS retention_rate, COALESCE(c.cents, 0) / 100.0 AS revenue,
  SUM(COALESCE(c.cents, 0)) OVER (PARTITION BY g.cohort_week ORDER BY g.week) / 100.0 AS revenue_to_date
FROM g LEFT JOIN c ON g.cohort_week = c.cohort_week AND g.week = c.week
"""

CHANNEL_ATTRIBUTION_SQL = """
WITH e AS (SELECT *, row_number() OVER () AS id FROM live_events WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL),
v AS (SELECT user_id, session_id, MIN(event_timestamp) AS at, MIN(source) AS source FROM e WHERE session_id IS NOT NULL GROUP BY 1, 2),
p AS (
  SELECT id, user_id, event_timestamp AS at, COALESCE(CAST(ROUND(sale_price * 100) AS BIGINT) * quantity, 0) AS cents
  FROM e WHERE event_type = 'purchase'
), j AS (
  SELECT p.id, p.cents, v.source, COUNT(v.at) OVER w AS n,
    ROW_NUMBER() OVER (PARTITION BY p.id ORDER BY v.at, v.session_id) AS up,
    ROW_NUMBER() OVER (PARTITION BY p.id ORDER BY v.at DESC, v.session_id DESC) AS down
  FROM p LEFT JOIN v ON v.user_id = p.user_id AND v.at <= p.at WINDOW w AS (PARTITION BY p.id)
), a AS (
  SELECT source, 0 AS visits, CASE WHEN up = 1 THEN cents ELSE 0 END AS f, CASE WHEN down = 1 THEN cents ELSE 0 END AS l,
    cents / GREATEST(n, 1) AS s FROM j
  UNION ALL SELECT source, 1, 0, 0, 0 FROM v
)
SELECT source, CAST(SUM(visits) AS BIGINT) AS visits, SUM(f) / 100.0 AS first_visit_revenue,
  SUM(l) / 100.0 AS last_visit_revenue, SUM(s) / 100.0 AS shared_revenue
FROM a GROUP BY 1
"""
