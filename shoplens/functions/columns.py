"""Column expressions for money, time buckets and ratios.

Prices carry two decimals, so money is summed as whole cents in 64-bit
integers: the sum is exact, order-independent (partial aggregates on any
number of executors give the same total) and stays inside whole-stage
codegen.  One final division by 100 gives the nearest double to the exact
decimal total.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_type(event_type: str) -> Column:
    """True for rows whose ``event_type`` is exactly ``event_type`` (case and spaces count)."""
    return F.col("event_type") == F.lit(event_type)


def cents(price: str | Column) -> Column:
    """A two-decimal price as a whole number of cents (null stays null)."""
    return F.round(_col(price) * F.lit(100)).cast("long")


def line_revenue_cents(price: str | Column = "sale_price", quantity: str | Column = "quantity") -> Column:
    """``price * quantity`` in cents; null when either factor is null."""
    return cents(price) * _col(quantity)


def cents_to_amount(total_cents: str | Column) -> Column:
    """Exact cent total back to a currency amount (nearest double)."""
    return _col(total_cents).cast("double") / F.lit(100.0)


def mean_of_cents(sum_cents: str | Column, count: str | Column) -> Column:
    """Mean price from an exact cent sum and a row count; null when the count is 0."""
    return F.try_divide(_col(sum_cents).cast("double"), _col(count) * F.lit(100.0))


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """Float division that is null for a zero or null divisor."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def event_date(ts: str | Column = "event_timestamp") -> Column:
    """UTC calendar day of a timestamp (the session zone is pinned to UTC)."""
    return F.to_date(_col(ts))


def event_hour(ts: str | Column = "event_timestamp") -> Column:
    """Start of the UTC hour of a timestamp."""
    return F.date_trunc("hour", _col(ts))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in seconds, microseconds as the fraction."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))).cast("double") / F.lit(1_000_000.0)
