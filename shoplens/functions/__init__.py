"""Column expressions and small DataFrame helpers shared by the operators."""

from shoplens.functions.columns import (
    cents,
    cents_to_amount,
    event_date,
    event_hour,
    is_type,
    line_revenue_cents,
    mean_of_cents,
    safe_divide,
    seconds_between,
)
from shoplens.functions.lookup import catalog_attributes, catalog_ids

__all__ = [
    "cents",
    "cents_to_amount",
    "event_date",
    "event_hour",
    "is_type",
    "line_revenue_cents",
    "mean_of_cents",
    "safe_divide",
    "seconds_between",
    "catalog_attributes",
    "catalog_ids",
]
