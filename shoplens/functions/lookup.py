"""Catalog lookups that tolerate a dirty catalog.

The catalog may list one product id several times, sometimes with different
names or prices.  Analyses that attach a catalog attribute to events take
the value only when all rows of the id agree on one non-null value; any
conflict yields null rather than an arbitrary pick.  The lookup is one row
per distinct id, so joining it after events are aggregated per product keeps
the join free of the hot-product skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def catalog_attributes(products: DataFrame, *columns: str) -> DataFrame:
    """One row per non-null ``product_id`` with each column's single agreed value, else null.

    ``min == max`` over the non-null values means exactly one distinct value,
    which avoids a distinct aggregation (and its extra shuffle) per column.
    """
    aggs = []
    for c in columns:
        aggs.append(F.when(F.min(c) == F.max(c), F.min(c)).alias(c))
    return products.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(*aggs)


def catalog_ids(products: DataFrame) -> DataFrame:
    """The distinct non-null catalog product ids."""
    return products.where(F.col("product_id").isNotNull()).select("product_id").distinct()
