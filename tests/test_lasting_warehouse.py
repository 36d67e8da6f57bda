"""Tables that are replaced, refreshed and caught up again and again in one warehouse."""

import pytest
from pyspark.sql import functions as F

from shoplens.operators.revenue import daily_revenue
from shoplens.plans import models
from shoplens.session import new_run_dir
from shoplens.sources import tables
from shoplens.sources.tables import Warehouse


@pytest.fixture
def warehouse_dir(spark):
    return new_run_dir(spark, "lasting")


def test_failed_write_leaves_the_table(spark, warehouse_dir, monkeypatch):
    warehouse = Warehouse(spark, warehouse_dir)
    assert not warehouse.exists("t")
    assert warehouse.write_full(spark.range(5), "t", note="first").count() == 5
    with pytest.raises(Exception):
        warehouse.write_full(spark.range(9).select(F.raise_error(F.lit("made to fail")).alias("id")), "t")
    with monkeypatch.context() as m:  # stopped right before the switch
        m.setattr(tables, "_create", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            warehouse.upsert(spark.range(2, 3).withColumn("part", F.lit(1)), "t", ["id"], "part", spark.range(1).withColumn("part", F.lit(1)).schema)
    assert (warehouse.read("t").count(), warehouse.note("t")) == (5, "first")
    assert warehouse.write_full(warehouse.read("t").where("id < 2"), "t").count() == 2
    assert warehouse.note("t") == ""


def want_daily(ctx):
    """Daily revenue over the stored log and all ingested events, straight from the definition."""
    return sorted(map(tuple, daily_revenue(models.all_events(ctx)).collect()), key=str)


def stored_daily(ctx):
    return sorted(map(tuple, models.read_daily(ctx).collect()), key=str)
