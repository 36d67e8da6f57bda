"""What every job needs: UTC session, input readers and a warehouse for outputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import new_run_dir, set_checkpoint_dir, use_utc
from shoplens.sources.tables import Warehouse, read_table


@dataclass
class JobContext:
    spark: SparkSession
    data_dir: str
    warehouse: Warehouse

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def events(self) -> DataFrame:
        return self.table("live_events")

    @property
    def messages(self) -> DataFrame:
        return self.table("event_messages")

    @property
    def forecasts(self) -> DataFrame:
        return self.table("revenue_forecasts")


def job_context(spark: SparkSession, data_dir: str, name: str, warehouse_dir: str | None = None) -> JobContext:
    """Pin UTC and open the warehouse; without ``warehouse_dir`` a fresh run folder is used."""
    use_utc(spark)
    set_checkpoint_dir(spark)
    root = warehouse_dir or new_run_dir(spark, name)
    return JobContext(spark, data_dir, Warehouse(spark, root))
