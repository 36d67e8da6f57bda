"""Reading corpus tables and cutting lineage through the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import new_run_dir

# Largest row count sent to every executor as one side of a join: with the
# narrow rows used here (ids and hashes) that stays in the tens of megabytes.
BROADCAST_ROWS = 500_000
# Rows that go to a Python worker at once: their number alone says little, as texts differ in length.
BATCH_BYTES = "4m"


def _bound_batches(spark: SparkSession) -> None:
    """Send rows to Python workers a few megabytes at a time; executor and worker both hold a batch whole."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one stored table (``documents``, ``benchmark``, ``labels``)."""
    _bound_batches(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    Later steps then read files that all executors share, so a lost executor
    costs no recomputation of what came before.
    """
    spark = df.sparkSession
    _bound_batches(spark)
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(staged: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a staged narrow table for broadcast when its counted rows fit the bound.

    Above the bound the table is returned as it is and the join shuffles.
    """
    return F.broadcast(staged) if staged.count() <= max_rows else staged
