"""Stored tables: the input folder and a warehouse of derived tables.

Inputs are Parquet files named after their table (``products.parquet``,
``live_events.parquet``, ...) inside one folder.  They are always read
against the fixed schemas and selected into canonical column order, so a
projection downstream prunes the scan to the columns a job needs.

Derived tables live under a warehouse root.  A table that is replaced gets a new
version folder each time, and counts as replaced once an empty marker file names
that folder.  Until then, and if the write fails, readers see the version before.
Earlier versions stay for whoever still reads them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.schemas import EVENT_COLUMNS, EVENT_SCHEMA, FORECAST_SCHEMA, MESSAGE_SCHEMA, PRODUCT_SCHEMA

_SCHEMAS = {
    "products": PRODUCT_SCHEMA,
    "live_events": EVENT_SCHEMA,
    "event_messages": MESSAGE_SCHEMA,
    "revenue_forecasts": FORECAST_SCHEMA,
}


# The UTC day an event table is partitioned by.
EVENT_DATE = "event_date"


def table_path(data_dir: str, name: str) -> str:
    """Path of a stored input table inside the input folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one stored input table against its fixed schema."""
    schema = _SCHEMAS[name]
    df = spark.read.parquet(table_path(data_dir, name))
    columns = [F.col(f.name).cast(f.dataType) for f in schema.fields]
    if name == "live_events" and EVENT_DATE in df.columns:
        # An event log stored by UTC day keeps its partition column, so
        # filters on the day prune files.
        columns.append(F.col(EVENT_DATE))
    return df.select(*columns)


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored catalog."""
    return read_table(spark, data_dir, "products")


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored event log."""
    return read_table(spark, data_dir, "live_events")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored event-bus messages."""
    return read_table(spark, data_dir, "event_messages")


def read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored revenue forecasts."""
    return read_table(spark, data_dir, "revenue_forecasts")


def _located(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at a path."""
    fs, hadoop_path = _located(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a stored table is a folder of files rather than one file."""
    fs, hadoop_path = _located(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def _names_in(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, none if it is missing."""
    fs, hadoop_path = _located(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []


def _create(spark: SparkSession, path: str, text: str = "") -> None:
    fs, hadoop_path = _located(spark, path)
    out = fs.create(hadoop_path, False)
    out.write(bytearray(text.encode()))
    out.close()


def replace_file(spark: SparkSession, folder: str, ending: str, path: str) -> None:
    """Move the one file of ``folder`` with that ending to ``path`` and remove the folder, which the caller has just written."""
    fs, hadoop_folder = _located(spark, folder)
    (name,) = [n for n in _names_in(spark, folder) if n.endswith(ending)]
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    options[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    target = fs.makeQualified(hadoop.Path(path))
    files = hadoop.FileContext.getFileContext(target.toUri(), spark._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(hadoop.Path(f"{folder}/{name}")), target, options)
    fs.delete(hadoop_folder, True)


class Warehouse:
    """Derived tables stored as Parquet folders under one root path."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._run = uuid.uuid4().hex[:8]
        self._staged = 0

    def path(self, name: str) -> str:
        """Folder of a table that only ever grows."""
        return f"{self.root}/{name}"

    def _version(self, name: str) -> str | None:
        """Folder of the newest complete version of a replaced table."""
        versions = _names_in(self.spark, f"{self.root}/_versions/{name}/_complete")
        return f"{self.root}/_versions/{name}/{max(versions)}" if versions else None

    def exists(self, name: str) -> bool:
        return self._version(name) is not None or is_stored(self.spark, self.path(name))

    def read(self, name: str, schema: T.StructType | str | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self._version(name) or self.path(name))

    def note(self, name: str) -> str:
        """What the newest version's writer noted beside it."""
        version = self._version(name)
        if version is None or not is_stored(self.spark, f"{version}/_note"):
            return ""
        fs, hadoop_path = _located(self.spark, f"{version}/_note")
        file = fs.open(hadoop_path)
        try:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8")
        finally:
            file.close()

    def write_full(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        one_file_per_partition: bool = False,
        note: str = "",
    ) -> DataFrame:
        """Replace a table entirely and return the stored rows.

        ``df`` may read the table itself.  ``note`` is stored with the new version
        and becomes current together with it.  ``one_file_per_partition`` suits
        small tables partitioned by a coarse bucket (revenue per day or hour):
        rows are first shuffled by the partition columns so each storage partition
        gets one file instead of one per task.  Large tables keep the tasks' own
        files.
        """
        if partition_by and one_file_per_partition:
            df = df.repartition(*partition_by)
        folder = f"{self.root}/_versions/{name}"
        number = 1 + max((int(v.split("-")[0]) for v in _names_in(self.spark, f"{folder}/_complete")), default=0)
        version = f"{number:012d}-{uuid.uuid4().hex}"
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{folder}/{version}")
        if note:
            _create(self.spark, f"{folder}/{version}/_note", note)
        _create(self.spark, f"{folder}/_complete/{version}")
        return self.read(name, df.schema if not partition_by else None)

    def mark(self, kind: str, name: str) -> None:
        """Record that a step is done, once and for all."""
        if name not in self.marks(kind):
            _create(self.spark, f"{self.root}/_marks/{kind}/{name}")

    def marks(self, kind: str) -> list[str]:
        """Steps of a kind that are done."""
        return _names_in(self.spark, f"{self.root}/_marks/{kind}")

    def append(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize ``df`` under the warehouse's staging area and read it back.

        Cuts the lineage: later reads scan the staged files instead of
        recomputing the plan, and a lost executor costs no recomputation.
        """
        self._staged += 1
        path = f"{self.root}/_staging/{name}-{self._run}-{self._staged}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def upsert(
        self,
        updates: DataFrame,
        name: str,
        key: Sequence[str],
        partition_col: str,
        schema: T.StructType,
        note: str = "",
        replaced: DataFrame | None = None,
    ) -> DataFrame:
        """Replace rows whose ``key`` appears in ``updates`` and insert the rest.

        ``replaced`` holds further keys whose rows go, with or without an update.

        Writes a new version of the table, so it suits tables of moderate size, such
        as one row per day or hour.  Keys compare null-safely, so a null bucket is
        a key like any other.  ``updates`` is used more than once: stage it first
        if it is costly.
        """
        merged = updates.select(*schema.names)
        if self.exists(name):
            kept = self.read(name, schema)
            keys = updates.select(*key)
            if replaced is not None:
                keys = keys.unionByName(replaced.select(*key))
            keys = keys.distinct()
            same = reduce(and_, (kept[k].eqNullSafe(keys[k]) for k in key))
            merged = kept.join(keys, same, "left_anti").select(*schema.names).unionByName(merged)
        self.write_full(merged, name, [partition_col], one_file_per_partition=True, note=note)
        return self.read(name, schema)


def event_table_columns(df: DataFrame) -> DataFrame:
    """The 11 event columns in canonical order."""
    return df.select(*EVENT_COLUMNS)
