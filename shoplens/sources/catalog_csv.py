"""The product catalog as a UTF-8 CSV file with a header.

Fields that hold a comma, a double quote or a line break are quoted, with
inner quotes doubled; nulls are empty fields; booleans are spelled ``True``
and ``False``; leading and trailing spaces are kept.  Types are never
inferred: the fixed catalog schema is applied on read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.schemas import PRODUCT_COLUMNS, PRODUCT_SCHEMA
from shoplens.sources.tables import replace_file

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# An unquoted empty field is null and a quoted "" is the empty string.  The
# reader's null marker is set to NUL so the empty string is not mistaken for it.
_READ_NULL_MARKER = "\u0000"


def read_products_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load catalog CSV against the fixed schema; a missing path raises before anything is written."""
    return (
        spark.read.schema(PRODUCT_SCHEMA)
        .options(**_CSV_OPTIONS)
        .option("nullValue", _READ_NULL_MARKER)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")  # the header must name the columns in order
        .csv(path)
    )


def write_products_csv(products: DataFrame, path: str) -> None:
    """Write the catalog as one CSV file at ``path``, with a header and every row.

    A single file is by nature written by one task; the catalog is one row
    per product, orders of magnitude below the event log.  Spark writes into a
    folder beside ``path``, and the finished file then takes the place of an earlier one.
    """
    in_stock = F.when(F.col("in_stock"), F.lit("True")).when(~F.col("in_stock"), F.lit("False"))
    rows = products.select(*[in_stock.alias(c) if c == "in_stock" else F.col(c) for c in PRODUCT_COLUMNS])
    folder = f"{path}.parts-{uuid.uuid4().hex}"
    # Without its one partition an empty catalog would have no file and no header.
    rows.repartition(1).write.options(**_CSV_OPTIONS).csv(folder)
    replace_file(products.sparkSession, folder, ".csv", path)
