import os
import tempfile

import pytest
from pyspark.sql import functions as F
from shoplens.schemas import EVENT_COLUMNS, PRODUCT_COLUMNS, PRODUCT_SCHEMA
from shoplens.sources.catalog_csv import read_products_csv, write_products_csv
from shoplens.sources.events_json import encode_events
from shoplens.sources.tables import read_events, read_products


def _same_multiset(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_catalog_csv_round_trip_keeps_every_value(spark, odd):
    products = read_products(spark, odd)
    # Made-up catalog rows for the test: quotes, commas, a line break, padding, empty and null fields.
    odd_rows = spark.createDataFrame(
        [
            ("SKU-PC -0001EEF", '  Pad, "Pro"\nEdition ', "PC Parts & Cooling ", 52.74, 4.0, 10, True),
            ("SKU-PC -0001EEF", "", None, None, None, None, False),
            (None, "Kōrin Ünïcode", "Phones", 0.0, 2.5, 0, None),
        ],
        PRODUCT_SCHEMA,
    )
    catalog = products.unionByName(odd_rows)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "catalog")
    write_products_csv(catalog, path)
    with open(path, encoding="utf-8") as fh:
        assert fh.readline().rstrip("\n") == ",".join(PRODUCT_COLUMNS)
        body = fh.read()
    assert "True" in body and "true" not in body.replace("True", "")
    write_products_csv(catalog.limit(0), path)
    assert read_products_csv(spark, path).count() == 0
    write_products_csv(catalog, path)
    _same_multiset(read_products_csv(spark, path), catalog)
    assert [f for f in os.listdir(os.path.dirname(path)) if not f.startswith(".")] == ["catalog"]


def test_encoded_messages_decode_back(spark, odd):
    from shoplens.sources.messages import decode_messages

    encoded = encode_events(read_events(spark, odd))
    assert encoded.count() == read_events(spark, odd).count()
    decoded = decode_messages(
        encoded.select(F.col("event_id").alias("message_id"), F.current_timestamp().alias("publish_time"), F.col("value").alias("data"))
    )
    assert decoded.where(F.col("reason").isNotNull()).count() == 0
    _same_multiset(decoded.select(*EVENT_COLUMNS), read_events(spark, odd))
    sample = encoded.where(F.col("value").contains("event_timestamp")).first().value
    assert "+00:00" in sample
