import pyarrow as pa

from shoplens.llm.storage import stage


def test_long_texts_reach_workers_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], names=["size"])

    texts = stage(spark.range(0, 100, 1, 1).selectExpr("id as doc_id", "repeat('word ', 40000) as text"), "texts")
    found = [r.size for r in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 20_000_000 and max(found) < 8_000_000
