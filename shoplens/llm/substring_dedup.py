"""Remove word passages that repeat an earlier passage of the corpus.

Every window of ``width`` words must be compared with all equal windows.  The
smallest hash of three words in a window (its minimiser) decides which bucket
compares it: equal windows share it, and so do most neighbours, which therefore
travel together as one packed string.  A bucket sorts its windows and marks all
but the earliest.

Map tasks first compare the windows of their own block of texts.  Only a block's
earliest copies travel, so a passage that a third of all documents hold arrives
once per block and not once per document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.wordhash import WHITESPACE, Texts, hash_words, mix, text_blocks, windows, word_table

MINIMISER = 3
SECOND_BASE = 0xC2B2AE3D27D4EB4F
# Buckets of one shuffle partition are handled one after another.
BUCKETS_PER_PARTITION = 8

_TABLE = word_table(WHITESPACE, lower=False)
_SPANS = "doc_id long, start long, end long"


def _minimiser_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """Word place of the smallest ``MINIMISER``-gram in every window of ``width`` words."""
    grams = windows(hashes, MINIMISER)
    span = width - MINIMISER + 1
    bits = np.uint64(max(1, len(grams)).bit_length())
    low = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    reach = 1
    while reach < span:
        step = min(reach, span - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    return (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def _runs(places: np.ndarray, *labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of every run of consecutive places with equal labels."""
    new = np.ones(len(places), bool)
    if len(places):
        new[1:] = places[1:] != places[:-1] + 1
        for label in labels:
            new[1:] |= label[1:] != label[:-1]
    first = np.flatnonzero(new)
    return first, np.append(first[1:], len(places))[: len(first)] - 1


def _repeats(hashes: np.ndarray, check: np.ndarray) -> np.ndarray:
    """Mark every window but the first of its kind; ``check`` is a second hash of the same windows."""
    order = np.argsort(hashes, kind="stable")
    again = np.zeros(len(hashes), bool)
    again[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (check[order[1:]] == check[order[:-1]])
    return again


def _ranges(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for each count, one after another."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _compress(data: bytes) -> bytes:
    return pa.Codec("zstd", 1).compress(data, asbytes=True)


def _pack_block(texts: Texts, width: int, buckets: int) -> Iterator[dict]:
    """Packed runs of windows for the buckets, and a row without words for spans known to repeat."""
    ids = texts.ids.to_numpy(zero_copy_only=False).astype(np.int64)
    hashes, starts, ends, bounds = hash_words(texts, _TABLE)
    if len(hashes) < width:
        return
    # Windows in order of (doc_id, place), so that the first of equal ones is the earliest.
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    by_id = np.argsort(ids, kind="stable")
    doc = np.repeat(by_id, counts[by_id])
    place = _ranges(counts[by_id]) + bounds[doc]
    again = _repeats(windows(hashes, width)[place], windows(hashes, width, SECOND_BASE)[place])

    known, known_doc = place[again], doc[again]
    first, last = _runs(known, known_doc)
    begin = bounds[known_doc[first]]
    if len(first):
        yield {
            "bucket": int(mix(ids[:1].astype(np.uint64))[0] % np.uint64(buckets)),
            "docs": ids[known_doc[first]].tobytes(),
            "starts": (known[first] - begin).tobytes(),
            "counts": (known[last] - begin + width).tobytes(),
            "words": None,
            "size": 0,
            "runs": len(first),
        }

    place, doc = place[~again], doc[~again]
    low = _minimiser_places(hashes, width)[place]
    first, last = _runs(place, doc, low)
    # The minimiser's own words choose the bucket, wherever it lies.
    bucket = (mix(windows(hashes, MINIMISER)[low[first]]) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    first, last, bucket = first[order], last[order], bucket[order]
    data = texts.data.tobytes()
    packed = [data[a:b] for a, b in zip(starts[place[first]].tolist(), ends[place[last] + width - 1].tolist())]
    edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=buckets))
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        words = b" ".join(packed[a:b])
        where = first[a:b]
        yield {
            "bucket": int(bucket[a]),
            "docs": _compress(ids[doc[where]].tobytes()),
            "starts": _compress((place[where] - bounds[doc[where]]).tobytes()),
            "counts": _compress((last[a:b] - where + 1).tobytes()),
            "words": _compress(words),
            "size": len(words),
            "runs": b - a,
        }


_PACKED_SCHEMA = pa.schema(
    [("bucket", pa.int32()), ("docs", pa.binary()), ("starts", pa.binary()), ("counts", pa.binary()),
     ("words", pa.binary()), ("size", pa.int64()), ("runs", pa.int64())]
)
_PACKED = "bucket int, docs binary, starts binary, counts binary, words binary, size long, runs long"
_SPAN_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])


def _spans(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(docs), pa.array(starts), pa.array(ends)], schema=_SPAN_SCHEMA)


def _compare_bucket(rows: list[dict], width: int) -> pa.RecordBatch:
    """Spans of all windows in a bucket but the earliest of each kind."""

    def read(name: str) -> np.ndarray:
        codec = pa.Codec("zstd")
        return np.concatenate(
            [np.frombuffer(codec.decompress(r[name], 8 * r["runs"], asbytes=True), np.int64) for r in rows]
        )

    docs, starts, counts = read("docs"), read("starts"), read("counts")
    codec = pa.Codec("zstd")
    data = b" ".join(codec.decompress(r["words"], r["size"], asbytes=True) for r in rows)
    texts = Texts(None, np.frombuffer(data, np.uint8), np.array([0, len(data)]))
    hashes = hash_words(texts, _TABLE)[0]
    sizes = counts + width - 1
    begin = np.cumsum(sizes) - sizes
    order = np.lexsort((starts, docs))
    counts, begin = counts[order], begin[order]
    step = _ranges(counts)
    place = np.repeat(begin, counts) + step
    again = np.flatnonzero(_repeats(windows(hashes, width)[place], windows(hashes, width, SECOND_BASE)[place]))
    run = np.repeat(order, counts)[again]
    first, last = _runs(again, run)
    run = run[first]
    return _spans(docs[run], starts[run] + step[again[first]], starts[run] + step[again[last]] + width)


def repeated_spans(documents: DataFrame, width: int) -> DataFrame:
    """Word spans ``doc_id, start, end`` covered by windows that also start earlier in the corpus."""
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = partitions * BUCKETS_PER_PARTITION

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_blocks(batches):
            if rows := list(_pack_block(texts, width, buckets)):
                yield pa.RecordBatch.from_pylist(rows, schema=_PACKED_SCHEMA)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if row["words"] is None:
                    yield _spans(*(np.frombuffer(row[c], np.int64) for c in ("docs", "starts", "counts")))
                    continue
                if waiting and waiting[0]["bucket"] != row["bucket"]:
                    yield _compare_bucket(waiting, width)
                    waiting = []
                waiting.append(row)
        if waiting:
            yield _compare_bucket(waiting, width)

    return (
        documents.where("doc_id is not null")
        .select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(pack, _PACKED)
        .repartition(partitions, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(compare, _SPANS)
    )


def _cut(text: str | None, starts: list[int], ends: list[int]) -> tuple[int, int, str]:
    words = (text or "").encode().split()  # bytes split at ASCII white space only
    if not starts:
        return len(words), 0, b" ".join(words).decode()
    keep = np.ones(len(words), bool)
    for start, end in zip(starts, ends):
        keep[start:end] = False
    return len(words), len(words) - int(keep.sum()), b" ".join(compress(words, keep.tolist())).decode()


def remove_repeated_passages(documents: DataFrame, width: int = 20) -> DataFrame:
    """Each document without the words of passages that occur earlier.

    A word goes when one of the ``width``-word windows over it also starts
    earlier: in a document of smaller ``doc_id``, or further up in its own.
    Windows are judged on the texts as given.  Words are cut at ASCII white
    space and compared as they are.

    Returns ``doc_id, n_words, n_removed, text``; the kept words are joined by
    one space.  A null text has no words and becomes empty.  A row without
    ``doc_id`` is left whole.  Rows repeating a ``doc_id`` count as one document
    said twice: each loses what repeats in any of them.
    """
    spans = repeated_spans(documents, width).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, starts, ends = (c.to_pylist() for c in batch.columns)
            rows = [_cut(*row) for row in zip(texts, starts, ends)]
            n_words, n_removed, kept = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch(
                [pa.array(ids, pa.int64()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", "text"],
            )

    return (
        documents.select(F.col("doc_id").cast("long"), "text")
        .join(spans, "doc_id", "left")
        .select("doc_id", "text", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"))
        .mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")
    )
