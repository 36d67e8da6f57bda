"""Rank all documents for each of a set of queries by the terms they share.

Tasks turn documents into index segments: for every query term, the documents that
hold it and how often.  Document counts and lengths are then summed over the
segments, and each segment is searched for all queries.

A query's terms fall into two kinds.  Documents in *short* lists are scored term by
term into accumulators.  The accumulators then act as one more list, with a
known highest score per stretch of documents, when the *long* lists are read
document by document: a stretch is skipped if the bounds of all its lists together
cannot reach the best documents found so far.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.llm.storage import stage
from shoplens.llm.wordhash import Texts, hash_words, text_blocks, word_table

# Everything in ASCII but digits and letters separates terms.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
# Postings of one segment, distinct terms of the queries that are searched together.
SEGMENT_POSTINGS = 1_000_000
BLOCK_TERMS = 1_000_000
# A list is long when it holds more than this share of a segment's documents.
LONG_SHARE = 1 / 16
# Documents of one stretch, and stretches read before the bounds are looked at again.
STRETCH = 64
STRETCHES = 64

_TABLE = word_table(SEPARATORS, lower=True)
_SEGMENTS = (
    "documents long, terms_total long, terms array<int>, counts array<int>, "
    "doc_ids binary, lengths binary, docs binary, freqs binary"
)


def _terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    hashes, _, _, bounds = hash_words(texts, _TABLE)
    return hashes, np.diff(bounds)


def _query_terms(queries: DataFrame) -> DataFrame:
    """Per query its distinct terms, as hashes, and how often each occurs."""

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_blocks(batches):
            hashes, lengths = _terms(texts)
            found = [np.unique(part, return_counts=True) for part in np.split(hashes, np.cumsum(lengths)[:-1])]
            terms = pa.array([t.view(np.int64) for t, _ in found], pa.list_(pa.int64()))
            yield pa.record_batch(
                [*texts.ids.flatten(), terms, pa.array([n for _, n in found], pa.list_(pa.int64()))],
                names=["item_id", "terms", "repeats"],
            )

    schema = f"item_id {queries.schema['item_id'].dataType.simpleString()}, terms array<long>, repeats array<long>"
    return queries.select(F.struct("item_id").alias("id"), "text").mapInArrow(split, schema)


def _index(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Index segments of the documents for the given sorted term hashes."""

    def segment(documents: int, total: int, blocks: list[tuple]) -> pa.RecordBatch:
        ids, lengths, keys, freqs = (np.concatenate(c) for c in zip(*blocks))
        order = np.argsort(keys, kind="stable")
        terms, counts = np.unique(keys >> 32, return_counts=True)
        docs = (keys[order] & 0xFFFFFFFF).astype("<i4")
        arrays = [x.tobytes() for x in (ids, lengths, docs, freqs[order].astype("<i4"))]
        values = [documents, total, terms.astype(np.int32), counts.astype(np.int32), *arrays]
        types = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), *[pa.binary()] * 4]
        names = [c.split()[0] for c in _SEGMENTS.split(", ")]
        return pa.record_batch([pa.array([v], t) for v, t in zip(values, types)], names=names)

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, kept, postings, documents, total = [], 0, 0, 0, 0
        for texts in text_blocks(batches):
            hashes, lengths = _terms(texts)
            documents, total = documents + int(np.count_nonzero(lengths)), total + int(lengths.sum())
            if len(vocabulary):
                term = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                hit = vocabulary[term] == hashes
                doc = np.repeat(np.arange(len(texts)), lengths)[hit]
                # Only documents that hold a query term get a place in the segment.
                with_terms, place = np.unique(doc, return_inverse=True)
                keys, freqs = np.unique((term[hit] << 32) | (place + kept), return_counts=True)
                blocks.append((texts.ids.to_numpy(False)[with_terms], lengths[with_terms], keys, freqs))
                kept, postings = kept + len(with_terms), postings + len(keys)
            if postings > SEGMENT_POSTINGS:
                yield segment(documents, total, blocks)
                blocks, kept, postings, documents, total = [], 0, 0, 0, 0
        if blocks:
            yield segment(documents, total, blocks)

    return documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(index, _SEGMENTS)


@dataclass
class Postings:
    """One term's documents in a segment, their scores, and the highest score per stretch once it is asked for."""

    docs: np.ndarray
    scores: np.ndarray
    _highest: np.ndarray | None = field(default=None)

    def highest(self, stretches: int) -> np.ndarray:
        if self._highest is None:
            self._highest = np.zeros(stretches, np.int64)
            at = self.docs // STRETCH
            first = np.flatnonzero(np.diff(at, prepend=-1))
            self._highest[at[first]] = np.maximum.reduceat(self.scores, first)
        return self._highest

    def of(self, docs: np.ndarray) -> np.ndarray:
        """Scores of some documents, 0 for those that lack the term."""
        at = np.minimum(np.searchsorted(self.docs, docs), len(self.docs) - 1)
        return np.where(self.docs[at] == docs, self.scores[at], 0)


class Best:
    """The highest-scoring documents so far; equal scores go to the smaller id."""

    def __init__(self, top: int):
        self.top, self.scores, self.ids = top, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def needed(self) -> int:
        """Least score that can still enter."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        enter = scores >= self.needed
        scores, ids = np.append(self.scores, scores[enter]), np.append(self.ids, ids[enter])
        order = np.lexsort((ids, -scores))[: self.top]
        self.scores, self.ids = scores[order], ids[order]


def search_segment(lists: list[tuple[Postings, int]], doc_ids: np.ndarray, best: Best) -> None:
    """Enter a segment's best documents for one query, whose terms come with their numbers of repeats."""
    stretches = -(-len(doc_ids) // STRETCH)
    totals = np.zeros(stretches * STRETCH, np.int64)
    long = []
    for postings, repeats in lists:
        if len(postings.docs) > LONG_SHARE * len(doc_ids):
            long.append((postings, repeats, int(postings.scores.max()) * repeats))
        else:
            totals[postings.docs] += postings.scores * repeats
    long.sort(key=lambda x: -x[2])

    def finish(docs: np.ndarray) -> None:
        scores, rest = totals[docs], sum(highest for _, _, highest in long)
        for postings, repeats, highest in long:
            can_enter = scores + rest >= best.needed
            docs, scores, rest = docs[can_enter], scores[can_enter], rest - highest
            scores = scores + postings.of(docs) * repeats
        best.add(scores, doc_ids[docs])

    bounds = totals.reshape(-1, STRETCH).max(axis=1)
    for postings, repeats, _ in long:
        bounds = bounds + postings.highest(stretches) * repeats
    # The most promising stretches first raise the score that all others are held against.
    first = np.argsort(-bounds, kind="stable")[:2]
    rest = np.setdiff1d(np.arange(stretches), first)
    while len(first):
        docs = (first[:, None] * STRETCH + np.arange(STRETCH)).ravel()
        finish(docs[docs < len(doc_ids)])
        rest = rest[bounds[rest] >= best.needed]
        first, rest = rest[:STRETCHES], rest[STRETCHES:]


def _search(segments: DataFrame, queries: list[tuple], weights: dict[int, int], mean: tuple[int, int], top: int) -> DataFrame:
    """Each task's best documents of every query (given as its number, terms and repeats)."""
    n_documents, n_terms = mean
    spark = segments.sparkSession
    shipped = spark.sparkContext.broadcast((queries, weights))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shipped.value
        found = [Best(top) for _ in queries]
        for row in (r for batch in batches for r in batch.to_pylist()):
            doc_ids, lengths = (np.frombuffer(row[c], "<i8") for c in ("doc_ids", "lengths"))
            docs, freqs = (np.frombuffer(row[c], "<i4").astype(np.int64) for c in ("docs", "freqs"))
            damping = 25 + 75 * lengths * n_documents // n_terms
            parts = 1_000_000_000 * freqs // (1000 * freqs + 8 * damping[docs])
            ends = np.cumsum(row["counts"])
            lists = {
                term: Postings(docs[end - count : end], parts[end - count : end] * weights[term])
                for term, count, end in zip(row["terms"], row["counts"], ends.tolist())
            }
            for best, (_, terms, repeats) in zip(found, queries):
                if held := [(lists[t], n) for t, n in zip(terms, repeats) if t in lists]:
                    search_segment(held, doc_ids, best)
        sizes = [len(b.ids) for b in found]
        numbers = np.repeat(np.array([q[0] for q in queries], np.int64), sizes)
        columns = [numbers, *(np.concatenate([getattr(b, c) for b in found]) for c in ("ids", "scores"))]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["query", "doc_id", "score"])

    return segments.mapInArrow(search, "query long, doc_id long, score long")


def _search_block(documents: DataFrame, rows: list, top: int) -> DataFrame:
    """Search for queries given as rows of ``query, terms, repeats``."""
    vocabulary = np.unique(np.concatenate([np.array(r.terms, np.int64) for r in rows]).view(np.uint64))
    segments = stage(_index(documents, vocabulary), "lexical-index")
    n_documents, n_terms = segments.agg(F.sum("documents"), F.sum("terms_total")).first()
    holding = (
        segments.select(F.explode(F.arrays_zip("terms", "counts")).alias("t"))
        .groupBy("t.terms")
        .agg(F.sum("t.counts"))
        .collect()
    )
    weights = {term: floor(1000 * log((2 * n_documents + 2) / (2 * held + 1))) for term, held in holding}
    queries = [
        (r.query, np.searchsorted(vocabulary, np.array(r.terms, np.int64).view(np.uint64)).tolist(), r.repeats)
        for r in rows
    ]
    return _search(segments, queries, weights, (n_documents or 0, n_terms or 1), top)


def rank_documents(documents: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents for each row of ``queries(item_id, text)``.

    Terms are runs of ASCII digits and letters and of all characters beyond ASCII;
    A-Z are lower-cased.  A document scores, for every query term it holds, the
    term's rarity times a share of its frequency that falls with the document's
    length; repeated query terms count each time.

    Returns ``item_id, rank, doc_id, score``: ranks from 1, scores above 0, equal
    scores by ascending ``doc_id``.  A query without a match has no rows, nor has a
    null or empty one.  Null texts hold no terms.  Documents without a ``doc_id``
    are left out, and rows that repeat a ``doc_id`` are ranked one by one.  So are
    queries that repeat an ``item_id``.

    Queries go to all tasks in blocks of at most ``BLOCK_TERMS`` terms (or one query),
    each with its own pass over the documents.
    """
    terms = stage(_query_terms(queries).where(F.size("terms") > 0).withColumn("query", F.monotonically_increasing_id()), "query-terms")
    blocks = -(-(terms.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS) or 1
    found = []
    for block in range(blocks):
        rows = terms.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).select("query", "terms", "repeats").collect()
        if rows:
            found.append(_search_block(documents, rows, top))
    names = terms.select("query", "item_id")
    if not found:
        return names.selectExpr("item_id", "1 as rank", "query as doc_id", "query as score").limit(0)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (
        reduce(DataFrame.unionByName, found)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .join(names, "query")
        .select("item_id", "rank", "doc_id", "score")
    )
