"""Score toxicity with a factorization machine over hashed terms.

Terms are a text's distinct words and word beginnings, so that inflected and
compound forms share evidence.  Besides a weight, every term has a short vector;
the dot product of two terms' vectors is the weight of meeting both in one text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.storage import stage
from shoplens.llm.wordhash import Texts, hash_words, text_blocks, word_table

HASH_BITS = 20
PREFIXES = (4, 5)
FACTORS = 4
BATCH = 256
# Standard deviations by which a term's share of toxic texts must differ from the rest.
LEAST_SURPRISE = 4
# The most frequent terms, whose pairs are looked at too, and what a pair must show beyond its better term.
PAIRED_TERMS = 1024
LEAST_PAIR_SURPRISE = 6
LEAST_PAIR_TEXTS = 16
# Few labels are gone through more often, to take as many steps.
LEAST_STEPS = 300

# Everything in ASCII but letters ends a word.
_TABLE = word_table(bytes(b for b in range(128) if not chr(b).isalpha()), lower=True)


def _terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all terms, and the row each belongs to."""
    words, _, _, bounds, *beginnings = hash_words(texts, _TABLE, PREFIXES)
    kinds = [words, *(h ^ np.uint64(k << 60) for k, h in enumerate(beginnings, 1))]
    rows = np.repeat(np.arange(len(texts)), np.diff(bounds))
    return np.concatenate([(h >> np.uint64(64 - HASH_BITS)).astype(np.int64) for h in kinds]), np.tile(rows, len(kinds))


@dataclass
class ToxicityModel:
    """``column`` maps a hash bucket to its term, 0 for buckets that carry no evidence."""

    column: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit(x: np.ndarray, y: np.ndarray, epochs: int) -> tuple[float, np.ndarray, np.ndarray]:
    """Adam on the logistic loss; ``x`` holds 0 and 1."""
    rng = np.random.default_rng(0)
    parameters = [np.array([np.log((y.mean() + 1e-3) / (1 - y.mean() + 1e-3))]), np.zeros(x.shape[1]),
                  rng.normal(0, 0.01, (x.shape[1], FACTORS))]
    first, second, step = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters], 0
    for _ in range(max(epochs, LEAST_STEPS * BATCH // len(y))):
        order = rng.permutation(len(y))
        for at in range(0, len(y), BATCH):
            rows = order[at : at + BATCH]
            xb = x[rows].astype(np.float32)
            bias, weights, vectors = parameters
            sums = xb @ vectors
            pairs = 0.5 * (sums**2 - xb @ vectors**2).sum(axis=1)
            error = (_sigmoid(bias + xb @ weights + pairs) - y[rows]) / len(rows)
            pull = xb.T @ error
            gradients = [np.array([error.sum()]), pull + 1e-5 * weights,
                         xb.T @ (error[:, None] * sums) - vectors * pull[:, None] + 1e-5 * vectors]
            step += 1
            for p, g, m, v in zip(parameters, gradients, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    bias, weights, vectors = parameters
    return float(bias[0]), weights, vectors


def _texts_with(found: list[np.ndarray], size: int) -> np.ndarray:
    """Number of texts that hold each term, counted some texts at a time."""
    counts = np.zeros(size, np.int64)
    for first in range(0, len(found), BATCH):
        counts += np.bincount(np.concatenate(found[first : first + BATCH]), minlength=size)
    return counts


def _telling_pairs(found: list[np.ndarray], y: np.ndarray, everywhere: np.ndarray) -> np.ndarray:
    """Terms of pairs that are toxic more often, or more seldom, than either term leads to expect."""
    terms = np.argsort(-everywhere, kind="stable")[:PAIRED_TERMS]
    place = np.full(len(everywhere), len(terms))
    place[terms] = np.arange(len(terms))
    together, toxic = (np.zeros((len(terms), len(terms)), np.float32) for _ in range(2))
    for first in range(0, len(found), BATCH):
        x = np.zeros((min(BATCH, len(found) - first), len(terms) + 1), np.float32)
        for i in range(len(x)):
            x[i, place[found[first + i]]] = 1
        x = x[:, :-1]
        together += x.T @ x
        marked = x[y[first : first + BATCH] > 0]
        toxic += marked.T @ marked
    share = np.diag(toxic) / np.maximum(np.diag(together), 1)
    high, low = np.maximum.outer(share, share), np.minimum.outer(share, share)
    beyond = np.maximum(toxic - together * high, together * low - toxic)
    expected = np.where(toxic > together * high, high, low)
    surprise = beyond / np.sqrt(together * expected * (1 - expected) + 0.25)
    pairs = (surprise >= LEAST_PAIR_SURPRISE) & (together >= LEAST_PAIR_TEXTS)
    return terms[pairs.any(axis=1)]


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, sample_rows: int = 16_000, most_terms: int = 4096, epochs: int = 12
) -> ToxicityModel | None:
    """Fit on up to ``sample_rows`` rows of ``labels(doc_id, label)``, the first by a hash of the id.

    Of the terms found in at least four of these texts, the ``most_terms`` whose
    share of toxic texts differs most, and beyond chance, are used.  So are frequent
    terms that tell nothing alone but do so in pairs.  None without labels.
    """
    chosen = labels.where("label is not null and doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = stage(chosen.limit(sample_rows).select("doc_id", F.col("label").cast("string").alias("label")), "toxicity-sample")

    def terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_blocks(batches):
            buckets, rows = _terms(texts)
            pairs = np.unique((rows << HASH_BITS) | buckets)
            cuts = np.searchsorted(pairs >> HASH_BITS, np.arange(len(texts) + 1))
            found = (pairs & ((1 << HASH_BITS) - 1)).astype(np.int32)
            packed = [found[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.record_batch([texts.ids, pa.array(packed, pa.binary())], names=["label", "terms"])

    # The sample is bounded, and so is this broadcast.
    rows = (
        documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
        .mapInArrow(terms, "label string, terms binary").collect()
    )
    if not rows:
        return None
    y = np.array([int(r.label) for r in rows], np.float64)
    found = [np.frombuffer(r.terms, np.int32) for r in rows]
    del rows
    size = 1 << HASH_BITS
    everywhere, toxic = _texts_with(found, size), _texts_with([f for f, label in zip(found, y) if label], size)
    share = y.mean()
    surprise = np.abs(toxic - everywhere * share) / np.sqrt(everywhere * share * (1 - share) + 0.25)
    surprise[(everywhere < 4) | (surprise < LEAST_SURPRISE)] = 0
    best = np.argsort(-surprise, kind="stable")[:most_terms]
    best = np.union1d(best[surprise[best] > 0], _telling_pairs(found, y, everywhere))
    column = np.zeros(size, np.int32)
    column[best] = np.arange(1, len(best) + 1)
    x = np.zeros((len(found), len(best) + 1), np.uint8)
    for i, f in enumerate(found):
        x[i, column[f]] = 1
    x[:, 0] = 0
    return ToxicityModel(column, *_fit(x, y, epochs))


def score_toxicity(documents: DataFrame, model: ToxicityModel | None, columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The chosen columns of every row and its ``score``, from 0 to 1; higher means likelier toxic.

    All of a text counts.  A null or empty text has no terms and gets the score of
    a text without evidence.  Without a model every score is 0.  Rows are scored
    one by one, whatever their ``doc_id``.
    """
    rows = documents.select(F.struct(*columns).alias("row"), "text")

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_blocks(batches):
            values = np.zeros(len(texts))
            if model:
                buckets, owners = _terms(texts)
                columns = model.column[buckets]
                kept = columns > 0
                pairs = np.unique(owners[kept] * len(model.weights) + columns[kept])
                owner, column = np.divmod(pairs, len(model.weights))
                total = np.bincount(owner, model.weights[column], len(texts)) + model.bias
                for vector in model.vectors.T:
                    part = vector[column]
                    total += 0.5 * (np.bincount(owner, part, len(texts)) ** 2 - np.bincount(owner, part**2, len(texts)))
                values = _sigmoid(total)
            yield pa.record_batch([texts.ids, pa.array(values)], names=["row", "score"])

    schema = T.StructType([rows.schema["row"], T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(score, schema).select("row.*", "score")
