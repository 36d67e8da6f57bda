"""Identify languages with averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of all its character trigrams, hashed
into a fixed number of rows.  Embeddings and the linear layer are trained together
by stochastic gradient descent on a bounded sample.  Both are linear, so scoring
needs one table of trigram by language and reads every text once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stage
from shoplens.llm.wordhash import Texts, text_blocks

HASH_BITS = 13
DIMENSIONS = 16
UNDETERMINED = "und"

# Letters in lower case; everything else in ASCII is one gap.  Bytes above 127
# belong to letters; 0x80-0x9E after 0xC3 are the capitals of 0xA0-0xBE.
_FOLD = np.array([b + 32 if 65 <= b < 91 or 0x80 <= b < 0x9F else b if b >= 97 and b not in range(123, 128) else 1 for b in range(256)], np.uint32)


def _trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket of the trigram at every byte, and whether it lies within one text."""
    data = _FOLD[texts.data]
    code = np.zeros(len(data), np.uint32)
    code[:-2] = (data[:-2] << 16) ^ (data[1:-1] << 8) ^ data[2:]
    inside = np.ones(len(data), bool)
    for back in (1, 2):
        inside[np.maximum(texts.cuts[1:] - back, texts.cuts[:-1])[np.diff(texts.cuts) > 0]] = False
    return (code * np.uint32(2654435761)) >> np.uint32(32 - HASH_BITS), inside


def _trigram_counts(documents: DataFrame) -> DataFrame:
    """Per document its label and how often each trigram bucket occurs, as sparse binary arrays."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_blocks(batches):
            buckets, inside = _trigrams(texts)
            rows = []
            for a, b in zip(texts.cuts[:-1], texts.cuts[1:]):
                found, n = np.unique(buckets[a:b][inside[a:b]], return_counts=True)
                rows.append((found.astype(np.uint16).tobytes(), n.astype(np.float32).tobytes()))
            where, n = zip(*rows)
            yield pa.record_batch([texts.ids, pa.array(where, pa.binary()), pa.array(n, pa.binary())], names=["label", "buckets", "n"])

    return documents.mapInArrow(count, "label string, buckets binary, n binary")


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """Logits per trigram bucket and language, already divided by the fitted temperature."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    least_score: float


def train_language_model(
    documents: DataFrame, sample_rows: int = 4000, epochs: int = 12, accuracy: float = 0.99
) -> LanguageModel | None:
    """Fit on up to ``sample_rows`` rows of ``doc_id, text, label``, the first by a hash of the id.

    A quarter of them fits the temperature, so that scores are probabilities, and
    the least score whose predictions reach ``accuracy``.  None without labels.
    """
    usable = documents.where("doc_id is not null and label is not null and length(text) >= 3")
    # Only ids are sorted; texts are read where they lie.  The sample is bounded, and so is this broadcast.
    chosen = usable.select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    chosen = F.broadcast(stage(chosen, "language-sample"))
    rows = _trigram_counts(documents.select("doc_id", "text").join(chosen, "doc_id").select("label", "text")).collect()
    languages = sorted({r.label for r in rows})
    if not languages:
        return None
    rng = np.random.default_rng(0)
    y = np.array([languages.index(r.label) for r in rows])
    sparse = [(np.frombuffer(r.buckets, np.uint16), np.frombuffer(r.n, np.float32)) for r in rows]

    def dense(members: np.ndarray) -> np.ndarray:
        x = np.zeros((len(members), 1 << HASH_BITS), np.float32)
        for i, m in enumerate(members):
            x[i, sparse[m][0]] = sparse[m][1] / max(1.0, sparse[m][1].sum())
        return x

    order = rng.permutation(len(rows))
    held, fitted = order[: len(rows) // 4], order[len(rows) // 4 :]
    embeddings = rng.normal(0, 0.1, (1 << HASH_BITS, DIMENSIONS)).astype(np.float32)
    weights = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        rate = 20 * (1 - epoch / epochs)
        for first in range(0, len(fitted), 64):
            batch = rng.permutation(fitted)[:64] if first + 64 > len(fitted) else fitted[first : first + 64]
            x = dense(batch)
            mean = x @ embeddings
            error = _softmax(mean @ weights + bias)
            error[np.arange(len(batch)), y[batch]] -= 1
            error /= len(batch)
            embeddings_step = x.T @ (error @ weights.T)
            weights -= rate / 20 * (mean.T @ error)
            bias -= rate / 20 * error.sum(axis=0)
            embeddings -= rate * embeddings_step
        fitted = rng.permutation(fitted)

    calibrate = held if len(held) else fitted
    logits = np.concatenate([dense(part) @ embeddings @ weights + bias for part in np.array_split(calibrate, 1 + len(calibrate) // 256)])
    scales = np.geomspace(0.25, 8, 31)
    losses = [-np.log(_softmax(logits * s)[np.arange(len(calibrate)), y[calibrate]] + 1e-9).mean() for s in scales]
    scale = scales[int(np.argmin(losses))]
    scores = _softmax(logits * scale)
    order = np.argsort(-scores.max(axis=1))
    right = np.cumsum(scores.argmax(axis=1)[order] == y[calibrate][order]) / np.arange(1, len(order) + 1)
    enough = np.flatnonzero(right >= accuracy)
    least = float(scores.max(axis=1)[order][enough[-1]]) if len(enough) else 1.0
    return LanguageModel(languages, (embeddings @ weights * scale).astype(np.float32), bias * scale, least)


def _has_letter(texts: Texts) -> np.ndarray:
    out = np.zeros(len(texts), bool)
    for i, (a, b) in enumerate(zip(texts.cuts[:-1], texts.cuts[1:])):
        text = texts.data[a:b]
        ascii_letter = (text | 32) - np.uint8(97) < 26
        out[i] = ascii_letter.any() or any(c.isalpha() for c in text.tobytes().decode())
    return out


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The likeliest learned language of every text, judged on all of it.

    Returns ``doc_id, lang_pred, score, accepted``: the score is the calibrated
    probability of the prediction, and ``accepted`` tells whether it reaches the
    score from which predictions are as accurate as asked in training.  A null
    text, or one without any letter, is ``und`` with score 0, as is every text
    when there was nothing to learn from.  Rows are scored one by one, whatever
    their ``doc_id``.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_blocks(batches):
            known = _has_letter(texts) if model else np.zeros(len(texts), bool)
            labels, best = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            if known.any():
                buckets, inside = _trigrams(texts)
                logits = np.zeros((len(texts), len(model.languages)))
                filled = np.flatnonzero(np.diff(texts.cuts) > 0)
                n = np.add.reduceat(inside.astype(np.int64), texts.cuts[filled])
                for k in range(len(model.languages)):
                    values = model.table[:, k][buckets] * inside
                    logits[filled, k] = np.add.reduceat(values, texts.cuts[filled], dtype=np.float64) / np.maximum(n, 1)
                scores = _softmax(logits + model.bias)
                labels[known] = np.array(model.languages, object)[scores.argmax(axis=1)][known]
                best[known] = scores.max(axis=1)[known]
            accepted = known & (best >= (model.least_score if model else 1))
            yield pa.record_batch(
                [texts.ids, pa.array(labels, pa.string()), pa.array(best), pa.array(accepted)],
                names=["doc_id", "lang_pred", "score", "accepted"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, lang_pred string, score double, accepted boolean"
    )
