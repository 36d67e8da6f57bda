"""Score text quality by kernel ridge regression on document statistics.

Random Fourier features turn a Gaussian kernel over a few statistics into a linear
model.  Its normal equations are sums over rows, so every partition adds up its
own and only those sums travel.  Scores are then calibrated by isotonic regression.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stage
from shoplens.llm.wordhash import WHITESPACE, Texts, hash_words, text_blocks, windows, word_table

FEATURES = 256
RIDGE = 1e-3
WIDTH = 3.0
# Score bins for calibration, and partial sums that reach the driver.
BINS = 500
SUMS = 16

_TABLE = word_table(WHITESPACE, lower=True)
_KINDS = {
    "capitals": range(65, 91),
    "small": range(97, 123),
    "digits": range(48, 58),
    "stops": b".,",
    "marks": [b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,"],
    "lines": b"\n",
    "beyond_ascii": range(128, 256),
}
STATISTICS = len(_KINDS) + 6


def text_statistics(texts: Texts) -> np.ndarray:
    """One row per text: log sizes, word length, shares of byte kinds, and how much of it repeats."""
    out = np.zeros((len(texts), STATISTICS))
    size = np.diff(texts.cuts)
    words, starts, ends, bounds = hash_words(texts, _TABLE)
    n_words = np.diff(bounds)
    rows = np.repeat(np.arange(len(texts)), n_words)
    out[:, 0], out[:, 1] = np.log1p(size), np.log1p(n_words)
    out[:, 2] = np.bincount(rows, ends - starts, len(texts)) / np.maximum(n_words, 1)
    filled = np.flatnonzero(size)
    for k, kind in enumerate(_KINDS.values(), 3):
        chosen = np.zeros(256, bool)
        chosen[list(kind)] = True
        out[filled, k] = np.add.reduceat(chosen[texts.data], texts.cuts[filled], dtype=np.int64) / size[filled]

    def repeated(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
        order = np.lexsort((hashes, row))
        h, r = hashes[order], row[order]
        again = (h[1:] == h[:-1]) & (r[1:] == r[:-1])
        return np.bincount(r[1:][again], minlength=len(texts)) / np.maximum(np.bincount(r, minlength=len(texts)), 1)

    out[:, -3] = repeated(words, rows)
    runs = windows(words, 5)
    within = rows[: len(runs)] == rows[4:] if len(runs) else np.zeros(0, bool)
    out[:, -2] = repeated(runs[within], rows[: len(runs)][within])
    doubled = (words[1:] == words[:-1]) & (rows[1:] == rows[:-1])
    out[:, -1] = np.bincount(rows[1:][doubled], minlength=len(texts)) / np.maximum(n_words, 1)
    return out


def document_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and its ``statistics``; a null text counts as empty."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_blocks(batches):
            values = pa.FixedSizeListArray.from_arrays(pa.array(text_statistics(texts).ravel()), STATISTICS)
            yield pa.record_batch([texts.ids, values.cast(pa.list_(pa.float64()))], names=["doc_id", "statistics"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        measure, "doc_id long, statistics array<double>"
    )


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


@dataclass
class QualityModel:
    """Kernel weights, and the calibrated probability of every score bin."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None = None
    calibrated: np.ndarray | None = None

    def features(self, statistics: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(0)
        directions = rng.normal(0, 1 / WIDTH, (STATISTICS, FEATURES))
        shifts = rng.uniform(0, 2 * np.pi, FEATURES)
        waves = np.cos((statistics - self.mean) / self.scale @ directions + shifts) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(statistics), 1))])

    def bins(self, statistics: np.ndarray) -> np.ndarray:
        raw = self.features(statistics) @ self.weights
        return np.clip((raw * BINS).astype(np.int64), 0, BINS - 1)


def isotonic(means: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``means``, weighted by ``counts``."""
    blocks: list[list[float]] = []
    for mean, count in zip(means, counts):
        blocks.append([mean, count, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            (m1, c1, n1), (m2, c2, n2) = blocks[-2:]
            blocks[-2:] = [[(m1 * c1 + m2 * c2) / (c1 + c2), c1 + c2, n1 + n2]]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def train_quality_model(statistics: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit on all ``labels(doc_id, label)``; a fifth of them calibrates.  None without labels."""
    rows = statistics.join(labels.where("label is not null"), "doc_id").select(
        "statistics", F.col("label").cast("double").alias("label"), (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).alias("calibrates")
    )
    rows = stage(rows, "quality-training")
    moments = rows.select(
        *(f(F.col("statistics")[i]).alias(f"{f.__name__}{i}") for f in (F.avg, F.stddev_pop) for i in range(STATISTICS))
    ).first()
    if moments[0] is None:
        return None
    model = QualityModel(np.array(moments[:STATISTICS]), np.maximum(np.array(moments[STATISTICS:]), 1e-6))

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if len(batch):
                x = model.features(_matrix(batch.column(0)))
                total += x.T @ np.column_stack([x, batch.column(1).to_numpy()])
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], names=["total"])

    def merge(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(t.as_py()) for t in table["total"])
        return pa.table({"total": pa.array([total.tobytes()], pa.binary())})

    sums = (
        rows.where("not calibrates").select("statistics", "label").mapInArrow(add_up, "total binary")
        .withColumn("slot", F.pmod(F.spark_partition_id(), F.lit(SUMS)))
        .groupBy("slot").applyInArrow(merge, "total binary").collect()
    )
    total = sum(np.frombuffer(r.total) for r in sums).reshape(FEATURES + 1, FEATURES + 2)
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * np.eye(FEATURES + 1), total[:, -1])

    def bins(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(model.bins(_matrix(batch.column(0)))), batch.column(1)], names=["bin", "label"])

    counted = (
        rows.where("calibrates").select("statistics", "label").mapInArrow(bins, "bin long, label double")
        .groupBy("bin").agg(F.avg("label").alias("mean"), F.count(F.lit(1)).alias("n")).orderBy("bin").collect()
    )
    centres = (np.arange(BINS) + 0.5) / BINS
    model.calibrated = centres
    if counted:
        levels = isotonic(np.array([r["mean"] for r in counted]), np.array([r["n"] for r in counted]))
        model.calibrated = np.interp(centres, [(r["bin"] + 0.5) / BINS for r in counted], levels)
    return model


def score_quality(statistics: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id, score`` for every row of ``document_statistics``, from 0 to 1; 0 without a model.

    Empty texts are scored by their statistics like any other.  Rows are scored
    one by one, whatever their ``doc_id``.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.calibrated[model.bins(_matrix(batch.column(1)))] if model and len(batch) else np.zeros(len(batch))
            yield pa.record_batch([batch.column(0), pa.array(found)], names=["doc_id", "score"])

    return statistics.mapInArrow(score, "doc_id long, score double")
