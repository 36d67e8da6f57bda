"""Mine hard negatives: for an anchor and a row like it, rows of other labels that score nearly as high.

Rows lie in a multiway tree.  Each node has several split points and one subtree for
the rows nearest to each.  A split point also stores how near and how far the rows of
every sibling subtree lie from it.  A search for scores inside a window is a search
for rows inside a ring around the anchor; a subtree is left out as soon as one split
point's stored range does not meet the ring.  The rows of the leaves that remain are
scored exactly, so results do not depend on how well the split points were chosen.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.llm.storage import stage

# Split points are chosen among this many rows; every row is then placed in the tree.
SAMPLE_ROWS = 8192
# Split points of a node, levels of the tree at most, and rows of a leaf at which a tree is deep enough.
SPLIT_POINTS = 16
MOST_LEVELS = 3
LEAF_ROWS = 4096
# Anchors searched for together, and anchors and rows multiplied at once.
BLOCK_ANCHORS = 8192
ANCHORS, ROWS = 1024, 2048


def _distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0))


class SplitTree:
    """Split points of every node; ``below[node]`` names the node under each point, or ``~leaf``."""

    def __init__(self, sample: np.ndarray, levels: int):
        self.points: list[np.ndarray] = []
        self.below: list[list[int]] = []
        self.leaves = 0
        self._grow(sample, levels)
        # Per node: smallest and largest distance from point i to subtree j, then squared lengths in subtree j.
        self.ranges = [np.stack([np.full((len(p) + 1, len(p)), s * np.inf) for s in (1, -1)]) for p in self.points]

    def _grow(self, sample: np.ndarray, levels: int) -> int:
        if not levels or not len(sample):
            self.leaves += 1
            return ~(self.leaves - 1)
        chosen, nearest = [0], _distances(sample, sample[:1])[:, 0]
        while len(chosen) < SPLIT_POINTS and nearest.max() > 0:
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, _distances(sample, sample[chosen[-1:]])[:, 0])
        node = len(self.points)
        self.points.append(sample[chosen])
        self.below.append([])
        side = _distances(sample, sample[chosen]).argmin(axis=1)
        self.below[node] = [self._grow(sample[side == j], levels - 1) for j in range(len(chosen))]
        return node

    def place(self, rows: np.ndarray) -> np.ndarray:
        """Leaf of every row; widens the ranges on the way."""
        leaf = np.zeros(len(rows), np.int64)
        waiting = [(0, np.arange(len(rows)))] if self.points else []
        while waiting:
            node, at = waiting.pop()
            distances = _distances(rows[at], self.points[node])
            measured = np.column_stack([distances, (rows[at] ** 2).sum(axis=1)])
            side = distances.argmin(axis=1)
            for j, below in enumerate(self.below[node]):
                here = side == j
                if here.any():
                    low, high = self.ranges[node][:, :, j]
                    np.minimum(low, measured[here].min(axis=0), out=low)
                    np.maximum(high, measured[here].max(axis=0), out=high)
                    if below < 0:
                        leaf[at[here]] = ~below
                    else:
                        waiting.append((below, at[here]))
        return leaf

    def reached(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Per anchor and leaf, whether the leaf may hold rows that score from ``low`` to ``high``."""
        found = np.zeros((len(anchors), max(self.leaves, 1)), bool)
        if not self.points:
            return ~found
        squares, waiting = (anchors**2).sum(axis=1), [(0, np.arange(len(anchors)))]
        while waiting:
            node, at = waiting.pop()
            distances = _distances(anchors[at], self.points[node])
            slack = 1e-6 * (1 + distances.max(axis=1, initial=0))
            for j, below in enumerate(self.below[node]):
                near, far = self.ranges[node][:, :, j]
                if far[-1] < 0:  # no rows
                    continue
                outer = squares[at] + far[-1] - 2 * low[at]
                outer = np.where(outer < 0, -np.inf, np.sqrt(np.maximum(outer, 0))) + slack
                inner = np.sqrt(np.maximum(squares[at] + near[-1] - 2 * high[at], 0)) - slack
                least = np.maximum(distances - far[:-1], near[:-1] - distances).max(axis=1)
                most = (distances + far[:-1]).min(axis=1)
                alive = at[(least <= outer) & (most >= inner)]
                if below < 0:
                    found[alive, ~below] = True
                elif len(alive):
                    waiting.append((below, alive))
        return found


class WindowSearch:
    """Highest-scoring rows of anchors in one or more score windows each; equal scores go to the smaller id."""

    def __init__(self, anchors: dict[str, np.ndarray], low: np.ndarray, high: np.ndarray, same_label: bool, top: int):
        self.anchors, self.low, self.high, self.same_label, self.top = anchors, low, high, same_label, top
        self.scores = np.full((*low.shape, top), -np.inf)
        self.ids = np.full((*low.shape, top), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, among: np.ndarray) -> None:
        """Look at rows for the anchors numbered ``among``."""
        for a in range(0, len(among), ANCHORS):
            for r in range(0, len(ids), ROWS):
                here = slice(r, r + ROWS)
                self._add(ids[here], labels[here], vectors[here], among[a : a + ANCHORS])

    def _add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, among: np.ndarray) -> None:
        scores = self.anchors["vector"][among] @ vectors.T
        least = np.maximum(self.low[among], self.scores[among, :, -1])
        fits = (scores >= least.min(axis=1)[:, None]) & (scores <= self.high[among].max(axis=1)[:, None])
        fits &= (self.anchors["label"][among][:, None] == labels) == self.same_label
        fits &= self.anchors["vec_id"][among][:, None] != ids
        anchor, row = np.nonzero(fits)
        score, row = scores[anchor, row], ids[row]
        for window in range(self.low.shape[1]):
            last = self.ids[among, window, -1][anchor]
            limit = least[anchor, window]
            enters = (score > limit) | ((score == limit) & ((row < last) | (self.scores[among, window, -1][anchor] < limit)))
            enters &= score <= self.high[among, window][anchor]
            if enters.any():
                self._enter(among[anchor[enters]], window, score[enters], row[enters])

    def _enter(self, anchor: np.ndarray, window: int, score: np.ndarray, row: np.ndarray) -> None:
        order = np.lexsort((row, -score, anchor))
        anchor, score, row = anchor[order], score[order], row[order]
        changed, first, group = np.unique(anchor, return_index=True, return_inverse=True)
        place = np.arange(len(anchor)) - first[group]
        kept = place < self.top
        scores = np.full((len(changed), self.top), -np.inf)
        ids = np.full((len(changed), self.top), np.iinfo(np.int64).max)
        scores[group[kept], place[kept]], ids[group[kept], place[kept]] = score[kept], row[kept]
        scores = np.concatenate([self.scores[changed, window], scores], axis=1)
        ids = np.concatenate([self.ids[changed, window], ids], axis=1)
        order = np.lexsort((ids, -scores), axis=-1)[:, : self.top]
        self.scores[changed, window] = np.take_along_axis(scores, order, 1)
        self.ids[changed, window] = np.take_along_axis(ids, order, 1)


def _columns(table: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
    """Ids and labels, and vectors as the rows of a matrix."""
    table = pa.Table.from_batches([table]) if isinstance(table, pa.RecordBatch) else table
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    found = {name: table[name].to_numpy() for name in table.column_names if name != "vector"}
    return found | {"vector": flat.reshape(table.num_rows, -1) if table.num_rows else np.zeros((0, 0))}


def _usable(embeddings: DataFrame, scale: float) -> DataFrame:
    """Rows that take part, their components scaled and rounded down, short vectors filled up with zeros."""
    component = lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x)
    rows = embeddings.where("vec_id is not null and label is not null and embedding is not null").where(
        F.forall("embedding", component)
    )
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    filled = F.concat(vector, F.array_repeat(F.lit(0.0), F.lit(width) - F.size("embedding")))
    return rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), filled.alias("vector"))


def _in_tree(vectors: DataFrame) -> tuple[DataFrame, SplitTree, dict[str, np.ndarray]]:
    """The rows stored by leaf, the tree with its ranges over all rows, and the sample it was grown from."""
    sample = _columns(vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow())
    levels = 0
    while levels < MOST_LEVELS and vectors.count() > LEAF_ROWS * SPLIT_POINTS**levels:
        levels += 1
    tree = SplitTree(sample["vector"], levels)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = pa.array(tree.place(_columns(batch)["vector"]), pa.int64())
            yield pa.record_batch([*batch.columns, leaf], names=[*batch.schema.names, "leaf"])

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tree.place(_columns(batch)["vector"])
        for node, (low, high) in enumerate(tree.ranges):
            cells = pa.array(np.arange(low.size)), pa.array(low.ravel()), pa.array(high.ravel())
            yield pa.record_batch([pa.array(np.full(low.size, node)), *cells], names=["node", "cell", "low", "high"])

    placed = stage(vectors.mapInArrow(place, "vec_id long, label long, vector array<double>, leaf long"), "tree-rows")
    # A leaf that holds many of the rows spreads over several partitions.
    rows = stage(placed.repartitionByRange("leaf", "vec_id").sortWithinPartitions("leaf", "vec_id"), "tree-leaves")
    measured = rows.select("vector").mapInArrow(measure, "node long, cell long, low double, high double")
    for r in measured.groupBy("node", "cell").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect():
        tree.ranges[r.node][:, *np.unravel_index(r.cell, tree.ranges[r.node].shape[1:])] = r.low, r.high
    return rows, tree, sample


def _search(
    rows: DataFrame, tree: SplitTree, sample: dict[str, np.ndarray], search: WindowSearch, names: tuple[str, ...]
) -> DataFrame:
    """Best rows per anchor and window over the whole tree: ``anchor, window, rank, id, score``."""
    # What the sample already holds narrows the windows, and with them the rings, before the tree is searched.
    first = WindowSearch(search.anchors, search.low, search.high, search.same_label, search.top)
    first.add(sample["vec_id"], sample["label"], sample["vector"], np.arange(len(search.low)))
    search.low = np.maximum(search.low, first.scores[:, :, -1])
    reached = tree.reached(search.anchors["vector"], search.low.min(axis=1), search.high.max(axis=1))
    shipped = rows.sparkSession.sparkContext.broadcast((search, reached))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given, reached = shipped.value
        search = WindowSearch(given.anchors, given.low, given.high, given.same_label, given.top)
        for batch in batches:
            found = _columns(batch)
            starts = np.flatnonzero(np.diff(found["leaf"], prepend=-1))
            for a, b in zip(starts, np.append(starts[1:], len(found["leaf"]))):
                among = np.flatnonzero(reached[:, found["leaf"][a]])
                search.add(found["vec_id"][a:b], found["label"][a:b], found["vector"][a:b], among)
        anchor, window, place = np.nonzero(search.scores > -np.inf)
        columns = anchor, window, search.ids[anchor, window, place], search.scores[anchor, window, place]
        yield pa.record_batch([pa.array(c.astype(np.int64)) for c in columns], names=["anchor", "window", *names])

    best = rows.mapInArrow(find, f"anchor long, window long, {names[0]} long, {names[1]} long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc(names[1]), names[0])
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= search.top)


def _negatives_of(
    rows: DataFrame, tree: SplitTree, sample: dict, anchors: dict, positives: int, negatives: int, percent: int
) -> DataFrame:
    """Hard negatives of one block of anchors."""
    n = len(anchors["vec_id"])
    every = np.full((n, 1), np.inf)
    like = WindowSearch(anchors, -every, every, True, positives)
    found = stage(_search(rows, tree, sample, like, ("positive_id", "positive_score")).drop("window"), "positives")
    at = {name: c.to_numpy() for name, c in zip(found.columns, found.toArrow().columns)}
    low, high = np.full((n, positives), np.inf), np.full((n, positives), -np.inf)
    score = at["positive_score"]
    low[at["anchor"], at["rank"] - 1], high[at["anchor"], at["rank"] - 1] = -(-percent * score // 100), score
    unlike = WindowSearch(anchors, low, high, False, negatives)
    hard = _search(rows, tree, sample, unlike, ("negative_id", "negative_score"))
    ids = rows.sparkSession.createDataFrame(
        pa.table({"anchor": pa.array(np.arange(n)), "anchor_id": pa.array(anchors["vec_id"])})
    )
    return (
        hard.join(F.broadcast(found.withColumn("window", F.col("rank") - 1).drop("rank")), ["anchor", "window"])
        .join(F.broadcast(ids), "anchor")
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )


def mine_hard_negatives(
    embeddings: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    scale: float = 256.0,
) -> DataFrame:
    """Hard negatives for the rows of ``embeddings(vec_id, label, embedding)`` that ``anchors`` selects.

    Components are multiplied by ``scale`` and rounded down; a score is the inner
    product of two such vectors, exact up to 2**53.  An anchor's positives are its
    highest-scoring other rows of the same label.  For each positive the
    highest-scoring rows of other labels are returned that reach ``percent``
    hundredths of its score and don't exceed it.  Equal scores go to the smaller
    ``vec_id``.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Rows without ``vec_id``, ``label`` or ``embedding``, and those
    with a null or non-finite component, take no part; short vectors end in zeros.
    An anchor without positives has no rows.  Rows that repeat a ``vec_id`` count one
    by one, but never for an anchor of that id.

    Anchors are sent to all tasks in blocks of about ``BLOCK_ANCHORS``.
    """
    usable = stage(_usable(embeddings, scale), "vectors")
    rows, tree, sample = _in_tree(usable)
    chosen = stage(rows.where(anchors).drop("leaf"), "anchors")
    blocks = -(-chosen.count() // BLOCK_ANCHORS)
    found = []
    for block in range(blocks):
        part = _columns(chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow())
        if len(part["vec_id"]):
            found.append(stage(_negatives_of(rows, tree, sample, part, positives, negatives, percent), "hard-negatives"))
    if not found:
        schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        return rows.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, found)
