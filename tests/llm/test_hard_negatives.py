import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import hard_negatives
from shoplens.llm.hard_negatives import SplitTree, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def brute_force(rows, anchor, positives=5, negatives=5):
    usable = [
        (i, label, [math.floor(256 * x) for x in v])
        for i, label, v in rows
        if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for i, label, a in usable:
        if not anchor(i):
            continue
        scores = sorted((-sum(x * y for x, y in zip(a, v)), j, other) for j, other, v in usable if j != i)
        for p, j, _ in [s for s in scores if s[2] == label][:positives]:
            hard = [(n, k) for n, k, other in scores if other != label and 80 * -p <= 100 * -n <= 100 * -p]
            out += [(i, j, rank + 1, k, -p, -n) for rank, (n, k) in enumerate(hard[:negatives])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Clusters, many copies of one vector, and odd rows."""
    rng = random.Random(4)
    centres = [[rng.gauss(0, 0.3) for _ in range(6)] for _ in range(7)]
    rows = []
    for i in range(700):
        vector = [x + rng.gauss(0, 0.08) for x in rng.choice(centres)]
        rows.append((i, rng.randrange(4), [float(np.float32(x)) for x in vector]))
    rows += [(i, rng.randrange(4), [0.5] * 6) for i in range(700, 900)]
    odd = [None, [0.1, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [], [0.5], [0.0] * 6]
    return rows + [(900 + i, 1, v) for i, v in enumerate(odd)] + [(910, None, [0.5] * 6), (None, 1, [0.5] * 6)]


@pytest.mark.parametrize(
    "sizes", [{}, {"SAMPLE_ROWS": 200, "SPLIT_POINTS": 4, "LEAF_ROWS": 5, "BLOCK_ANCHORS": 30, "ANCHORS": 7, "ROWS": 11}]
)
def test_same_as_brute_force(spark, rows, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(hard_negatives, name, value)
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(5)
    got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, lambda i: i % 10 == 0)


def test_tree_leaves_out_subtrees(rows):
    vectors = np.floor(256 * np.array([v for _, _, v in rows[:700]]))
    tree = SplitTree(vectors[:100], 2)
    leaf = tree.place(vectors)
    scores = vectors[:50] @ vectors.T
    low = np.sort(scores, axis=1)[:, -5]
    reached = tree.reached(vectors[:50], low, np.full(50, np.inf))
    assert all(reached[a, leaf[r]] for a, r in zip(*np.nonzero(scores >= low[:, None])))
    assert reached.mean() < 0.5


def test_odd_tables(spark):
    table = spark.createDataFrame([(0, 1, [0.5], "x"), (1, 2, [0.5], "x")], SCHEMA)
    assert mine_hard_negatives(table, F.lit(True)).collect() == []
    assert mine_hard_negatives(table.limit(0), F.lit(True)).collect() == []
