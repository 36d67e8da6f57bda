import os
import random

import numpy as np
import pytest

from shoplens.llm import ngram_join
from shoplens.llm.ngram_join import near_duplicates


def sets(rows, n):
    out = {}
    for doc_id, text in rows:
        words = [bytes(w).lower() for w in (text or "").encode().split()]
        out[doc_id] = {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    return out


def expected(rows, n, percent):
    grams = sets(rows, n)
    root = {d: d for d in grams}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(d for d in grams if grams[d])
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            shared = len(grams[a] & grams[b])
            if 100 * shared >= percent * (len(grams[a]) + len(grams[b]) - shared):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {d: (len(g), find(d)) for d, g in grams.items()}


@pytest.fixture(scope="module")
def near_copies(odd_texts):
    """Copies with more and more words replaced, of short and long texts."""
    rng = random.Random(2)
    texts = [t for _, t in odd_texts if not t or len(t) < 20_000]
    for size in (4, 10, 25, 60, 150, 400):
        base = [f"v{rng.randrange(400)}" for _ in range(size)]
        for copy in range(25):
            words = list(base)
            for _ in range(rng.randrange(0, 2 + size // 20)):
                words[rng.randrange(size)] = f"new{rng.randrange(5)}"
            texts.append(" ".join(words[rng.randrange(2) :]))
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    return rows


def result(documents, n, percent):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents, n, percent).collect()}


@pytest.mark.parametrize(("n", "percent", "block", "paired"), [(3, 90, 2048, 64), (5, 80, 2048, 64), (3, 90, 7, 2)])
def test_matches_brute_force(make_documents, near_copies, monkeypatch, n, percent, block, paired):
    monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(ngram_join, "PAIRED_ROWS", paired)
    want = expected(near_copies, n, percent)
    assert result(make_documents(near_copies), n, percent) == want
    assert len({c for _, c in want.values()}) < len(want) - 50


def test_stores_far_less_than_the_texts(spark, make_documents, monkeypatch):
    rng = random.Random(6)
    texts = [" ".join(f"word{rng.randrange(10_000)}" for _ in range(3000)) for _ in range(40)]
    stored, store = [], ngram_join.stage

    def stage(df, name):
        stored.append(store(df, name))
        return stored[-1]

    monkeypatch.setattr(ngram_join, "stage", stage)
    near_duplicates(make_documents(list(enumerate(texts)))).count()
    sizes = [os.path.getsize(f.removeprefix("file://").removeprefix("file:")) for df in stored for f in df.inputFiles()]
    assert sum(sizes) < sum(map(len, texts)) / 4


def test_overlap_counts():
    rng = np.random.default_rng(1)
    rows = [np.unique(rng.integers(0, 400, 60).astype(np.uint64)) for _ in range(90)]
    want = [[len(np.intersect1d(a, b)) for b in rows] for a in rows]
    got = ngram_join._overlaps(rows)
    np.fill_diagonal(got, 0)
    want = np.array(want)
    np.fill_diagonal(want, 0)
    assert (got == want).all()


def test_parities_bound_the_difference():
    rng = np.random.default_rng(3)
    grams = ngram_join.mix(np.arange(3000, dtype=np.uint64))
    for own, size in ((5, 100), (60, 300), (400, 900), (0, 40)):
        a, b = grams[:size], np.concatenate([grams[own:size], grams[size : size + rng.integers(0, own + 1)]])
        bound = ngram_join._least_difference(ngram_join._parity(a), ngram_join._parity(b))
        assert 0.5 * len(np.setxor1d(a, b)) <= bound <= len(np.setxor1d(a, b))


def test_odd_rows(make_documents):
    rows = [(5, "a b c d"), (5, "a b c d"), (2, "A b C d"), (None, "a b c d"), (8, None), (9, "")]
    got = near_duplicates(make_documents(rows), 3, 90).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in got) == [
        (0, 2, None), (2, 2, 2), (5, 2, 2), (5, 2, 2), (8, 0, 8), (9, 0, 9)
    ]
    assert near_duplicates(make_documents([(1, "a")]).limit(0)).count() == 0
