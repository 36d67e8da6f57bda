import random
import re

import pytest

from shoplens.llm.decontamination import benchmark_overlap
from tests.llm.conftest import random_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(rows, items, window=13):
    windows = {}
    for item_id, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + window]), set()).add(str(item_id))
    sizes = {len(w) for w in windows}
    out = {}
    for doc_id, text in rows:
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if items_here := windows.get(tuple(w[i : i + size])):
                    hit |= set(range(i, i + size))
                    found |= items_here
        out[doc_id] = (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))
    return out


@pytest.mark.parametrize("with_short_items", [False, True])
def test_matches_brute_force(spark, make_documents, odd_texts, with_short_items):
    rng = random.Random(3)
    long_texts = [t for _, t in odd_texts if t and len(words(t)) > 60]
    items = [(1, "tea " * 14), (11, "Tea-" * 14)]
    for i in range(40):
        w = words(rng.choice(long_texts))
        start = rng.randrange(len(w) - 40)
        items.append((i + 20, " ".join(w[start : start + rng.randrange(13, 40)]).upper() + " "))
    if with_short_items:
        items += [(100, "of"), (101, "Ähre"), (102, "the of"), (103, "!!"), (104, None), (105, "tea tea tea tea")]
    items += [(200, random_text(rng, 50))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in benchmark_overlap(
        make_documents(odd_texts), benchmark).collect()}
    assert got == expected(odd_texts, items)
    assert sum(v[3] for v in got.values()) > 5


def test_benchmark_in_blocks(spark, make_documents, odd_texts, monkeypatch):
    text = next(t for _, t in odd_texts if t and len(words(t)) > 1000)
    items = [(i, " ".join(words(text)[i * 20 : i * 20 + 30])) for i in range(40)]
    monkeypatch.setattr("shoplens.llm.decontamination.BLOCK_ROWS", 50)
    got = benchmark_overlap(make_documents(odd_texts), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in got.collect()} == expected(odd_texts, items)


def test_empty_tables(spark, make_documents):
    items = spark.createDataFrame([(None, "a b c")], "item_id long, text string")
    documents = make_documents([(1, "x a b c"), (None, None)])
    rows = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in benchmark_overlap(documents, items).collect()}
    assert rows == {1: (4, 3, []), None: (0, 0, [])}
    assert benchmark_overlap(documents, items.limit(0)).where("n_hit > 0").count() == 0
    assert benchmark_overlap(documents.limit(0), items).count() == 0


def test_many_items_share_a_passage_with_many_documents(spark, make_documents):
    rng = random.Random(9)
    shared = random_text(rng, 40)
    rows = [(i, f"{random_text(rng, rng.randrange(30))} {shared} {random_text(rng, 30)}") for i in range(60)]
    items = [(i, f"{random_text(rng, 20)} {shared} {random_text(rng, rng.randrange(20))}") for i in range(50)]
    got = benchmark_overlap(make_documents(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in got} == expected(rows, items)
