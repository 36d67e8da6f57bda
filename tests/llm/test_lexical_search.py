import math
import re
from collections import Counter

import pytest

from shoplens.llm import lexical_search
from shoplens.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(documents, queries, top=10):
    held = [(d, Counter(terms(t))) for d, t in documents if terms(t)]
    n, total = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in queries:
        found = []
        for d, c in held:
            m = 25 + 75 * c.total() * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in terms(text)
            )
            found.append((-score, d))
        out += [(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(found)[:top]) if s < 0]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def queries():
    return [
        (1, "the tea der ÜBER über über"),
        (2, "w1 w2 w3 w4 the"),
        (3, "w17 x1 x1 ok"),
        (4, None),
        (5, " ,.! "),
        (6, "absent"),
        (7, "Of"),
        (8, " ".join(f"w{i}" for i in range(0, 300, 7)) + " and the of"),
    ]


@pytest.mark.parametrize("sizes", [{}, {"SEGMENT_POSTINGS": 150, "STRETCH": 2, "STRETCHES": 3, "BLOCK_TERMS": 20}])
def test_same_as_brute_force(spark, make_documents, odd_texts, queries, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(lexical_search, name, value)
    items = spark.createDataFrame([(i, t, 0) for i, t in queries], "item_id long, text string, score int")
    got = rank_documents(make_documents(odd_texts), items).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(odd_texts, queries)


def test_odd_rows(spark, make_documents):
    items = spark.createDataFrame([("a", "tea"), ("a", "tea")], "item_id string, text string")
    documents = make_documents([(None, "tea"), (4, "tea sun"), (4, "tea sun"), (5, "sun"), (6, None)])
    assert [(r.item_id, r.doc_id) for r in rank_documents(documents, items).collect()] == [("a", 4)] * 4
    assert rank_documents(documents.limit(0), items).collect() == []
    assert rank_documents(documents, items.limit(0)).collect() == []
