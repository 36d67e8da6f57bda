import hashlib
import re

from shoplens.llm.exact_dedup import exact_duplicates


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    out = set()
    for normal, members in groups.items():
        keep = min(members)[1]
        digest = hashlib.sha256(normal.encode()).hexdigest()
        out |= {(doc_id, keep, len(members), doc_id == keep, digest) for _, doc_id in members}
    return out


def test_matches_grouping_by_text(make_documents, odd_texts):
    got = exact_duplicates(make_documents(odd_texts))
    assert {tuple(r) for r in got.collect()} == expected(odd_texts)


def test_hot_text_and_other_tree_shapes(make_documents):
    rows = [(i, "same text" if i % 3 else f"text {i}") for i in range(900)]
    for run_bits, fan_in_bits in ((1, 1), (5, 2), (12, 6)):
        got = exact_duplicates(make_documents(rows), run_bits, fan_in_bits)
        assert {tuple(r) for r in got.collect()} == expected(rows)


def test_repeated_null_ids_and_empty_table(make_documents):
    got = exact_duplicates(make_documents([(7, "a b"), (7, "a b"), (None, "ab  "), (None, "c")])).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in got if r.group_size == 3) == [
        (False, 7, None, 3, False), (False, 7, None, 3, False), (True, 0, None, 3, True)
    ]
    assert [(r.doc_id, r.keep_id, r.kept) for r in got if r.group_size == 1] == [(None, None, True)]
    assert exact_duplicates(make_documents([(1, "a")]).limit(0)).count() == 0
