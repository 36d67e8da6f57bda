"""The stored-table jobs over whole tables with nulls, repeats and copies, against plain Python."""

import hashlib
import os
import zlib

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplens.llm import jobs
from tests.llm import test_decontamination, test_exact_dedup, test_hard_negatives, test_lexical_search, test_ngram_join, test_substring_dedup


@pytest.fixture(scope="module")
def table(odd):
    return lambda name, columns: duckdb.sql(f"SELECT {columns} FROM read_parquet('{odd}/{name}.parquet')").fetchall()


@pytest.fixture(scope="module")
def documents(table):
    return table("documents", "doc_id, text")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def rows_of(frame, *columns):
    rows = frame.select(*columns).collect()
    assert len(rows) == len({tuple(r) for r in rows})
    return {tuple(r) for r in rows}


def test_stored_substring_dedup(spark, odd, documents):
    want = {(d, n, gone, sha256(text)) for d, (n, gone, text) in test_substring_dedup.expected(documents).items()}
    assert rows_of(jobs.substring_dedup(spark, odd), "doc_id", "n_words", "n_removed", "kept_sha256") == want


def test_stored_decontamination(spark, odd, documents, table):
    found = test_decontamination.expected(documents, table("benchmark", "item_id, text"))
    want = {(d, n, hit, len(items), sha256(",".join(items)), bad) for d, (n, hit, items, bad) in found.items()}
    columns = ("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert rows_of(jobs.decontamination(spark, odd), *columns) == want
    assert any(w[-1] for w in want)


def test_stored_exact_dedup(spark, odd, documents):
    got = rows_of(jobs.exact_dedup(spark, odd), "doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert got == test_exact_dedup.expected(documents)


def test_stored_ngram_jaccard(spark, odd, documents):
    want = {(d, size, component) for d, (size, component) in test_ngram_join.expected(documents, 3, 90).items()}
    assert rows_of(jobs.ngram_jaccard(spark, odd), "doc_id", "n_shingles", "component_id") == want


def test_stored_lexical_search(spark, odd, documents, table):
    want = set(test_lexical_search.brute_force(documents, table("benchmark", "item_id, text")))
    assert rows_of(jobs.lexical_search(spark, odd), "item_id", "rank", "doc_id", "score") == want


def test_stored_hard_negatives(spark, odd, table):
    vectors = table("embeddings", "vec_id, CASE WHEN vec_id % 7 = 0 THEN (label + 1) % 10 ELSE label END, embedding")
    want = set(test_hard_negatives.brute_force(vectors, lambda i: i % 100 == 0))
    columns = ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    assert rows_of(jobs.hard_negatives(spark, odd), *columns) == want


@pytest.mark.parametrize(
    ("job", "vocabulary", "capacity"), [(jobs.best_fit_packing, "word_bpe_49k.json", 4096), (jobs.example_packing, "byte_bpe_50k.json", 2048)]
)
def test_packing(spark, odd, documents, job, vocabulary, capacity):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], vocabulary))
    ids = {d: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4") for d, text in documents}
    places, sequences = {d: [] for d in ids}, {}
    for r in job(spark, odd).collect():
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        places[r.doc_id].append((r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces, size in [(p, len(ids[d])) for d, p in places.items()] + [(s, None) for s in sequences.values()]:
        end = 0
        for start, length in sorted(pieces):
            assert start == end
            end += length
        assert end == size if size else end <= capacity
    assert len(sequences) <= 1.1 * sum(map(len, ids.values())) / capacity + 1


@pytest.mark.parametrize(("job", "parts", "aside", "label"), [(jobs.toxicity, 4, 2, "toxic"), (jobs.quality, 5, 0, "quality")])
def test_scores(spark, odd, documents, table, job, parts, aside, label):
    rows = job(spark, odd).collect()
    assert sorted(r.doc_id for r in rows) == sorted(d for d, _ in documents)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == aside) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in rows)
    truth = {d: v for d, v in table("labels", f"doc_id, {label}") if v is not None}
    judged = [r.predicted == truth[r.doc_id] for r in rows if r.held_out and r.doc_id in truth]
    assert np.mean(judged) > 0.8


def test_languages(spark, odd, table):
    truth = {d: (text, lang) for d, text, lang in table("documents", "doc_id, text, lang")}
    rows = jobs.language_id(spark, odd).collect()
    assert sorted(r.doc_id for r in rows) == sorted(truth)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in rows)
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in truth[r.doc_id][0] or "")) for r in rows)
    judged = [r.lang_pred == truth[r.doc_id][1] for r in rows if r.held_out and r.lang_pred != "und" and truth[r.doc_id][1]]
    assert np.mean(judged) > 0.95
