import random

from shoplens.llm.substring_dedup import remove_repeated_passages
from tests.llm.conftest import random_text


def expected(rows, width=20):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - width + 1):
            window = tuple(words[i : i + width])
            if window in seen:
                gone |= set(range(i, i + width))
            seen.add(window)
        out[doc_id] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return out


def result(documents, **options):
    return {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(documents, **options).collect()}


def test_matches_brute_force(make_documents, odd_texts):
    got = result(make_documents(odd_texts))
    assert got == expected(odd_texts)
    assert sum(v[1] > 0 for v in got.values()) > 20


def test_small_blocks_and_long_words(make_documents, monkeypatch, odd_texts):
    rng = random.Random(8)
    texts = odd_texts + [(10_000 + i, "x" * 3000 * i + " " + random_text(rng, 40) * 2) for i in range(4)]
    from shoplens.llm import wordhash

    blocks = [wordhash.Texts(None, __import__("numpy").frombuffer(t.encode(), "uint8"), __import__("numpy").array([0, len(t.encode())])) for _, t in texts if t]
    table = wordhash.word_table(wordhash.WHITESPACE, lower=False)
    whole = [wordhash.hash_words(b, table) for b in blocks]
    monkeypatch.setattr(wordhash, "PIECE_BYTES", 700)
    for block, (hashes, starts, ends, bounds) in zip(blocks, whole):
        again = wordhash.hash_words(block, table)
        assert (again[0] == hashes).all() and (again[1] == starts).all() and (again[2] == ends).all()
        assert len(hashes) == len(block.data.tobytes().split()) == bounds[-1]


def test_rows_without_id_and_empty_table(make_documents):
    text = "a b c d e f " * 8
    got = remove_repeated_passages(make_documents([(None, text), (3, text), (9, text)])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (3, 42), (9, 48)]
    assert remove_repeated_passages(make_documents([(1, "a")]).limit(0)).count() == 0
