import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplens.llm.packing import OpenSequences, pack_documents
from shoplens.llm.token_matrices import fit_rows, token_matrices
from shoplens.llm.tokens import read_vocabulary

# Made up to meet odd corners of the vocabulary's word pattern.
ODD = ["don't we'll I'M", "x²y 3½ café café", "ΣΑΣ İstanbul", "a b c", "<|endoftext|> end", "a <|endoftext|>b  <|startoftext|>", "日本語、 テスト。", "..!? --", "ﬁne Å K"]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def token_ids(odd_texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = odd_texts + [(1000 + i, t) for i, t in enumerate(ODD)]
    return rows, {d: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for d, t in rows}


def test_pieces_and_sequences(make_documents, vocabulary, token_ids):
    rows, want = token_ids
    got = pack_documents(make_documents(rows), vocabulary, capacity=256).collect()
    pieces, sequences = {}, {}
    for r in got:
        ids = np.array(want[r.doc_id][r.start : r.start + r.length], "<u4")
        assert (r.start, r.length, r.ids_crc32) == (256 * r.piece, len(ids), zlib.crc32(ids.tobytes()))
        pieces.setdefault(r.doc_id, []).append(r.length)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert {d: sum(p) for d, p in pieces.items()} == {d: len(ids) for d, ids in want.items()}
    assert all(sorted(p, reverse=True)[:-1] == [256] * (len(p) - 1) for p in pieces.values())
    for members in sequences.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.03 * sum(map(len, want.values())) / 256 + 1


def test_fullest_sequence_closes_first():
    sequences = OpenSequences(10, 2)
    assert [sequences.put(n) for n in (6, 7, 8)] == [(0, 0), (1, 0), (2, 0)]
    assert sequences.put(2) == (1, 7)  # the sequence with 2 free places has closed
    assert sequences.put(4) == (0, 6)


def test_matrices_hold_all_tokens(make_documents, vocabulary, token_ids):
    rows, want = token_ids
    found = {d: [None] * len(ids) for d, ids in want.items()}
    for m in token_matrices(make_documents(rows), vocabulary, capacity=128).collect():
        ids = np.frombuffer(m.input_ids, "<u2").reshape(m.rows, m.width)
        positions = np.frombuffer(m.position_ids, "<u2").reshape(m.rows, m.width)
        ends = [[0] for _ in range(m.rows)]
        for s in m.segments:
            here = slice(s.offset, s.offset + s.length)
            found[s.doc_id][s.start : s.start + s.length] = ids[s.row, here].tolist()
            assert positions[s.row, here].tolist() == list(range(s.length))
            ends[s.row].append(here.stop)
        assert ends == m.cu_seqlens
    assert found == want


def test_wide_ids_are_refused(make_documents, vocabulary):
    wide = vocabulary.replace('"id": 49407' if '"id": 49407' in vocabulary else '"id":49407', '"id": 65536', 1)
    assert wide != vocabulary
    with pytest.raises(ValueError):
        token_matrices(make_documents([(1, "a")]), wide)


def test_best_fit_decreasing():
    assert fit_rows([3, 7, 4, 6], 10) == ([(0, 7), (0, 0), (1, 6), (1, 0)], 2)
    places, rows = fit_rows([10, 1, 5, 5, 9], 10)
    assert rows == 3 and places[1] == (1, 9)


def test_odd_rows(make_documents, vocabulary):
    documents = make_documents([(None, None), (4, "a"), (4, "a")])
    assert sorted(r.length for r in pack_documents(documents, vocabulary).collect()) == [1, 2, 2]
    assert pack_documents(documents.limit(0), vocabulary).count() == 0
    assert token_matrices(documents.limit(0), vocabulary).count() == 0
