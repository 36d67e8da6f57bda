import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shoplens.llm.byte_tokens import ByteTokenizer
from shoplens.llm.example_packing import pack_examples
from shoplens.llm.tokens import read_vocabulary
from shoplens.llm.wordhash import text_blocks


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def plain(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_a_plain_call(vocabulary, plain):
    # Made up to meet odd corners of the vocabulary's word pattern.
    parts = [" ", " ", "  ", "\n", "\t", "a", "Bc", "'s", "'", "“", "é", "1", ".", "<|endoftext|>", "\x1c", "　", "日本", "\x85", "don't"]
    rng = random.Random(2)
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(5000)] + [None]
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], names=["id", "text"])
    tokenizer = ByteTokenizer(vocabulary)
    got = [ids.tolist() for block in text_blocks([batch]) for ids in tokenizer.encode(block)]
    assert got == [plain(t) for t in texts]


def check_sequences(pieces, want, limits):
    """Every id lies in one piece, sequences keep the limits and need no padding; returns their number."""
    places, sequences = {}, {}
    for p in pieces:
        ids = np.array(want[p.doc_id][p.start : p.start + p.length], "<u4")
        assert (p.ids_crc32, p.doc_tokens, p.length) == (zlib.crc32(ids.tobytes()), len(want[p.doc_id]), len(ids))
        places.setdefault(p.doc_id, []).append((p.start, p.length))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length, p.loss_tokens))
    assert places.keys() == want.keys()
    for spans, total in [(s, len(want[d])) for d, s in places.items()] + [([x[:2] for x in s], None) for s in sequences.values()]:
        end = 0
        for start, length in sorted(spans):
            assert start == end and length > 0
            end += length
        assert end == total if total else end == limits[0] or end & (end - 1) == 0
    for members in sequences.values():
        held = [sum(m[1] for m in members), len(members), sum(m[2] for m in members)]
        assert all(h <= limit for h, limit in zip(held, limits))
    return len(sequences)


@pytest.mark.parametrize("limits", [(256, 256, None), (256, 3, None), (100, 4, 30)])
def test_limits_and_whole_examples(make_documents, odd_texts, vocabulary, plain, limits):
    want = {d: plain(t) + [1] for d, t in odd_texts}
    got = pack_examples(make_documents(odd_texts), vocabulary, *limits).collect()
    n = check_sequences(got, want, (*limits[:2], limits[2] or limits[0]))
    if limits[1] == 256:
        assert n <= sum(map(len, want.values())) / 256 + 5 * 8  # a task's last sequence falls into eight at most


def test_prompts_bear_no_loss(spark, vocabulary, plain):
    # Questions and answers made up for this test.
    rows = [(i, f"Question {i}? " + "why " * (i % 40), "because " * (i % 13)) for i in range(300)] + [(300, None, None)]
    examples = spark.createDataFrame(rows, "doc_id long, ask string, text string").repartition(2)
    got = pack_examples(examples, vocabulary, 128, 8, 40, prompt="ask").collect()
    check_sequences(got, {i: plain(a) + plain(t) + [1] for i, a, t in rows}, (128, 8, 40))
    loss = {}
    for p in got:
        loss[p.doc_id] = loss.get(p.doc_id, 0) + p.loss_tokens
    assert loss == {i: len(plain(t)) + 1 for i, _, t in rows}


def test_odd_rows(make_documents, vocabulary):
    documents = make_documents([(None, None), (4, "a"), (4, "a")])
    assert sum(r.length for r in pack_examples(documents, vocabulary).collect()) == 5
    assert pack_examples(documents.limit(0), vocabulary).count() == 0
