"""Documents made up for these tests: near copies, hot passages, long, empty and null texts."""

import random

import pytest

WORDS = ["der", "the", "of", "and", "über", "Ähre", "x1", "río", "tea", "sun", "Sun", "it's", "a-b", "ok.", "!!", "\x00n"]


def random_text(rng, n, vocabulary=WORDS):
    return "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "\n", "\t ", "  "]) for _ in range(n))


@pytest.fixture(scope="session")
def make_documents(spark):
    """Rows of (doc_id, text) as a documents table with columns that clash with names operators use inside."""

    def make(rows, parts=5):
        full = [(i, t, "en", "s", None if t is None else len(t), 1, "k") for i, t in rows]
        schema = "doc_id long, text string, lang string, source string, n_chars long, run int, key string"
        return spark.createDataFrame(full, schema).repartition(parts)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Texts with repeats, shared passages, and odd rows; small enough for brute force."""
    rng = random.Random(5)
    vocabulary = WORDS + [f"w{i}" for i in range(300)]
    passage = random_text(rng, 60, vocabulary)
    texts = [None, None, "", " \n\t", "one", "tea " * 70, "tea " * 70, "tea " * 45]
    for i in range(60):
        text = random_text(rng, rng.choice([3, 12, 13, 19, 20, 21, 80, 200]), vocabulary)
        texts.append(text)
        if i % 3 == 0:
            texts.append(text[:40] + passage[: rng.randrange(50, 300)] + text[40:])
        if i % 5 == 0:
            texts.append(text)
        if i % 7 == 0:
            texts.append(text.replace(" ", "  "))
    texts.append(random_text(rng, 30_000, vocabulary) + passage)
    order = list(range(len(texts)))
    rng.shuffle(order)
    return list(zip(order, texts))
