"""Held-out accuracy of the trained models on texts made up for these tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import language, quality, toxicity
from shoplens.llm.quality import isotonic


@pytest.fixture(scope="module")
def prose():
    """900 texts in two made-up languages; every third is marked, by a rude word family or by broken words."""
    rng = random.Random(6)
    syllables = {"aa": ["ka", "lo", "mi", "tu", "re"], "bb": ["sch", "ert", "ung", "ein", "ö"]}
    rows = []
    for i in range(900):
        lang = "aa" if i % 2 else "bb"
        words = ["".join(rng.choices(syllables[lang], k=rng.randrange(1, 5))) for _ in range(rng.randrange(5, 120))]
        marked = i % 3 == 0
        rude = words + (["grumpf" + rng.choice(["", "er", "ish", "s"])] if marked else [])
        rng.shuffle(rude)
        rows.append((i, lang, int(marked), " ".join(rude), " ".join(w + "***" if marked else w for w in words)))
    return rows


def halves(spark, prose, column):
    rows = spark.createDataFrame([(r[0], r[1], r[2], r[column]) for r in prose], "doc_id long, lang string, marked int, text string")
    odd = spark.createDataFrame([(5000, None), (5001, ""), (None, "123 !!"), (5002, "x" * 300_000)], "doc_id long, text string")
    return rows.where("doc_id % 5 > 0"), rows.where("doc_id % 5 = 0"), odd


def accuracy(scored, rows):
    return scored.join(rows, "doc_id").agg(F.avg(((F.col("score") >= 0.5) == (F.col("marked") == 1)).cast("int"))).first()[0]


def test_language(spark, prose):
    learned, held_out, odd = halves(spark, prose, 3)
    model = language.train_language_model(learned.withColumnRenamed("lang", "label"))
    found = language.identify_languages(held_out, model).join(held_out, "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.98 * held_out.count()
    got = {r.doc_id: r for r in language.identify_languages(odd, model).collect()}
    assert [got[k].lang_pred for k in (5000, 5001, None)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in got.values())
    untrained = language.train_language_model(learned.limit(0).withColumnRenamed("lang", "label"))
    assert {r.lang_pred for r in language.identify_languages(held_out, untrained).collect()} == {"und"}


def test_toxicity(spark, prose):
    learned, held_out, odd = halves(spark, prose, 3)
    model = toxicity.train_toxicity_model(learned, learned.withColumnRenamed("marked", "label"))
    assert accuracy(toxicity.score_toxicity(held_out, model), held_out) >= 0.97
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(odd, model).collect())
    assert toxicity.train_toxicity_model(learned, learned.withColumnRenamed("marked", "label").limit(0)) is None
    assert toxicity.score_toxicity(odd, None).where("score = 0").count() == 4


def test_factors_learn_what_single_terms_cannot():
    rng = np.random.default_rng(0)
    x = rng.integers(0, 2, (4000, 4)).astype(np.uint8)
    y = (x[:, 1] == x[:, 2]).astype(float)
    bias, weights, vectors = toxicity._fit(x, y, 60)
    sums = x @ vectors
    score = bias + x @ weights + 0.5 * (sums**2 - x @ vectors**2).sum(axis=1)
    assert ((score > 0) == y).mean() > 0.95


def test_toxicity_of_pairs(spark):
    """Two words are harmless alone and as common in clean texts; only both together, or neither, mark a text."""
    rng = random.Random(8)
    rows = []
    for i in range(3000):
        words = ["".join(rng.choices(["ka", "lo", "mi", "tu", "re"], k=4)) for _ in range(rng.randrange(5, 30))]
        one, other = rng.random() < 0.5, rng.random() < 0.5
        words += ["grumpf"] * one + ["zwiebel"] * other
        rng.shuffle(words)
        rows.append((i, int(one == other), " ".join(words)))
    table = spark.createDataFrame(rows, "doc_id long, marked int, text string")
    learned, held_out = table.where("doc_id % 5 > 0"), table.where("doc_id % 5 = 0")
    model = toxicity.train_toxicity_model(learned, learned.withColumnRenamed("marked", "label"))
    assert accuracy(toxicity.score_toxicity(held_out, model), held_out) >= 0.95


def test_quality(spark, prose):
    learned, held_out, odd = halves(spark, prose, 4)
    labels = learned.withColumn("label", F.col("marked")).select("doc_id", "label")
    model = quality.train_quality_model(quality.document_statistics(learned), labels)
    assert accuracy(quality.score_quality(quality.document_statistics(held_out), model), held_out) >= 0.97
    assert all(0 <= r.score <= 1 for r in quality.score_quality(quality.document_statistics(odd), model).collect())
    assert quality.train_quality_model(quality.document_statistics(learned), labels.limit(0)) is None


def test_isotonic():
    assert isotonic(np.array([0.1, 0.5, 0.3, 0.9]), np.array([1, 1, 3, 1])).tolist() == [0.1, 0.35, 0.35, 0.9]
