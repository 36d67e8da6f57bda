"""One job per corpus operator: each reads whole stored tables and returns one row per document or piece."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.decontamination import benchmark_overlap
from shoplens.llm.exact_dedup import exact_duplicates
from shoplens.llm.example_packing import pack_examples
from shoplens.llm.hard_negatives import mine_hard_negatives
from shoplens.llm.language import identify_languages, train_language_model
from shoplens.llm.lexical_search import rank_documents
from shoplens.llm.line_dedup import remove_repeated_lines
from shoplens.llm.ngram_join import near_duplicates
from shoplens.llm.packing import pack_documents
from shoplens.llm.quality import document_statistics, score_quality, train_quality_model
from shoplens.llm.storage import read_corpus_table, stage
from shoplens.llm.substring_dedup import remove_repeated_passages
from shoplens.llm.token_matrices import token_matrices
from shoplens.llm.tokens import read_vocabulary
from shoplens.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model

# A document counts as toxic, or as good, from this score on.
PREDICTED_FROM = 0.3


def _fold(parts: int) -> Column:
    """A fixed fold of a document, so that figures on held-out documents stay comparable."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def _predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= PREDICTED_FROM).cast("int")
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", predicted.alias("predicted"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document keeps once repeated passages of 20 words are gone."""
    kept = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat a passage of the benchmark, and the items they come from."""
    found = benchmark_overlap(
        read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _fold(3) == 1
    learned = documents.where(~held_out).select("doc_id", "text", F.col("lang").alias("label"))
    found = identify_languages(documents, train_language_model(learned))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "accepted")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 4096."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents"), read_vocabulary())


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines that occur, or nearly occur, earlier."""
    kept = remove_repeated_lines(read_corpus_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_removed", "text")


def packed_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as binary matrices of token ids, 4096 to a row."""
    return token_matrices(read_corpus_table(spark, data_dir, "documents"), read_vocabulary())


def ngram_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(read_corpus_table(spark, data_dir, "documents"), n=3, percent=90)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for every text that occurs more than once."""
    return exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel | None:
    """The model that the stored labels teach, the held-out quarter of documents aside."""
    documents, labels = (read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    return train_toxicity_model(documents, labels.where(_fold(4) != 2).select("doc_id", F.col("toxic").alias("label")))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labels."""
    scores = score_toxicity(read_corpus_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir))
    return _predictions(scores, _fold(4) == 2)


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    documents, labels = (read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = _fold(5) == 0
    statistics = stage(document_statistics(documents), "document-statistics")
    model = train_quality_model(statistics, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    return _predictions(score_quality(statistics, model), held_out)


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return rank_documents(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "benchmark"))


def example_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in sequences of 2048 for instruction training."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pack_examples(read_corpus_table(spark, data_dir, "documents"), vocabulary)


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector.

    Every seventh vector takes the next of the ten labels first, so that near
    copies of one vector also occur under different labels.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    embeddings = read_corpus_table(spark, data_dir, "embeddings").withColumn("label", moved)
    return mine_hard_negatives(embeddings, F.col("vec_id") % 100 == 0)
