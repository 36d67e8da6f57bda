"""Exact duplicates by a tree merge of sorted digest runs.

Every document becomes one small digest row, dealt by its id into many runs.
A round merges ``fan_in`` neighbouring runs: rows of the same digest meet,
and only the best of them goes on to the next round, until a single run is
left.  The answer then goes back the way the digests came.  A text copied into
a third of the corpus is thereby reduced inside every run first, and no round
brings more than ``fan_in`` rows of one digest together per merged run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stage

WHITESPACE = " \t\n\x0b\x0c\r"


def _parent(level: int, run_bits: int, fan_in_bits: int) -> Column:
    """The run that holds a document's digest after ``level`` rounds."""
    return F.shiftright("run", min(level * fan_in_bits, run_bits))


def exact_duplicates(documents: DataFrame, run_bits: int = 12, fan_in_bits: int = 6) -> DataFrame:
    """One row per input row with the document that stays for its text.

    Texts are equal when they are the same after white space is deleted; a null
    text counts as empty.  Of equal texts the one with the most characters
    stays, then the smallest ``doc_id``.  Digests are SHA-256 and are verified
    by the length of the normalised text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  Rows repeating
    a ``doc_id`` count towards ``group_size`` one by one and share ``kept``; a
    row without ``doc_id`` stays only where no equal text has one.  An empty
    table gives an empty result; other input columns are ignored.

    ``2 ** run_bits`` runs merge ``2 ** fan_in_bits`` at a time.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    normal = F.translate(text, WHITESPACE, "")
    digests = stage(
        documents.select("doc_id", F.char_length(text).alias("chars"), normal.alias("normal")).select(
            "doc_id",
            "chars",
            F.unhex(F.sha2("normal", 256)).alias("digest"),
            F.octet_length("normal").alias("size"),
            F.pmod(F.xxhash64("doc_id"), F.lit(1 << run_bits)).cast("int").alias("run"),
        ),
        "digest-runs",
    )
    # Smallest first: longest text, then rows with an id, then the smallest id.
    best = F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").isNull().alias("no_id"), "doc_id")

    rounds = -(-run_bits // fan_in_bits)
    key = ["run", "digest", "size"]
    first_merge = (
        digests.select(_parent(1, run_bits, fan_in_bits).alias("run"), "digest", "size", best.alias("best"))
        .groupBy(*key)
        .agg(F.min("best").alias("best"), F.count(F.lit(1)).alias("members"))
    )
    merged = first_merge
    for _ in range(1, rounds):
        merged = (
            merged.withColumn("run", F.shiftright("run", fan_in_bits))
            .groupBy(*key)
            .agg(F.min("best").alias("best"), F.sum("members").alias("members"))
        )
    # A text held by one document needs no answer.
    shared = merged.where("members > 1").select(
        "digest", "size", F.col("best.doc_id").alias("keep_id"), F.col("members").alias("group_size")
    )
    answers = first_merge.select(*key).join(shared, ["digest", "size"])
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (
        digests.withColumn("run", _parent(1, run_bits, fan_in_bits))
        .join(answers, key, "left")
        .select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )
