"""Remove lines that repeat an earlier line, but for one word.

Two lines within one word edit become equal when a word is deleted from one or
both.  Every line emits the hash of each such variant, equal variants meet, and
the earliest line of each meeting is compared word by word with the later ones.

Emitting all variants of all lines would multiply the corpus.  So equal lines are
merged first, and only a line that shares its first or its second half with
another emits variants: one edit always leaves one half as it was.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import broadcast_if_small, stage

# White space that separates words of a line, besides the blank.
SPACES = "\t\r\x0B\x0C"
ID = ["doc_id", "line"]


def _lines(documents: DataFrame) -> DataFrame:
    """Every line's words joined by single blanks, with its document and number."""
    text = F.col("text")
    spaced = reduce(or_, (text.contains(space) for space in SPACES))
    blanks = F.when(spaced, F.translate(text, SPACES, " " * len(SPACES))).otherwise(text)
    lines = F.transform(
        F.split(blanks, "\n"),
        lambda line: F.when(line.contains("  "), F.array_join(F.array_remove(F.split(line, " "), ""), " ")).otherwise(F.trim(line)),
    )
    return documents.where("doc_id is not null").select("doc_id", F.posexplode(lines).alias("line", "content"))


def _n_words() -> Column:
    blanks = F.octet_length("content") - F.octet_length(F.replace("content", F.lit(" "), F.lit("")))
    return F.when(F.col("content") == "", 0).otherwise(blanks + 1)


def _halves() -> Column:
    """Hashes of the halves that a line may share with one of as many words, one fewer or one more."""
    hashes = []
    for shorter in (F.col("size") - 1, F.col("size")):
        half = F.floor(shorter / 2).cast("int")
        first, second = (F.call_function("substring_index", "content", F.lit(" "), n) for n in (half, half - shorter))
        hashes += [F.xxhash64(F.lit("first"), shorter, first), F.xxhash64(F.lit("second"), shorter, second)]
    return F.array(*hashes)


def _variants(lines: DataFrame) -> DataFrame:
    """One row per line and variant: ``kind`` tells what it has to meet.

    0: the line without word ``i``, to meet lines of the same length without theirs;
    1: the line without any one word, to meet a line that is just that (2).
    """
    # A sequence is hashed by its words and their places.  In a variant, words after
    # the missing one stand a place further left; ``moved`` is what that changes for
    # all words up to each, summed in steps of doubling length.
    def total(hashes: str) -> Column:
        return F.aggregate(hashes, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))

    def add_before(sums: Column, step: Column) -> Column:
        return F.transform(sums, lambda x, i: x.bitwiseXOR(F.coalesce(F.get(sums, i - step), F.lit(0).cast("long"))))

    steps = F.filter(F.array(*(F.lit(1 << k) for k in range(31))), lambda step: step < F.size("words"))
    placed = (
        lines.withColumn("here", F.transform("words", lambda word, i: F.xxhash64(word, i)))
        .withColumn("left", F.transform("words", lambda word, i: F.xxhash64(word, i - 1)))
        .withColumn("moved", F.aggregate(steps, F.zip_with("here", "left", lambda a, b: a.bitwiseXOR(b)), add_before))
        .withColumn("whole", total("here"))
        .withColumn("all_left", total("left"))
        .withColumn("size", F.size("words"))
    )
    without = F.zip_with("moved", "here", lambda moved, here: F.col("all_left").bitwiseXOR(moved).bitwiseXOR(here))
    left_out = placed.select(*ID, "size", F.posexplode(without).alias("i", "hash"))
    kinds = F.array(
        F.struct(F.lit(0).alias("kind"), F.xxhash64("hash", "size", "i").alias("variant")),
        F.struct(F.lit(1).alias("kind"), F.xxhash64("hash", F.col("size") - 1).alias("variant")),
    )
    return left_out.select(*ID, F.inline(kinds)).unionByName(
        placed.select(*ID, F.lit(2).alias("kind"), F.xxhash64("whole", "size").alias("variant"))
    )


def _one_edit(a: str, b: str) -> Column:
    """Whether one word changed, added or deleted turns one array into the other."""
    same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    changed = F.size(F.filter(same, lambda equal: ~equal)) <= 1
    split = F.array_position(same, F.lit(False)).cast("int")
    size_a, size_b = F.size(a), F.size(b)
    added = F.slice(a, split + 1, F.greatest(size_a, F.lit(1))) == F.slice(b, split, F.greatest(size_b, F.lit(1)))
    deleted = F.slice(b, split + 1, F.greatest(size_b, F.lit(1))) == F.slice(a, split, F.greatest(size_a, F.lit(1)))
    return (
        F.when(size_a == size_b, changed).when(size_a == size_b + 1, added).when(size_b == size_a + 1, deleted)
        .otherwise(F.lit(False))
    )


def _near_repeats(lines: DataFrame, min_words: int) -> DataFrame:
    """Ids of those ``lines(doc_id, line, content)`` of ``min_words`` or more that are one edit away from an earlier one."""
    own = F.struct(*ID)
    words = F.split("content", " ")
    variants = _variants(lines.select(*ID, words.alias("words")))
    meetings = variants.groupBy("variant").agg(
        *(F.min(F.when(F.col("kind") == k, own)).alias(f"first{k}") for k in range(3)), F.count(F.lit(1)).alias("n")
    )
    earliest = F.when(F.col("kind") == 0, F.col("first0")).when(F.col("kind") == 1, F.col("first2")).otherwise(F.col("first1"))
    pairs = (
        variants.join(meetings.where("n > 1"), "variant")
        .select(*ID, earliest.alias("earlier"))
        .where(F.col("earlier") < own)
        .select(*ID, F.col("earlier.doc_id").alias("other_doc"), F.col("earlier.line").alias("other_line"))
        .distinct()
    )
    others = lines.select(F.col("doc_id").alias("other_doc"), F.col("line").alias("other_line"), words.alias("other_words"))
    long_enough = lines.select(*ID, words.alias("words")).where(F.size("words") >= min_words)
    own_words = long_enough.join(broadcast_if_small(stage(pairs, "near-line-pairs")), ID)
    return (
        others.join(own_words, ["other_doc", "other_line"]).where(_one_edit("words", "other_words"))
        .select(*ID).distinct()
    )


def repeated_lines(documents: DataFrame, min_words: int, near_min_words: int) -> DataFrame:
    """``doc_id`` and the numbers of its lines that repeat an earlier line."""
    lines = stage(
        _lines(documents).withColumn("size", _n_words()).where(F.col("size") >= min_words).select(
            *ID,
            F.unhex(F.md5("content")).alias("content"),
            F.when(F.col("size") >= near_min_words - 1, _halves()).alias("halves"),
        ),
        "lines",
    )
    distinct = stage(
        lines.groupBy("content").agg(
            F.min(F.struct(*ID)).alias("first"), F.first("halves").alias("halves"), F.count(F.lit(1)).alias("copies")
        ),
        "distinct-lines",
    )
    halves = distinct.select("first.*", F.explode(F.array_distinct("halves")).alias("half"))
    shared = halves.groupBy("half").count().where("count > 1").select("half")
    candidates = stage(halves.join(shared, "half").select(*ID).distinct(), "near-line-ids")
    near = _near_repeats(stage(_lines(documents).join(broadcast_if_small(candidates), ID), "near-lines"), near_min_words)

    repeated = (
        distinct.select("content", "copies", "first.*")
        .join(near.withColumn("near", F.lit(True)), ID, "left")
        .where(F.col("near") | (F.col("copies") > 1))
        .select("content", "near", F.struct(*ID).alias("first"))
    )
    return (
        lines.select(*ID, "content").join(repeated, "content")
        .where(F.col("near").isNotNull() | (F.struct(*ID) != F.col("first")))
        .groupBy("doc_id")
        .agg(F.collect_set("line").alias("repeats"))
    )


def remove_repeated_lines(documents: DataFrame, min_words: int = 1, near_min_words: int = 7) -> DataFrame:
    """The documents without lines that occur earlier in the corpus.

    Earlier means in a document of smaller ``doc_id``, or further up in its own.
    Lines are compared by their words; those of ``near_min_words`` or more also
    count as repeated when one word changed, added or deleted makes them equal to
    an earlier line, which may be a word shorter than that.  Lines are judged on
    the texts as given.  Empty lines always stay, as do lines of fewer than
    ``min_words`` words.

    Returns all columns, with ``text`` holding the kept lines, and ``n_lines`` and
    ``n_removed`` (in place of columns of these names).  A null text stays null with
    0 lines.  A row without ``doc_id`` is left whole.  Rows repeating a ``doc_id``
    lose the lines that repeat in any of them.
    """
    repeats = repeated_lines(documents, min_words, near_min_words)
    rows = documents.select(F.col("doc_id").alias("doc_id"), F.struct("*").alias("row")).join(repeats, "doc_id", "left")
    rows = rows.withColumn("lines", F.split("row.text", "\n"))
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("repeats"))
    # Naming the lines twice makes Spark split the text once and not for every line.
    kept = F.array_join(F.transform(places, lambda i: F.get("lines", i)), "\n")
    text = F.when(F.col("repeats").isNull() | F.col("lines").isNull(), F.col("row.text")).otherwise(kept)
    counts = {
        "n_lines": F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")).cast("long"),
        "n_removed": F.when(F.col("repeats").isNull(), 0).otherwise(F.size("repeats")).cast("long"),
    }
    columns = [text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns if c not in counts]
    return rows.select(*columns, *(c.alias(name) for name, c in counts.items()))
