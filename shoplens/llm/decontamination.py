"""Find benchmark passages in documents by winnowed fingerprints.

A text is a sequence of words.  Its fingerprints are hashes of ``GRAM`` words in
a row, of which only the smallest in every ``window - GRAM + 1`` neighbours is
kept.  Two texts that share ``window`` words in a row share such a minimum, so
joining on kept fingerprints misses no shared passage.  Each hit is then extended
to all windows around it, and only those with the same words as a benchmark window count.

The benchmark is the small side: its fingerprints are broadcast in blocks of a
fixed number of rows, so a larger benchmark takes more passes, not more memory.
Documents are read where they lie; only hits are shuffled.

Many documents may hold a passage that many items share.  Equal windows of all items
are one row with the name of their set of items, so such a document meets each window
once, and the items are looked up once per document and set.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import broadcast_if_small, stage

GRAM = 4
# Benchmark fingerprints that one pass sends to every executor (8 bytes each).
BLOCK_ROWS = 200_000

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_array(text: Column) -> Column:
    """Words of letters, digits and all non-ASCII characters, A-Z in lower case; none for null."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    folded = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))
    words = F.array_remove(F.split(folded, NOT_A_WORD), "")
    return F.coalesce(words, F.array().cast("array<string>"))


def _joined(hashes: str, distance: int) -> Column:
    """Hash every element together with the one ``distance`` places on."""
    ahead = F.slice(hashes, distance + 1, F.greatest(F.size(hashes) - distance, F.lit(0)))
    return F.zip_with(hashes, ahead, lambda here, there: F.xxhash64(here, there))


def _fingerprints(texts: DataFrame, window: int) -> DataFrame:
    """Add ``key`` and ``at`` (a fingerprint and its word position), one row per kept one.

    The first row of every text has ``first`` set; a text shorter than a window
    has that row alone, with a null ``key``.
    """
    span = window - GRAM + 1
    i = F.col("i")
    low, before = (F.array_min(F.slice("grams", start, span)) for start in (i + 1, F.greatest(i, F.lit(1))))
    # The minimum moves on when a smaller hash enters the window or the old one leaves it.
    moved = (low != before) | (F.get("grams", i - 1) == before)
    return (
        texts.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
        .withColumn("pairs", _joined("hashes", 1))
        .withColumn("grams", _joined("pairs", 2))
        .withColumn("grams", F.when(F.size("words") >= window, F.slice("grams", 1, F.size("words") - GRAM + 1)))
        .select(*texts.columns, "grams", F.posexplode_outer("grams").alias("i", "gram"))
        .where(i.isNull() | (i == 0) | ((i <= F.size("words") - window) & moved))
        .select(
            *texts.columns,
            F.coalesce(i == 0, F.lit(True)).alias("first"),
            low.alias("key"),
            (i + F.array_position(F.slice("grams", i + 1, span), low) - 1).cast("int").alias("at"),
        )
    )


def _items(benchmark: DataFrame) -> DataFrame:
    """Benchmark texts as word arrays; items with the same words become one row with all their ids."""
    words = benchmark.select(F.col("item_id").cast("string").alias("item_id"), word_array(F.col("text")).alias("words"))
    return words.where(F.size("words") > 0).groupBy("words").agg(F.collect_set("item_id").alias("items"))


def _set_name() -> Column:
    """A name for the set of items in ``items``."""
    return F.md5(F.to_json(F.struct(F.array_sort("items").alias("items"))))


def _item_windows(items: DataFrame, window: int) -> DataFrame:
    """Every distinct window of the benchmark with all its ``items``."""
    starts = F.sequence(F.lit(1), F.size("words") - window + 1)
    return (
        items.select("items", F.explode(F.transform(starts, lambda i: F.slice("words", i, window))).alias("item_words"))
        .groupBy("item_words")
        .agg(F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
        .select(F.xxhash64("item_words").alias("item_key"), "item_words", "items", _set_name().alias("set_name"))
    )


def _long_hits(documents: DataFrame, keys: DataFrame, item_windows: DataFrame, window: int) -> DataFrame:
    """Windows shared with the benchmark, and at least one row per document."""
    margin, size = window - GRAM, F.size("words")
    starts = F.sequence(F.greatest(F.col("at") - margin, F.lit(0)), F.least("at", size - window))
    around = F.transform(starts, lambda i: F.struct(i.alias("start"), F.slice("words", i + 1, window).alias("here")))
    # Whole word arrays must not leave this step: a long document has many hits.
    windows = (
        _fingerprints(documents, window)
        .join(F.broadcast(keys.withColumn("known", F.lit(True))), "key", "left")
        .where(F.col("first") | F.col("known"))
        .select("doc_id", size.cast("long").alias("n_words"), F.when(F.col("known"), around).alias("around"))
        .select("doc_id", "n_words", F.inline_outer("around"))
        # A document's row without a window matches nothing; its own key keeps such rows apart.
        .withColumn("here_key", F.when(F.col("here").isNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64("here")))
    )
    same = (F.col("here_key") == F.col("item_key")) & (F.col("here") == F.col("item_words"))
    span = F.struct("start", (F.col("start") + window).alias("end"))
    return windows.join(broadcast_if_small(item_windows.drop("items"), BLOCK_ROWS), same, "left").select(
        "doc_id", "n_words", F.when(F.col("set_name").isNotNull(), span).alias("span"), "set_name"
    )


def _short_hits(documents: DataFrame, short_items: DataFrame, lengths: list[int]) -> DataFrame:
    """Occurrences of items shorter than a window, each found as a whole."""
    keyed = short_items.select(
        F.size("words").alias("length"), F.xxhash64("words").alias("key"), F.col("words").alias("item_words"), "set_name"
    )
    places = (
        documents.select("doc_id", "words", F.posexplode("words").alias("at", "word"))
        .select("doc_id", "words", "at", F.explode(F.array(*map(F.lit, lengths))).alias("length"))
        .where(F.col("at") + F.col("length") <= F.size("words"))
        .withColumn("key", F.xxhash64(F.slice("words", F.col("at") + 1, F.col("length"))))
    )
    return (
        places.join(F.broadcast(keyed), ["length", "key"])
        .where(F.slice("words", F.col("at") + 1, F.col("length")) == F.col("item_words"))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.struct(F.col("at").alias("start"), (F.col("at") + F.col("length")).alias("end")).alias("span"),
            "set_name",
        )
    )


def _in_blocks(table: DataFrame, rows: int) -> list[DataFrame]:
    """Split a staged table into disjoint parts of about ``rows`` rows; at least one part."""
    parts = -(-table.count() // rows) or 1
    if parts == 1:
        return [table]
    return [table.where(F.pmod(F.xxhash64("key", F.lit(parts)), F.lit(parts)) == part) for part in range(parts)]


def _covered(spans: Column) -> Column:
    """Number of words inside the union of half-open spans."""
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("upto"))

    def add(done: Column, span: Column) -> Column:
        upto = F.greatest(done["upto"], span["end"])
        return F.struct((done["words"] + upto - F.greatest(done["upto"], span["start"])).alias("words"), upto.alias("upto"))

    # In order of start, so a span adds only what lies beyond the words already covered.
    merged = F.aggregate(
        F.array_sort(spans),
        start,
        lambda done, span: F.when(span["end"] <= done["upto"], done).otherwise(add(done, span)),
    )
    return merged["words"].cast("long")


def benchmark_overlap(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20
) -> DataFrame:
    """Mark the words of every document that lie in a passage of a benchmark item.

    A passage is ``window`` consecutive words of an item, or the whole item
    where it is shorter.  Returns ``doc_id, n_words, n_hit, items, spans,
    contaminated``: hit words, ids (as text, sorted) of the items found, word
    spans ``[start, end)``, and whether at least one word in ``one_in`` is a hit.

    A null or empty text has no words and is never contaminated.  Items without
    words match nothing; an item without ``item_id`` marks words but is not
    listed.  Rows repeating a ``doc_id`` are merged into one row.
    """
    if window <= GRAM:
        raise ValueError(f"window must be over {GRAM} words")
    items = stage(_items(benchmark), "benchmark-items")
    long_items = items.where(F.size("words") >= window)
    keys = stage(_fingerprints(long_items, window).select("key").distinct(), "benchmark-fingerprints")
    item_windows = stage(_item_windows(long_items, window), "benchmark-windows")
    texts = documents.select("doc_id", word_array(F.col("text")).alias("words"))
    hits = [_long_hits(texts, block, item_windows, window) for block in _in_blocks(keys, BLOCK_ROWS)]

    short = items.where(F.size("words") < window).select("*", F.xxhash64("words").alias("key"), _set_name().alias("set_name"))
    lengths = [row[0] for row in short.select(F.size("words")).distinct().collect()]
    if lengths:
        hits += [_short_hits(texts, block.drop("key"), lengths) for block in _in_blocks(short, BLOCK_ROWS)]

    found = stage(reduce(DataFrame.unionByName, hits), "benchmark-hits")
    sets = item_windows.select("set_name", "items").unionByName(short.select("set_name", "items")).dropDuplicates(["set_name"])
    named = found.where("set_name is not null").select("doc_id", "set_name").distinct().join(sets, "set_name").select("doc_id", "items")
    n_hit = F.col("n_hit")
    return (
        found.drop("set_name").unionByName(named, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.max("n_words").alias("n_words"),
            F.collect_set("span").alias("spans"),
            F.collect_set("items").alias("items"),
        )
        .select(
            "doc_id",
            "n_words",
            _covered(F.col("spans")).alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
            F.array_sort("spans").alias("spans"),
        )
        .withColumn("contaminated", (n_hit > 0) & (n_hit * one_in >= F.col("n_words")))
    )
