"""Join documents by the Jaccard similarity of their word n-grams.

Documents are the rows and n-grams the columns of a sparse 0/1 matrix ``M``; the
product of ``M`` with its transpose counts shared n-grams.  The work is to form
only the blocks of that product that can matter:

1. *Size bound.*  Two sets of given sizes reach the threshold only if they differ
   in at most ``d`` n-grams.  The columns are cut into more than ``d`` blocks, so
   at least one column block is the same in both rows.  Every row emits a hash
   per column block; rows that share none are never compared.
2. *Parities.*  Rows that meet in a column block mostly share a passage and little
   else.  A short bit string per row, with the parity of the n-grams that fall on
   each bit, bounds from below in how many n-grams two rows differ.  Only pairs
   that may still reach the threshold go on.
3. *Row blocks.*  Rows connected by such pairs form a group.  A task takes a group,
   or two blocks of a large one, accumulates the overlap counts and keeps pairs
   that reach the threshold.

Rows with the same n-grams are merged beforehand, and tasks return a spanning
star per cluster rather than its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.llm.components import connected_components
from shoplens.llm.storage import broadcast_if_small, stage
from shoplens.llm.wordhash import WHITESPACE, Texts, hash_words, mix, text_blocks, windows, word_table

# Documents and n-grams in one row block; a task holds two.
BLOCK_DOCUMENTS = 2048
BLOCK_NGRAMS = 1_000_000
# Rows that meet in one column block up to which they are paired; beyond it all of them form a group.
PAIRED_ROWS = 64
# Columns multiplied at once, and the column count up to which pairs are added one by one.
COLUMNS = 2048
SPARSE_COLUMN = 16
# Ways to cut the columns that a row with many empty blocks tries.
CUTS = 8

_TABLE = word_table(WHITESPACE, lower=True)
# What tells rows apart that repeat a document's id.
_ROW = ["doc_id", "n_shingles", "ngrams_hash"]


def ngram_sets(texts: Texts, n: int) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of every text; a shorter text is one n-gram, an empty one has none."""
    hashes, _, _, bounds = hash_words(texts, _TABLE)
    grams = windows(hashes, n)
    out = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= n:
            out.append(np.unique(grams[start : end - n + 1]))
        else:
            words = hashes[start:end]
            out.append(mix(windows(words, len(words)) + np.uint64(len(words))) if len(words) else words)
    return out


def _size_levels(largest: int, percent: int) -> np.ndarray:
    """Smallest set size of each level; linked sets lie in the same level or the next."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array(starts + [starts[-1] * 100 // percent + 1])


def _block_hashes(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """Hashes of each row's column blocks, once for its size level and once for the level below."""
    sizes = np.array([len(s) for s in sets])
    starts = _size_levels(int(sizes.max(initial=1)), percent)
    found: list[list[np.ndarray]] = [[] for _ in sets]
    for below in (0, 1):
        level = np.searchsorted(starts, sizes, "right") - 1 - below
        differ = np.where(level >= 0, (starts[np.maximum(level, 0) + 1] - 1) * (100 - percent) // percent, 0)
        spare = np.where(differ > 0, differ // 8 + 1, 0)
        rows = np.flatnonzero((sizes > 0) & (level >= 0))
        for cut in range(CUTS):
            if not len(rows):
                break
            count = (differ + spare + 1)[rows]
            owner = np.repeat(np.arange(len(rows)), sizes[rows])
            grams = np.concatenate([sets[r] for r in rows])
            if cut:
                grams = mix(grams + np.uint64(cut))
            part = (((grams >> np.uint64(32)) * count[owner].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
            first_part = np.cumsum(count) - count
            slot = first_part[owner] + part
            order = np.argsort(slot, kind="stable") if cut else slice(None)
            slot, grams = slot[order], grams[order]
            edges = np.flatnonzero(np.diff(slot, prepend=-1))
            label = np.arange(count.sum()) - np.repeat(first_part, count)
            label = mix(((label * CUTS + cut) * 1024 + np.repeat(level[rows], count)).astype(np.uint64))
            totals = np.zeros(count.sum(), np.uint64)
            totals[slot[edges]] = np.add.reduceat(mix(grams), edges)
            filled = np.zeros(count.sum(), bool)
            filled[slot[edges]] = True
            # A row with few empty blocks shares a filled one with each partner; others try another cut.
            many = np.add.reduceat((~filled).astype(np.int64), first_part) > spare[rows]
            if cut == CUTS - 1:
                filled |= np.repeat(many, count)
            # 48 bits hardly ever agree by chance, and take less room on their way to one another.
            hashes = (mix(totals ^ label) >> np.uint64(16)).view(np.int64)
            for i, row in enumerate(rows):
                here = slice(first_part[i], first_part[i] + count[i])
                found[row].append(hashes[here][filled[here]])
            rows = rows[many]
    return [np.concatenate(f) if f else np.zeros(0, np.int64) for f in found]


def _parity(grams: np.ndarray) -> bytes:
    """Per bit, whether an odd number of n-grams falls on it; at least two bits for every n-gram."""
    bits = max(64, 1 << (2 * len(grams)).bit_length())
    return np.packbits(np.bincount((grams & np.uint64(bits - 1)).view(np.int64), minlength=bits) & 1).tobytes()


def _least_difference(a: bytes, b: bytes) -> int:
    """A lower bound of the number of n-grams that only one of two rows has."""
    if len(a) > len(b):
        a, b = b, a
    short, long = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    return int(np.bitwise_count(short ^ np.bitwise_xor.reduce(long.reshape(-1, len(short)))).sum())


def _per_row(documents: DataFrame, n: int, column: str, kind: str, values: Callable[[list[np.ndarray]], pa.Array]) -> DataFrame:
    """Per document: number of n-grams, a hash of them all, and a column of what ``values`` makes of the sets."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_blocks(batches):
            sets = ngram_sets(texts, n)
            whole = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
            sizes = pa.array([len(s) for s in sets], pa.int64())
            yield pa.record_batch([texts.ids, sizes, pa.array(whole), values(sets)], names=[*_ROW, column])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, f"doc_id long, n_shingles long, ngrams_hash long, {column} {kind}"
    )


def _matrix_rows(documents: DataFrame, n: int) -> DataFrame:
    """Per document: number of n-grams, a hash of them all, and parities."""
    return _per_row(documents, n, "parity", "binary", lambda sets: pa.array([_parity(s) for s in sets], pa.binary()))


def _column_blocks(documents: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document: number of n-grams, a hash of them all, and hashes of its column blocks.

    The hashes take about as much room as the texts, so they are not stored but
    made where they are needed.
    """

    def blocks(sets: list[np.ndarray]) -> pa.Array:
        hashes = _block_hashes(sets, percent)
        offsets = np.concatenate(([0], np.cumsum([len(h) for h in hashes]))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(hashes)))

    return _per_row(documents, n, "blocks", "array<long>", blocks)


def _likely_links(rows: DataFrame, blocks: DataFrame, percent: int) -> DataFrame:
    """Edges ``a, b`` that connect any two rows that may reach the threshold."""
    blocks = blocks.select("doc_id", "n_shingles", F.explode("blocks").alias("block"))
    block = Window.partitionBy("block")
    meetings = blocks.select(
        "*", F.count(F.lit(1)).over(block).alias("rows"), F.min("doc_id").over(block).alias("first")
    ).where("rows > 1")
    meetings = stage(meetings, "ngram-meetings")

    many = meetings.where((F.col("rows") > PAIRED_ROWS) & (F.col("doc_id") != F.col("first")))
    many = stage(many.select(F.col("doc_id").alias("a"), F.col("first").alias("b")).distinct(), "ngram-crowds")
    crowds = connected_components(many).select(F.col("node").alias("doc_id"), F.col("component").alias("crowd"))

    few = stage(meetings.where(F.col("rows") <= PAIRED_ROWS).join(crowds, "doc_id", "left"), "ngram-pairing")
    a, b = (
        few.select("block", F.col("doc_id").alias(x), F.col("n_shingles").alias(f"{x}_size"), F.col("crowd").alias(f"{x}_crowd"))
        for x in "ab"
    )
    in_size = F.least("a_size", "b_size") * 100 >= F.greatest("a_size", "b_size") * percent
    # Rows of one crowd are in one group already.
    apart = F.coalesce(F.col("a_crowd") != F.col("b_crowd"), F.lit(True))
    pairs = a.join(b, "block").where((F.col("a") < F.col("b")) & in_size & apart)
    pairs = pairs.select("a", "b", "a_size", "b_size").distinct()
    for x in "ab":
        pairs = pairs.join(rows.select(F.col("doc_id").alias(x), F.col("parity").alias(f"{x}_parity")), x)

    def may_link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = batch["a_size"].to_numpy() + batch["b_size"].to_numpy()
            parities = zip(batch["a_parity"].to_pylist(), batch["b_parity"].to_pylist())
            differ = np.array([_least_difference(x, y) for x, y in parities], np.int64)
            kept = pa.array(100 * (total - differ) >= percent * (total + differ))
            yield batch.select(["a", "b"]).filter(kept)

    order = "a", "b", "a_size", "b_size", "a_parity", "b_parity"
    return pairs.select(*order).mapInArrow(may_link, "a long, b long").unionByName(many)


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of n-grams that each two rows share."""
    n = len(sets)
    row = np.repeat(np.arange(n), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(column, kind="stable")
    row, count_of = row[order], count[column[order]]
    shared = np.zeros((n, n), np.float32)
    sparse = SPARSE_COLUMN if n > 64 else 1
    for k in range(2, sparse + 1):
        members = row[count_of == k].reshape(-1, k)
        for a in range(k):
            for b in range(a + 1, k):
                np.add.at(shared, (members[:, a], members[:, b]), 1)
    shared += shared.T
    dense = count_of > max(sparse, 1)
    row, column = row[dense], np.cumsum(np.diff(column[order][dense], prepend=-1) != 0) - 1
    for first in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
        a, b = np.searchsorted(column, (first, first + COLUMNS))
        part = np.zeros((n, min(COLUMNS, int(column[b - 1]) - first + 1)), np.float32)
        part[row[a:b], column[a:b] - first] = 1
        shared += part @ part.T
    return shared


def _clusters(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Per row the smallest id that links lead to."""
    sizes = np.array([len(s) for s in sets])
    shared = _overlaps(sets).astype(np.int64)
    linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    root = np.full(len(ids), -1)
    for start in np.argsort(ids):
        if root[start] < 0:
            reached = np.zeros(len(ids), bool)
            reached[start] = True
            frontier = np.array([start])
            while len(frontier):
                new = linked[frontier].any(axis=0) & ~reached
                reached |= new
                frontier = np.flatnonzero(new)
            root[reached] = start
    return ids[root]


def near_duplicates(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by similar sets of word n-grams.

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer than
    ``n`` words is one n-gram.  Two documents link when their shared n-grams are
    at least ``percent`` hundredths of all n-grams in either.

    Returns ``doc_id, n_shingles, component_id``: the size of the set and the
    smallest ``doc_id`` reachable by links.  Null and empty texts have no n-grams
    and link with nothing, as do rows without ``doc_id``.  Rows repeating a
    ``doc_id`` link to what any of them links to.
    """
    rows = stage(_matrix_rows(documents, n), "ngram-rows")
    equal = ["n_shingles", "ngrams_hash"]
    has_ngrams = "doc_id is not null and n_shingles > 0"
    filled = rows.where(has_ngrams)
    first = filled.groupBy(*equal).agg(F.min("doc_id").alias("first"))
    members = stage(filled.select("doc_id", *equal).join(first, equal).select("doc_id", "first", *equal), "ngram-members")
    copies = broadcast_if_small(members.where("doc_id != first").select(*_ROW))
    distinct = filled.join(copies, _ROW, "left_anti")
    blocks = _column_blocks(documents, n, percent).where(has_ngrams).join(copies, _ROW, "left_anti")

    groups = connected_components(_likely_links(distinct, blocks, percent))
    grouped = members.where("doc_id = first").select("doc_id", "n_shingles").distinct()
    grouped = grouped.join(groups.select(F.col("node").alias("doc_id"), F.col("component").alias("group")), "doc_id")
    size = grouped.groupBy("group").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_NGRAMS)).alias("parts")
    )
    compared = stage(grouped.select("doc_id", "group").distinct().join(size, "group"), "ngram-groups")

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks([batch]):
                grams = pa.array([s.tobytes() for s in ngram_sets(texts, n)], pa.binary())
                yield pa.record_batch([*texts.ids.flatten(), grams], names=["doc_id", "group", "parts", "ngrams"])

    def link(table: pa.Table) -> pa.Table:
        table = table.select(["doc_id", "ngrams"])
        ids = table["doc_id"].to_numpy()
        grams = [np.frombuffer(g.as_py(), np.uint64) for g in table["ngrams"]]
        return pa.table({"a": ids, "b": _clusters(ids, grams, percent)})

    part = F.pmod(F.xxhash64("doc_id"), "parts")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    tagged = (
        documents.select(F.col("doc_id").cast("long"), "text")
        .join(broadcast_if_small(compared), "doc_id")
        .select(F.struct("doc_id", "group", "parts").alias("tags"), "text")
        .mapInArrow(sets, "doc_id long, group long, parts long, ngrams binary")
    )
    links = (
        tagged.withColumn("part", part)
        .withColumn("other", other)
        .groupBy("group", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .applyInArrow(link, "a long, b long")
    )
    clusters = connected_components(links).select(F.col("node").alias("first"), "component")
    found = (
        members.join(clusters, "first", "left")
        .groupBy("doc_id")
        .agg(F.min(F.coalesce("component", "first")).alias("component_id"))
    )
    return rows.join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
