"""Pack tokenised documents into training sequences by bounded-space best fit.

Documents are tokenised where they lie and leave only one short row per piece.
These rows are dealt evenly to packing tasks.  A task keeps a fixed number of open
sequences, indexed by free space in a bitset: a piece goes to the open sequence
that it fills best, and when too many are open the fullest one closes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stage
from shoplens.llm.tokens import worker_tokenizer
from shoplens.llm.wordhash import text_blocks

# Pieces of one packing task, and sequences it keeps open.
TASK_PIECES = 100_000
OPEN_SEQUENCES = 16_384
# Text that a worker tokenises at once; arrays of several times that size stand beside it.
TOKENISED_BYTES = 512 << 10

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class OpenSequences:
    """Open sequences by free space; bit ``f`` of ``free`` is set while one with ``f`` free places is open."""

    def __init__(self, capacity: int, most_open: int):
        self.capacity, self.most_open = capacity, most_open
        self.free, self.by_free, self.n_open, self.created = 0, {}, 0, 0

    def _take(self, free: int) -> int:
        sequences = self.by_free[free]
        sequence = sequences.pop()
        if not sequences:
            del self.by_free[free]
            self.free &= ~(1 << free)
        self.n_open -= 1
        return sequence

    def put(self, length: int) -> tuple[int, int]:
        """Place a piece; returns its sequence and its offset there."""
        fitting = self.free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.created
            self.created += 1
        if left := free - length:
            self.by_free.setdefault(left, []).append(sequence)
            self.free |= 1 << left
            self.n_open += 1
            if self.n_open > self.most_open:
                self._take((self.free & -self.free).bit_length() - 1)
        return sequence, self.capacity - free


def token_pieces(documents: DataFrame, vocabulary: str, capacity: int) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens: its place in the document, length and CRC-32 of its ids."""
    size = 4 * capacity

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(vocabulary)
        for texts in text_blocks(batches, TOKENISED_BYTES):
            rows = [
                (doc_id, at // size, at // 4, len(ids := data[at : at + size]) // 4, zlib.crc32(ids))
                for doc_id, data in zip(texts.ids.to_pylist(), tokenizer.encode(texts))
                for at in range(0, len(data), size)
            ]
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(zip(*rows), types)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, _PIECES)


def pack_documents(
    documents: DataFrame, vocabulary: str, capacity: int = 4096, most_open: int = OPEN_SEQUENCES
) -> DataFrame:
    """Assign all tokens of all documents to sequences of at most ``capacity`` tokens.

    Only documents longer than a sequence are cut, into pieces of ``capacity``
    tokens of which the last may be shorter.  Every document ends with an
    end-of-text id, so a null or empty text is one piece of one token.

    Returns per piece ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``.  Pieces of a sequence follow one another without gaps from offset
    0.  Rows with a null or repeated ``doc_id`` are packed like any other.

    Tasks take pieces from longest to shortest.  Equal inputs give equal results,
    also when a task has to run again.
    """
    pieces = stage(token_pieces(documents, vocabulary, capacity), "token-pieces")
    tasks = -(-pieces.count() // TASK_PIECES) or 1

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = None
        for batch in batches:
            sequences = sequences or OpenSequences(capacity, most_open)
            task = batch.column("task")[0].as_py() if len(batch) else 0
            placed = [sequences.put(length) for length in batch.column("length").to_pylist()]
            ids = pa.array([(task << 40) + s for s, _ in placed], pa.int64())
            offsets = pa.array([o for _, o in placed], pa.int64())
            kept = batch.drop_columns(["task"])
            yield pa.record_batch([*kept.columns, ids, offsets], names=[*kept.schema.names, "sequence_id", "offset"])

    return (
        pieces.repartition(tasks, F.xxhash64("doc_id", "piece", "ids_crc32"))
        .withColumn("task", F.spark_partition_id())
        .sortWithinPartitions(F.desc("length"), "doc_id", "piece", "ids_crc32")
        .mapInArrow(pack, f"{_PIECES}, sequence_id long, offset long")
    )
