"""Write packed training sequences as binary id matrices.

Each task tokenises its documents and packs them in place, longest first, into
rows of fixed length; no token is ever shuffled.  A segment tree over free space
finds the row that a piece fills best.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tokens import vocabulary_size, worker_tokenizer
from shoplens.llm.wordhash import text_blocks

# Tokens gathered before they are packed, and rows of one matrix.
BLOCK_TOKENS = 8_000_000
MATRIX_ROWS = 64
PADDING = 0

_SEGMENTS = pa.list_(
    pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("row", pa.int32()), ("offset", pa.int32()), ("length", pa.int32())])
)
_SCHEMA = pa.schema(
    [("rows", pa.int32()), ("width", pa.int32()), ("input_ids", pa.binary()), ("position_ids", pa.binary()),
     ("cu_seqlens", pa.list_(pa.list_(pa.int32()))), ("segments", _SEGMENTS)]
)


class FreeSpaceTree:
    """Counts rows by free space in a segment tree, to find the least space that is enough."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: dict[int, list[int]] = {}

    def add(self, free: int, row: int) -> None:
        self.rows.setdefault(free, []).append(row)
        self._count(free, 1)

    def _count(self, free: int, change: int) -> None:
        node = self.leaves + free
        while node:
            self.counts[node] += change
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return ``(free, row)`` with the least free space of at least ``length``."""
        node = self.leaves + length
        while not self.counts[node]:
            while node & 1:  # nothing further right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._count(free, -1)
        return free, self.rows[free].pop()


def fit_rows(lengths: list[int], capacity: int) -> tuple[list[tuple[int, int]], int]:
    """Best-fit decreasing: the row and offset of every piece, and the number of rows."""
    tree, places, n_rows = FreeSpaceTree(capacity), [(0, 0)] * len(lengths), 0
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = tree.take(lengths[i])
        if found is None:
            found = (capacity, n_rows)
            n_rows += 1
        free, row = found
        places[i] = (row, capacity - free)
        if free > lengths[i]:
            tree.add(free - lengths[i], row)
    return places, n_rows


def _matrices(pieces: list[tuple[int | None, int, bytes]], capacity: int) -> Iterator[pa.RecordBatch]:
    places, n_rows = fit_rows([len(ids) // 4 for _, _, ids in pieces], capacity)
    by_row: list[list[int]] = [[] for _ in range(n_rows)]
    for i in sorted(range(len(pieces)), key=places.__getitem__):
        by_row[places[i][0]].append(i)
    for first in range(0, n_rows, MATRIX_ROWS):
        rows = by_row[first : first + MATRIX_ROWS]
        ids = np.full((len(rows), capacity), PADDING, np.uint16)
        positions = np.zeros((len(rows), capacity), np.uint16)
        lengths, segments = [], []
        for r, members in enumerate(rows):
            ends = [0]
            for i in members:
                doc_id, start, data = pieces[i]
                tokens = np.frombuffer(data, "<u4")
                here = slice(ends[-1], ends[-1] + len(tokens))
                ids[r, here], positions[r, here] = tokens, np.arange(len(tokens))
                segments.append({"doc_id": doc_id, "start": start, "row": r, "offset": ends[-1], "length": len(tokens)})
                ends.append(here.stop)
            lengths.append(ends)
        row = {"rows": len(rows), "width": capacity, "input_ids": ids.astype("<u2").tobytes(),
               "position_ids": positions.astype("<u2").tobytes(), "cu_seqlens": lengths, "segments": segments}
        yield pa.RecordBatch.from_pylist([row], schema=_SCHEMA)


def token_matrices(documents: DataFrame, vocabulary: str, capacity: int = 4096) -> DataFrame:
    """Matrices of packed token ids that hold every token of every document once.

    One row per matrix: ``rows``, ``width``; ``input_ids`` and ``position_ids`` as
    little-endian 16-bit numbers in row order; ``cu_seqlens``, per matrix row the
    segment ends from 0 on (what lies beyond the last is padding); ``segments``
    with the document, its tokens before the segment, and the segment's row,
    offset and length.  Positions start anew at every segment.

    Documents end with an end-of-text id; those longer than a row are cut into
    full rows and a rest.  A null or empty text is one token.  Rows with a null
    or repeated ``doc_id`` are written like any other.  Writing the result as
    Parquet stores the matrices.  A vocabulary or width of more than 65,536 is
    refused, since its numbers would not fit.
    """
    if max(vocabulary_size(vocabulary), capacity) > 1 << 16:
        raise ValueError("token ids and positions must fit 16 bits")
    size = 4 * capacity

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, pieces, held = worker_tokenizer(vocabulary), [], 0
        for texts in text_blocks(batches):
            for doc_id, data in zip(texts.ids.to_pylist(), tokenizer.encode(texts)):
                pieces += [(doc_id, at // 4, data[at : at + size]) for at in range(0, len(data), size)]
                held += len(data) // 4
                if held >= BLOCK_TOKENS:
                    yield from _matrices(pieces, capacity)
                    pieces, held = [], 0
        if pieces:
            yield from _matrices(pieces, capacity)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        write,
        "rows int, width int, input_ids binary, position_ids binary, cu_seqlens array<array<int>>, "
        "segments array<struct<doc_id: long, start: long, row: int, offset: int, length: int>>",
    )
