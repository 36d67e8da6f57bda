"""Pack training examples into sequences under several limits at once.

A sequence holds a limited number of tokens, of segments and of tokens that bear
loss.  Each task tokenises its examples and keeps a pool of them.  It fills one
sequence at a time: of the pooled examples that fit in every respect it takes the
one whose demands have the largest dot product with the room left, so demands
that press on a scarce limit wait for a sequence with room for them.  What is
left of a sequence is filled by cutting an example.

Nothing is shuffled: an example's ids exist only in the task that packs it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.byte_tokens import ByteTokenizer, worker_byte_tokenizer
from shoplens.llm.tokens import END_OF_TEXT
from shoplens.llm.wordhash import text_blocks

# Examples that wait in one task; the more, the fewer have to be cut.
POOLED_EXAMPLES = 1024

_PLACES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, loss_tokens long"
)
_ARROW_TYPES = pa.int64()


class ExamplePacker:
    """Fills sequences from a pool of examples; ``placed`` collects the rows of finished ones."""

    def __init__(self, limits: tuple[int, int, int], first_sequence: int):
        self.limits = np.array(limits, np.int64)
        self.sequence = first_sequence
        self.placed: list[tuple] = []
        # A pooled example: id, ids, where its loss begins and how many ids are placed already.
        self.examples: list[tuple[int | None, np.ndarray, int, int]] = []
        self.demands = np.zeros((0, 3), np.int64)

    def _prefix(self, example: tuple, room: np.ndarray) -> int:
        """Most ids of an example that fit into ``room``."""
        _, ids, loss_from, start = example
        if room[1] < 1:
            return 0
        return int(min(room[0], len(ids) - start, max(loss_from - start, 0) + room[2]))

    @staticmethod
    def _loss(example: tuple, length: int) -> int:
        return max(example[3] + length - max(example[2], example[3]), 0)

    def _close(self, pieces: list[tuple]) -> None:
        """Write pieces out as one full sequence, or as several whose lengths are powers of two and need no padding."""
        left = sum(length for _, length in pieces)
        size = left if left == self.limits[0] else 1 << max(left.bit_length() - 1, 0)
        offset = 0
        for example, length in pieces:
            doc_id, ids, loss_from, start = example
            while length:
                part = min(length, size - offset)
                loss = self._loss((doc_id, ids, loss_from, start), part)
                crc = zlib.crc32(ids[start : start + part].tobytes())
                self.placed.append((doc_id, start, part, crc, len(ids), self.sequence, offset, loss))
                start, length, offset, left = start + part, length - part, offset + part, left - part
                if offset == size:
                    self.sequence, offset, size = self.sequence + 1, 0, 1 << max(left.bit_length() - 1, 0)

    def add(self, new: list[tuple[int | None, np.ndarray, int]]) -> None:
        """Pool examples; what fills whole sequences of its own is written out at once."""
        for doc_id, ids, loss_from in new:
            start = 0
            while len(ids) - start >= self.limits[0]:
                example = (doc_id, ids, loss_from, start)
                length = self._prefix(example, self.limits)
                self._close([(example, length)])
                start += length
            if start < len(ids):
                self.examples.append((doc_id, ids, loss_from, start))
        self._measure()

    def _measure(self) -> None:
        self.demands = np.array(
            [(len(e[1]) - e[3], 1, self._loss(e, len(e[1]) - e[3])) for e in self.examples], np.int64
        ).reshape(-1, 3)

    def _fill(self, waiting: np.ndarray) -> None:
        """Fill one sequence from the examples that still wait."""
        room, pieces = self.limits.copy(), []
        weight = 1 / np.maximum(self.limits, 1).astype(float) ** 2
        while room[0]:
            fits = waiting & (self.demands <= room).all(axis=1)
            if not fits.any():
                break
            best = int(np.argmax(np.where(fits, self.demands @ (room * weight), -1.0)))
            pieces.append((self.examples[best], int(self.demands[best, 0])))
            room -= self.demands[best]
            waiting[best] = False
        if room[0] and waiting.any():
            longest = int(np.argmax(np.where(waiting, self.demands[:, 0], -1)))
            example = self.examples[longest]
            if length := self._prefix(example, room):
                pieces.append((example, length))
                self.examples[longest] = (*example[:3], example[3] + length)
                rest = len(example[1]) - example[3] - length
                self.demands[longest] = (rest, 1, self._loss(self.examples[longest], rest))
                waiting[longest] = rest > 0
        self._close(pieces)

    def pack(self, keep: int) -> list[tuple]:
        """Fill sequences until ``keep`` examples wait at most; returns the rows placed since the last call."""
        waiting = np.ones(len(self.examples), bool)
        while np.count_nonzero(waiting) > keep:
            self._fill(waiting)
        self.examples = [e for e, waits in zip(self.examples, waiting) if waits]
        self._measure()
        placed, self.placed = self.placed, []
        return placed


def _encode(tokenizer: ByteTokenizer, texts: pa.Array) -> list[np.ndarray]:
    batch = pa.record_batch([texts, texts], names=["id", "text"])
    return [ids for block in text_blocks([batch]) for ids in tokenizer.encode(block)]


def pack_examples(
    examples: DataFrame,
    vocabulary: str,
    max_tokens: int = 2048,
    max_segments: int = 256,
    max_loss_tokens: int | None = None,
    prompt: str | None = None,
) -> DataFrame:
    """Assign all tokens of all examples to sequences that keep three limits.

    An example is the ids of its ``prompt`` column, if one is named, then those of
    ``text`` and an end-of-text id.  Prompt ids bear no loss, all others do.
    ``vocabulary`` is the content of a byte-level ``tokenizers`` file.

    Returns per piece ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset, loss_tokens``: ``start`` ids of the example come before the piece,
    and pieces of a sequence follow one another from offset 0.  A sequence is
    full, or its length is a power of two.  Null texts are empty, and an empty
    example is its end-of-text id alone.  Rows with a null or repeated ``doc_id``
    are packed like any other.

    A task's result depends on the order of its rows.  Give a stored table, whose
    rows come in the same order when a task runs again.
    """
    limits = (max_tokens, max_segments, max_tokens if max_loss_tokens is None else max_loss_tokens)
    if min(limits) < 1:
        raise ValueError("limits must be at least 1")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_byte_tokenizer(vocabulary)
        packer = ExamplePacker(limits, TaskContext.get().partitionId() << 40)
        end = np.array([END_OF_TEXT], "<u4")

        def rows(keep: int) -> pa.RecordBatch:
            columns = zip(*placed) if (placed := packer.pack(keep)) else [()] * len(names)
            return pa.record_batch([pa.array(c, _ARROW_TYPES) for c in columns], names=names)

        for texts in text_blocks(batches):
            ids, prompts = texts.ids.flatten()
            lead = _encode(tokenizer, prompts)
            packer.add(
                [
                    (doc_id, np.concatenate([before, body, end]), len(before))
                    for doc_id, before, body in zip(ids.to_pylist(), lead, tokenizer.encode(texts))
                ]
            )
            yield rows(POOLED_EXAMPLES)
        yield rows(0)

    names = [field.split()[0] for field in _PLACES.split(", ")]
    lead = F.lit(None).cast("string") if prompt is None else F.col(prompt)
    return examples.select(F.struct(F.col("doc_id").cast("long"), lead.alias("prompt")).alias("id"), "text").mapInArrow(
        pack, _PLACES
    )
