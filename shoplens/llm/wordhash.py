"""Hash the words of many texts at once with numpy.

Arrow hands a batch of texts over as one buffer of bytes.  Word hashes are
differences of a running sum of ``byte * BASE ** place`` (modulo 2**64), so no
Python code runs per word.  Long texts go through in pieces that end between
words, which bounds the memory beside the hashes themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shoplens.llm.worker_cache import worker_cache

BASE = 0x9E3779B97F4A7C15
PIECE_BYTES = 256 << 10
BLOCK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(n: int, base: int = BASE) -> tuple[np.ndarray, np.ndarray]:
    """``base ** i`` and ``base ** -i`` modulo 2**64 for ``i`` up to ``n``."""
    cache, key = worker_cache(), f"powers {base}"
    if key not in cache or len(cache[key][0]) <= n:
        size = max(2 * n, PIECE_BYTES) + 1
        cache[key] = tuple(
            np.concatenate(([np.uint64(1)], np.cumprod(np.full(size, factor, np.uint64))))
            for factor in (base, pow(base, -1, 1 << 64))
        )
    return cache[key]


def word_table(separators: bytes, lower: bool) -> np.ndarray:
    """Per byte: 0 for a separator, else a value that stands for the (lower-cased) byte."""
    table = np.minimum(np.arange(256) + 1, 255).astype(np.uint8)  # UTF-8 never has the byte 255
    if lower:
        table[65:91] += 32
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


WHITESPACE = bytes([32, *range(9, 14)])


@dataclass
class Texts:
    """Some rows of a batch: ids, the texts' bytes, and where each text begins and ends in them."""

    ids: pa.Array
    data: np.ndarray
    cuts: np.ndarray

    def __len__(self) -> int:
        return len(self.cuts) - 1


def text_blocks(batches: Iterable[pa.RecordBatch], size: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Cut batches of (id, text) into blocks of about ``size`` bytes; a null text is empty."""
    for batch in batches:
        texts = batch.column(1).cast(pa.large_string()).fill_null("")
        if not len(texts):
            continue
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        row = 0
        while row < len(texts):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
            cuts = offsets[row : end + 1]
            yield Texts(batch.column(0).slice(row, end - row), data[cuts[0] : cuts[-1]], cuts - cuts[0])
            row = end


def _piece_hashes(
    data: np.ndarray, cuts: np.ndarray, table: np.ndarray, prefixes: tuple[int, ...]
) -> tuple[np.ndarray, ...]:
    letters = table[data]
    inside = letters != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    within = cuts[(cuts > 0) & (cuts < len(data))]
    first[within] = inside[within]
    last[within - 1] = inside[within - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letters * up[: len(data)], out=total[1:])
    stops = [np.minimum(ends, starts + k) if k > 0 else np.maximum(starts, ends + k) for k in prefixes]
    shorter = [mix((total[stop] - total[starts]) * down[starts]) for stop in stops]
    return mix((total[ends] - total[starts]) * down[starts]), starts, ends, *shorter


def hash_words(texts: Texts, table: np.ndarray, prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, ...]:
    """Hashes of all words, their first and last byte places, and where each text's words begin in that list.

    Then, for each of ``prefixes``, hashes of the words' first so many bytes, or of
    all but the last so many where it is negative.
    """
    found, begin, size = [], 0, len(texts.data)
    while begin < size:
        end = min(begin + PIECE_BYTES, size)
        if end < size:
            gaps = np.flatnonzero(table[texts.data[begin:end]] == 0)
            while not len(gaps) and end < size:  # one word longer than a piece
                end = min(end + PIECE_BYTES, size)
                gaps = np.flatnonzero(table[texts.data[begin:end]] == 0)
            end = begin + int(gaps[-1]) + 1 if len(gaps) and end < size else end
        hashes, starts, ends, *shorter = _piece_hashes(texts.data[begin:end], texts.cuts - begin, table, prefixes)
        found.append((hashes, starts + begin, ends + begin, *shorter))
        begin = end
    if not found:
        none = np.zeros(0, np.int64)
        shorter = [none.astype(np.uint64) for _ in prefixes]
        return none.astype(np.uint64), none, none, np.zeros(len(texts.cuts), np.int64), *shorter
    hashes, starts, ends, *shorter = (np.concatenate(x) for x in zip(*found))
    return hashes, starts, ends, np.searchsorted(starts, texts.cuts), *shorter


def windows(hashes: np.ndarray, width: int, base: int = BASE) -> np.ndarray:
    """One hash for every ``width`` consecutive word hashes."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = powers(len(hashes), base)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=total[1:])
    return mix((total[width:] - total[:-width]) * down[:n])
