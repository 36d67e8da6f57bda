"""Token ids of whole texts by a byte-level BPE vocabulary file.

The vocabulary splits texts by a pattern that never looks past the last white space
before a word, and always ends a word before a punctuation mark.  A text is therefore
cut there into chunks whose ids follow one another.  Chunks repeat far more often
than texts: numpy hashes them, and each worker keeps the ids of chunks it has met.
"""

from __future__ import annotations

import json
import os
import zlib

import numpy as np

from shoplens.llm.tokens import LAST_LATIN, UNPRINTABLE
from shoplens.llm.wordhash import PIECE_BYTES, WHITESPACE, Texts, mix, powers, word_table
from shoplens.llm.worker_cache import worker_cache

# Chunks whose ids one Python worker keeps.
KEPT_CHUNKS = 1_000_000
# First UTF-8 bytes of white space beyond ASCII; no chunk starts right before one.
_WIDE_SPACE = (0xC2, 0xE1, 0xE2, 0xE3)

_IS_SPACE = np.isin(np.arange(256), np.frombuffer(WHITESPACE, np.uint8))
_IS_WORD = ~_IS_SPACE & ~np.isin(np.arange(256), _WIDE_SPACE)
_IS_ALNUM = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
_IS_MARK = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])
_BYTES = word_table(b"", lower=False)


def _as_bytes(chunk: str) -> str | None:
    """A Latin word and the space before it as the vocabulary spells them, one character per byte; None for all others."""
    word = chunk.removeprefix(" ")
    if not word.isalpha() or max(word) > LAST_LATIN:
        return None
    spelled = word if word.isascii() else word.encode().decode("latin-1").translate(UNPRINTABLE)
    return spelled if len(word) == len(chunk) else chr(UNPRINTABLE[32]) + spelled


def _chunk_starts(texts: Texts) -> np.ndarray:
    """Places of the white space right before each word, of marks that end a word, and of the beginnings of texts."""
    before_word = _IS_SPACE[texts.data[:-1]] & _IS_WORD[texts.data[1:]]
    first = np.zeros(len(texts.data) + 1, bool)
    first[:-2] = before_word
    # A space that ends one text does not belong to the first word of the next.
    within = texts.cuts[(texts.cuts > 0) & (texts.cuts < len(texts.data))]
    first[within - 1] = False
    first[1:-1] |= _IS_ALNUM[texts.data[:-1]] & _IS_MARK[texts.data[1:]]
    first[texts.cuts] = True
    return np.flatnonzero(first[:-1])


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of every chunk, taken in pieces that bound the memory."""
    found, row = [], 0
    while row < len(starts):
        last = max(row + 1, int(np.searchsorted(ends, starts[row] + PIECE_BYTES, "right")))
        begin, end = starts[row], ends[last - 1]
        up, down = powers(end - begin)
        total = np.zeros(end - begin + 1, np.uint64)
        np.cumsum(_BYTES[data[begin:end]] * up[: end - begin], out=total[1:])
        a, b = starts[row:last] - begin, ends[row:last] - begin
        found.append(mix((total[b] - total[a]) * down[a]))
        row = last
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


class ByteTokenizer:
    """Turns texts into 32-bit ids; known chunks are sorted by hash, ``begin`` and ``count`` say where theirs lie in ``ids``."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        # Tasks already run in parallel.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenize = self.tokenizer.model.tokenize
        self.added = [token["content"].encode() for token in json.loads(vocabulary)["added_tokens"]]
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.begin, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, hashes: np.ndarray, chunks: list[str]) -> None:
        words = [_as_bytes(chunk) for chunk in chunks]
        others = iter(self._plain([chunk for chunk, word in zip(chunks, words) if word is None]))
        found = [next(others) if word is None else [t.id for t in self.tokenize(word)] for word in words]
        count = np.array([len(ids) for ids in found], np.int64)
        hashes = np.concatenate([self.hashes, hashes])
        order = np.argsort(hashes, kind="stable")
        self.begin = np.concatenate([self.begin, len(self.ids) + np.cumsum(count) - count])[order]
        self.count = np.concatenate([self.count, count])[order]
        self.hashes = hashes[order]
        self.ids = np.concatenate([self.ids, np.array([i for ids in found for i in ids], np.uint32)])

    def encode(self, texts: Texts) -> list[np.ndarray]:
        """Ids of every text, as one call of ``tokenizers`` on the whole text gives them."""
        if not len(texts.data):
            return [np.zeros(0, np.uint32) for _ in range(len(texts))]
        starts = _chunk_starts(texts)
        ends = np.append(starts[1:], len(texts.data))
        hashes, first, chunk = np.unique(_hashes(texts.data, starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > KEPT_CHUNKS:
            self._forget()
        new = ~np.isin(hashes, self.hashes, assume_unique=True)
        data = texts.data.tobytes()
        if new.any():
            at = first[new]
            self._learn(hashes[new], [data[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())])
        known = np.searchsorted(self.hashes, hashes)[chunk]
        begin, count = self.begin[known], self.count[known]
        upto = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(begin - upto[:-1], count) + np.arange(upto[-1])]
        cuts = upto[np.searchsorted(starts, texts.cuts)]
        found = [ids[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
        if any(token in data for token in self.added):
            # White space before an added token is split otherwise than before a word.
            for i, (a, b) in enumerate(zip(texts.cuts[:-1].tolist(), texts.cuts[1:].tolist())):
                if any(token in data[a:b] for token in self.added):
                    found[i] = np.array(*self._plain([data[a:b].decode()]), np.uint32)
        return found


def worker_byte_tokenizer(vocabulary: str) -> ByteTokenizer:
    """The tokenizer of this Python worker, kept from task to task."""
    cache, key = worker_cache(), f"byte tokenizer {zlib.crc32(vocabulary.encode())}"
    if key not in cache:
        cache[key] = ByteTokenizer(vocabulary)
    return cache[key]
