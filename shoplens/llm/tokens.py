"""Token ids of whole texts by a lower-casing word-level BPE vocabulary file.

The vocabulary never merges across white space, so a text's ids are those of its
words in a row.  Words repeat far more often than texts: numpy hashes all words of
a block of texts, and each worker keeps the ids of words it has met.
"""

from __future__ import annotations

import json
import os
import zlib

import numpy as np

from shoplens.llm.wordhash import WHITESPACE, Texts, hash_words, word_table
from shoplens.llm.worker_cache import worker_cache

END_OF_TEXT = 1
# Words whose ids one Python worker keeps.
KEPT_WORDS = 300_000
PUNCTUATION = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'"
# Up to here letters are never composed, and each is written in one way.
LAST_LATIN = "\u024f"
# Byte-level vocabularies write bytes without a printable Latin-1 character as those from 256 on.
UNPRINTABLE = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}

_FOLDED, _AS_IS = word_table(WHITESPACE, lower=True), word_table(WHITESPACE, lower=False)
_IS_MARK = np.isin(np.arange(256), np.frombuffer(PUNCTUATION, np.uint8))
_IS_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])


def read_vocabulary(path: str | None = None) -> str:
    """Contents of a ``tokenizers`` file; by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def vocabulary_size(vocabulary: str) -> int:
    """One more than the highest token id."""
    content = json.loads(vocabulary)
    return 1 + max([*content["model"]["vocab"].values(), *(token["id"] for token in content["added_tokens"])])


def _as_bytes(word: str) -> str | None:
    """A word of Latin letters as the vocabulary spells it, one character per byte; None for all other words."""
    lower = word.lower()
    if not lower.isalpha() or max(word) > LAST_LATIN or max(lower) > LAST_LATIN:
        return None
    return lower if lower.isascii() else lower.encode().decode("latin-1").translate(UNPRINTABLE)


class WordTokenizer:
    """Turns texts into little-endian 32-bit ids.

    Known words are sorted by hash; ``begin`` and ``count`` say where in ``ids``
    theirs lie.  The ids of single punctuation marks come first there.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        # Tasks already run in parallel.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.added = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.marks = np.zeros(128, np.uint32)
        for mark in PUNCTUATION:
            (self.marks[mark],) = self.tokenizer.encode(chr(mark), add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.ids = np.zeros(0, np.uint64), self.marks
        self.begin, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        letters = [_as_bytes(word) for word in words]
        ids, counts = [], []
        for tokens in map(self.model.tokenize, filter(None, letters)):
            ids += [token.id for token in tokens]
            counts.append(len(tokens))
        plain = np.array([word is not None for word in letters])
        others = [w for w, is_plain in zip(words, plain) if not is_plain]
        for first in range(0, len(others), 1000):
            part = others[first : first + 1000]
            found = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids += found.ids
            counts += np.bincount(np.array(found.word_ids, np.int64), minlength=len(part)).tolist()
        count = np.array(counts, np.int64)
        hashes = np.concatenate([self.hashes, hashes[plain], hashes[~plain]])
        order = np.argsort(hashes, kind="stable")
        self.begin = np.concatenate([self.begin, len(self.ids) + np.cumsum(count) - count])[order]
        self.count = np.concatenate([self.count, count])[order]
        self.hashes, self.ids = hashes[order], np.concatenate([self.ids, np.array(ids, np.uint32)])

    def encode(self, texts: Texts) -> list[bytes]:
        """Ids of every text, as one call of ``tokenizers`` on it gives them, then ``END_OF_TEXT``."""
        # Capitals may compose with a combining mark (bytes 0xCC and 0xCD) where small letters don't.
        combining = (texts.data == 0xCC) | (texts.data == 0xCD)
        whole, starts, ends, bounds, shorter = hash_words(texts, _AS_IS if combining.any() else _FOLDED, (-1,))
        # Most words with punctuation end in one mark: looked up apart from it, they are known sooner.
        marked = (ends - starts > 1) & _IS_MARK[texts.data[ends - 1]] & _IS_LETTER[texts.data[ends - 2]]
        hashes, first, word = np.unique(np.where(marked, shorter, whole), return_index=True, return_inverse=True)
        if len(self.hashes) > KEPT_WORDS:
            self._forget()
        new = ~np.isin(hashes, self.hashes, assume_unique=True)
        if new.any():
            at = first[new]
            data = texts.data.tobytes()
            self._learn(hashes[new], [data[a:b].decode() for a, b in zip(starts[at].tolist(), (ends - marked)[at].tolist())])
        known = np.searchsorted(self.hashes, hashes)[word]
        # Two places per word: its own ids and its mark.
        begin = np.column_stack([self.begin[known], texts.data[ends - 1]]).ravel()
        count = np.column_stack([self.count[known], marked]).ravel()
        upto = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(begin - upto[:-1], count) + np.arange(upto[-1])].astype("<u4")
        cuts, end = upto[2 * bounds].tolist(), END_OF_TEXT.to_bytes(4, "little")
        found = [ids[a:b].tobytes() + end for a, b in zip(cuts[:-1], cuts[1:])]
        data = texts.data.tobytes()
        if any(token in data for token in self.added):
            # Added tokens are found before a text is split into words.
            for i, (a, b) in enumerate(zip(texts.cuts[:-1].tolist(), texts.cuts[1:].tolist())):
                if any(token in data[a:b] for token in self.added):
                    whole = self.tokenizer.encode(data[a:b].decode(), add_special_tokens=False)
                    found[i] = np.array(whole.ids, "<u4").tobytes() + end
        return found


def worker_tokenizer(vocabulary: str) -> WordTokenizer:
    """The tokenizer of this Python worker, kept from task to task."""
    cache, key = worker_cache(), f"tokenizer {zlib.crc32(vocabulary.encode())}"
    if key not in cache:
        cache[key] = WordTokenizer(vocabulary)
    return cache[key]
