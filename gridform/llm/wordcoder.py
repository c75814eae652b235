"""Encoding of texts with a vocabulary file of the ``tokenizers`` library.

For vocabularies that mark word ends and drop white space, the ids of a text
are the ids of its space-separated words in order.  A task then hands each new
word to the library once and joins stored ids, which gives the same ids as
encoding the whole text.  Other vocabularies encode whole texts.
"""

from __future__ import annotations

import json
import os
import struct
from functools import lru_cache

import numpy as np

MEMO_WORDS = 1_500_000      # about 250 MB in each Python worker
_MARKS = ".,;:!?"


def read_vocabulary(path: str) -> str:
    """The vocabulary file's text, which is small and travels with the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class WordCoder:
    """Text to little-endian unsigned 32-bit ids, without special tokens."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.suffix = json.loads(vocabulary)["model"].get("end_of_word_suffix")
        self.by_word = bool(self.suffix) and (
            self._ids(["a b\n"])[0] == self._ids(["a"])[0] + self._ids(["b"])[0])
        #: Whether a word of ASCII letters reaches the merges as it is, in lower case.
        self.lowered = self.by_word and self._pretokens("aZ.") == ["az", "."]
        self.model = self.tokenizer.model
        size = self.tokenizer.get_vocab_size()
        self.size = size
        self.ends = np.zeros(size, bool)
        if self.by_word:
            for token, i in self.tokenizer.get_vocab().items():
                self.ends[i] = token.endswith(self.suffix)
        self.memo: dict[str, bytes] = {"": b""}

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in
                self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _pretokens(self, text: str) -> list[str]:
        normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normal.normalize_str(text) if normal else text
        return [t for t, _ in split.pre_tokenize_str(text)] if split else [text]

    def _merge(self, word: str) -> bytes:
        ids = [t.id for t in self.model.tokenize(word)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _learn(self, words: list[str]) -> None:
        """Store the ids of new words.

        Words of ASCII letters, with at most one mark behind, need only the
        vocabulary's merges.  Other words of letters are encoded in one text and
        told apart by their word-end ids; the rest one by one.
        """
        if len(self.memo) > MEMO_WORDS:
            self.memo = {"": b""}
        if self.lowered:
            memo, others = self.memo, []
            for w in words:
                mark = w[-1] if w[-1] in _MARKS else ""
                base = w[:-1] if mark else w
                if not (base.isascii() and base.isalpha()):
                    others.append(w)
                    continue
                base = base.lower()
                if base not in memo:
                    memo[base] = self._merge(base)
                if mark and mark not in memo:
                    memo[mark] = self._merge(mark)
                memo[w] = memo[base] + memo[mark]
            words = others
        plain = [w for w in words if w.isalpha() or (w[-1] in _MARKS and w[:-1].isalpha())]
        if plain:
            ids = np.array(self._ids([" ".join(plain)])[0], "<u4")
            parts = np.array([1 if w[-1] not in _MARKS else 2 for w in plain])
            stops = np.flatnonzero(self.ends[ids]) + 1
            if len(stops) == parts.sum() and (not len(ids) or stops[-1] == len(ids)):
                cut = stops[np.cumsum(parts) - 1].tolist()
                raw, start = ids.tobytes(), 0
                for w, end in zip(plain, cut):
                    self.memo[w] = raw[4 * start:4 * end]
                    start = end
        rest = [w for w in words if w not in self.memo]
        for w, ids in zip(rest, self._ids(rest) if rest else []):
            self.memo[w] = np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if not self.by_word:
            return np.array(self._ids([text])[0], "<u4").tobytes()
        words = text.replace("\n", " ").split(" ")
        memo = self.memo
        try:
            return b"".join([memo[w] for w in words])
        except KeyError:
            self._learn([w for w in dict.fromkeys(words) if w not in memo])
            memo = self.memo
        missing = [w for w in dict.fromkeys(words) if w not in memo]
        if missing:                 # the store was emptied for new words
            self._learn(missing)
        return b"".join([self.memo[w] for w in words])


@lru_cache(maxsize=2)
def coder(vocabulary: str) -> WordCoder:
    """One encoder per vocabulary and Python worker."""
    return WordCoder(vocabulary)
