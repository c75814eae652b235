"""Byte-level BPE encoding and decoding from a rank file.

Encoding has two tiers.  A minimal perfect hash over the vocabulary resolves a
pre-token that is a vocabulary entry as a whole.  Any other pre-token is merged
with a heap of neighbouring pairs over linked bytes, lowest rank first and
leftmost among equals.  Each task stores the ids of pre-tokens it has met.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Pre-tokens: contractions, letters, digits or marks with at most one space in
#: front, and white space.
SPACED_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MEMO_TOKENS = 1_000_000     # of each kind; about 350 MB in each Python worker
MEMO_LENGTH = 64
_MIX, _MASK = 0x9E3779B97F4A7C15, (1 << 64) - 1


def parse_ranks(raw: bytes) -> dict[bytes, int]:
    """Token to rank, from a rank file: base64 token and rank on each line."""
    return {base64.b64decode(t): int(r)
            for t, r in (line.split() for line in raw.splitlines() if line.strip())}


class MinimalHash:
    """Maps n known keys to 0..n-1 without collisions.

    Keys that share a slot on one level move on to the next; the slots taken on
    each level are numbered in order.
    """

    def __init__(self, keys: list[bytes]):
        left = np.array([xxhash.xxh3_64_intdigest(k) for k in keys], np.uint64)
        self.levels: list[tuple[int, int, list[int]]] = []
        taken = 0
        while len(left):
            size, salt = 2 * len(left) + 1, len(self.levels) * 0x5851F42D4C957F2D & _MASK
            slot = self._slots(left, salt, size)
            alone = np.bincount(slot, minlength=size) == 1
            number = np.where(alone, np.cumsum(alone) - 1 + taken, -1)
            taken += int(alone.sum())
            self.levels.append((salt, size, number.tolist()))
            left = left[~alone[slot]]

    @staticmethod
    def _slots(h: np.ndarray, salt: int, size: int) -> np.ndarray:
        mixed = (h ^ np.uint64(salt)) * np.uint64(_MIX)
        return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    def __call__(self, key: bytes) -> int:
        """The key's number; for an unknown key any number, or -1."""
        h = xxhash.xxh3_64_intdigest(key)
        for salt, size, number in self.levels:
            n = number[(((h ^ salt) * _MIX & _MASK) >> 32) % size]
            if n >= 0:
                return n
        return -1


class BytePairs:
    """Encoder and decoder of one vocabulary and split pattern."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.split = regex.compile(pattern).findall
        self.ranks = ranks                      # of the pairs that merging meets
        self.number = MinimalHash(list(ranks))
        self.entries: list[tuple[bytes, int]] = [(b"", -1)] * len(ranks)
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.entries[self.number(token)] = (token, rank)
            self.tokens[rank] = token
        self.memo: dict[str, bytes] = {}        # pre-token to ids
        self.words: dict[str, bytes] = {}       # word to ids, with a space in front
        self.by_word = pattern == SPACED_WORDS

    def whole(self, token: bytes) -> int:
        """Rank of a pre-token that is a vocabulary entry, else -1."""
        n = self.number(token)
        return self.entries[n][1] if n >= 0 and self.entries[n][0] == token else -1

    def merge(self, raw: bytes) -> list[int]:
        """Ids of a pre-token that is no vocabulary entry as a whole."""
        n, rank = len(raw), self.ranks.get
        after = list(range(1, n + 1))           # start of the part behind
        before = list(range(-1, n - 1))         # start of the part in front
        pair = [rank(raw[i:i + 2], -1) for i in range(n - 1)] + [-1]
        # One number a pair: its rank, then its place.
        heap = [r << 32 | i for i, r in enumerate(pair) if r >= 0]
        heapify(heap)
        while heap:
            key = heappop(heap)
            a = key & 0xFFFFFFFF
            if pair[a] != key >> 32:
                continue                        # one of the two has grown or gone
            mid = after[a]
            after[a] = end = after[mid]
            pair[a] = pair[mid] = -1
            if end < n:
                before[end] = a
                pair[a] = r = rank(raw[a:after[end]], -1)
                if r >= 0:
                    heappush(heap, r << 32 | a)
            p = before[a]
            if p >= 0:
                pair[p] = r = rank(raw[p:end], -1)
                if r >= 0:
                    heappush(heap, r << 32 | p)
        out, a = [], 0
        while a < n:
            out.append(self.ranks[raw[a:after[a]]])
            a = after[a]
        return out

    def _learn(self, token: str) -> bytes:
        raw = token.encode("utf-8", "surrogatepass")
        whole = self.whole(raw)
        ids = [whole] if whole >= 0 else self.merge(raw)
        packed = pack(f"<{len(ids)}I", *ids)
        if len(self.memo) >= MEMO_TOKENS:
            self.memo.clear()
        if len(token) <= MEMO_LENGTH:
            self.memo[token] = packed
        return packed

    def _tokens(self, text: str) -> bytes:
        known = self.memo.get
        return b"".join([known(t) or self._learn(t) for t in self.split(text)])

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers.

        No match reaches from a character that is not white space over a space,
        so a text without other runs of white space is encoded word by word.
        """
        if not self.by_word:
            return self._tokens(text)
        head, *words = text.split(" ")
        if len(self.words) >= MEMO_TOKENS:
            self.words.clear()
        new = set(words).difference(self.words)
        if any(not w or w[-1].isspace() or len(w) > MEMO_LENGTH for w in new):
            return self._tokens(text)
        for w in new:
            self.words[w] = self._tokens(" " + w)
        return self._tokens(head) + b"".join(map(self.words.__getitem__, words))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def coder(rank_file: bytes, pattern: str) -> BytePairs:
    """One encoder per vocabulary, pattern and Python worker."""
    return BytePairs(parse_ranks(rank_file), pattern)


class SharedBytePairs:
    """Encoder for Spark columns; the rank file travels as a broadcast."""

    def __init__(self, spark: SparkSession, rank_file: str, pattern: str):
        with open(rank_file, "rb") as f:
            self.raw = spark.sparkContext.broadcast(f.read())
        self.pattern = pattern

    def _column(self, work, values: Column) -> Column:
        raw, pattern = self.raw, self.pattern

        @F.pandas_udf("binary")
        def run(column: pd.Series) -> pd.Series:
            own = coder(raw.value, pattern)
            return pd.Series([work(own, v) for v in column], dtype=object)

        return run(values)

    def encode(self, text: Column) -> Column:
        """Ids as little-endian unsigned 32-bit integers; null text is empty."""
        return self._column(lambda c, v: c.encode(v or ""), text)

    def decode(self, ids: Column) -> Column:
        """The bytes that the ids stand for; null gives no bytes."""
        return self._column(lambda c, v: c.decode(v or b""), ids)
