"""Remove passages that earlier documents have, with an FM-index for each shard.

A shard holds the stretches of text that share some anchors (see ``repeats``).  Its
index is the Burrows-Wheeler transform of the shard's words in a wavelet matrix,
which says how often a word occurs before any place.  Backward search reads all
windows of the shard word by word from their ends, and narrows for each the interval
of the sorted suffixes that begin with what was read.  A window whose interval holds
one suffix is its own only match and drops out, so most need a few steps.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from forecourt.llm.repeats import cut_repeats

WINDOW_WORDS = 13
ANCHOR_WORDS = 4


class FMIndex:
    """Counts and places of word sequences of up to ``depth`` words in ``codes``
    (small integers; 0 separates texts)."""

    def __init__(self, codes: np.ndarray, depth: int):
        n = len(codes)
        rank, reach = codes.astype(np.int64), 1
        while reach < depth:                    # order suffixes by twice as many words each time
            after = np.zeros(n, np.int64)
            after[:max(0, n - reach)] = rank[reach:] + 1
            rank = np.unique(rank * (n + 2 + int(codes.max())) + after, return_inverse=True)[1]
            reach *= 2
        self.suffixes = np.argsort(rank, kind="stable")
        row = codes[self.suffixes - 1].astype(np.int64)       # the word before each suffix
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(codes))])
        self.levels = []
        for bit in range(max(1, int(codes.max()).bit_length()) - 1, -1, -1):
            one = (row >> bit & 1).astype(bool)
            packed = np.packbits(np.append(one, np.zeros(64 - n % 64, bool)), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            zeros = n - int(one.sum())
            self.levels.append((bit, packed, before, zeros))
            row = np.concatenate([row[~one], row[one]])
        words = np.arange(len(self.starts) - 1)
        self.shift = self.starts[:-1] - self._down(words, np.zeros(len(words), np.int64))

    def _down(self, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        for bit, packed, before, zeros in self.levels:
            cell = place >> 6
            ones = before[cell] + np.bitwise_count(
                packed[cell] & ((np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)))
            place = np.where(word >> bit & 1, zeros + ones, place - ones)
        return place

    def extend(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of suffixes for each sequence with ``word`` put before it."""
        return self.shift[word] + self._down(word, low), self.shift[word] + self._down(word, high)


def match_windows(codes: np.ndarray, bounds: np.ndarray, place: np.ndarray, doc: np.ndarray, size: int) -> np.ndarray:
    """The smallest document that has each window (a matcher for ``cut_repeats``)."""
    length = np.diff(bounds)
    owner = np.repeat(np.arange(len(doc)), length + 1)
    text = np.zeros(len(owner), np.int64)
    last = bounds[1:] + np.arange(len(doc))                    # a separator ends each stretch
    inner = np.ones(len(owner), bool)
    inner[last] = False
    text[inner] = np.unique(codes, return_inverse=True)[1] + 1
    index = FMIndex(text, size)

    many = length - size + 1
    mine = np.repeat(np.arange(len(doc)), many)
    start = (bounds[:-1] + np.arange(len(doc)))[mine] + np.arange(len(mine)) - np.repeat(np.cumsum(many) - many, many)
    first = doc[mine].copy()
    live = np.arange(len(start))
    word = text[start + size - 1]
    low, high = index.starts[word], index.starts[word + 1]
    for step in range(size - 2, -1, -1):
        more = high - low > 1
        live, low, high = live[more], low[more], high[more]
        low, high = index.extend(text[start[live] + step], low, high)
    if len(live):
        edge, at = np.unique(low, return_index=True)
        edges = np.stack([edge, high[at]], 1).ravel()
        docs = np.append(doc[owner[index.suffixes]], np.iinfo(np.int64).max)
        first[live] = np.minimum.reduceat(docs, edges)[::2][np.searchsorted(edge, low)]
    return first


def remove_substrings(docs: DataFrame, size: int = WINDOW_WORDS, carry: Sequence[str] = ()) -> DataFrame:
    """Cut every word that lies in a window of ``size`` words which a document with a
    smaller id has too; see ``cut_repeats`` for the result."""
    return cut_repeats(docs, match_windows, size, min(ANCHOR_WORDS, size), carry)
