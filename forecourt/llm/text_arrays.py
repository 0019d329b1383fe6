"""Words, n-grams and their hashes for whole Arrow batches of texts.

Texts arrive as one contiguous UTF-8 buffer per batch, so words are found and
hashed with a few array passes instead of a Python loop per document.  A word
is a maximal run of characters other than space, tab, newline, vertical tab,
form feed and carriage return.  Hashes are 64-bit and depend on the text
alone, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# What separates words, for Spark's regular expressions.
WORD_BREAK = r"[\x20\x09-\x0D]+"

U64 = np.uint64
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BYTE_CODES = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, 256, dtype=np.int64).view(U64)
BYTE_BASE = 0x9E3779B97F4A7C15      # odd multipliers, so both have inverses modulo 2**64
GRAM_BASE = 0xD1342543DE82EF95

# Bytes of text handled at once: temporary arrays take about 50 times as much.
CHUNK_BYTES = 1 << 20

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and its inverse modulo 2**64 for i below ``n`` or more."""
    known = _powers.get(base)
    if known is None or len(known[0]) < n:
        size = max(n, CHUNK_BYTES) + 1
        made = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, b, U64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        if n > 4 * CHUNK_BYTES:             # one huge text should not stay in memory for ever
            return made[0], made[1]
        known = _powers[base] = (made[0], made[1])
    return known


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = h ^ (h >> U64(30))
    h *= U64(0xBF58476D1CE4E5B9)
    h ^= h >> U64(27)
    h *= U64(0x94D049BB133111EB)
    h ^= h >> U64(31)
    return h


def spans(codes: np.ndarray, base: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each slice ``codes[start:end]``, from one running sum."""
    up, down = powers(base, len(codes) + 1)
    total = np.zeros(len(codes) + 1, U64)
    np.cumsum(codes * up[:len(codes)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


@dataclass
class Texts:
    """The bytes of several texts, one after the other."""

    data: np.ndarray        # uint8
    bounds: np.ndarray      # int64; text i is data[bounds[i]:bounds[i + 1]]

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """All words of several texts in order; ``first[i]:first[i + 1]`` are those of text i."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    def __len__(self) -> int:
        return len(self.start)


def texts_of(column: pa.Array) -> Texts:
    """View a string column as bytes; a null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(raw[bounds[0]:bounds[-1]], bounds - bounds[0])


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut record batches into runs of rows with about ``limit`` bytes of text
    (a longer text comes alone), so memory does not follow the batch size."""
    for batch in batches:
        texts = texts_of(batch.column(batch.schema.get_field_index(column)))
        i, n = 0, len(texts)
        while i < n:
            j = max(i + 1, int(np.searchsorted(texts.bounds, texts.bounds[i] + limit, "right")) - 1)
            b = texts.bounds[i:j + 1]
            yield batch.slice(i, j - i), Texts(texts.data[b[0]:b[-1]], b - b[0])
            i = j


def words_of(texts: Texts, lower: bool = False) -> Words:
    data, bounds = texts.data, texts.bounds
    space = SPACE[data]
    before = np.ones(len(data) + 1, bool)
    before[1:] = space
    before[bounds] = True                   # a word never spans two texts
    after = np.ones(len(data) + 1, bool)
    after[:-1] = space
    after[bounds] = True
    start = np.flatnonzero(~space & before[:-1])
    end = np.flatnonzero(~space & after[1:]) + 1
    first = np.searchsorted(start, bounds)
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    codes = BYTE_CODES[LOWER[data] if lower else data]
    return Words(start, end, doc, first, spans(codes, BYTE_BASE, start, end))


def grams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start (a word number) and hash of every run of ``size`` words within one text."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, U64)
    at = np.flatnonzero(words.doc[:n] == words.doc[size - 1:])
    return at, spans(words.hash, GRAM_BASE, at, at + size)


def covered(first: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of ``n`` items lie in a run of ``size`` items that starts at one of ``first``."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, first, 1)
    np.add.at(edge, np.minimum(first + size, n), -1)
    return np.cumsum(edge[:-1]) > 0


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` per text, 0 for a text without any."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
