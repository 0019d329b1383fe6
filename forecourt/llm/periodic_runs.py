"""Find stretches in which a text repeats the same few words over and over.

A *run* is a stretch of words with a smallest period: words that many places apart are
identical.  It has at least four periods and six words, and no neighbouring word would
extend it.  Runs are found in three steps, with array passes over many texts at once.

1. *Blocks.*  For every power of two, texts are cut into blocks of so many words.  A run
   whose period is as long as a block, but not twice as long, has a whole block in its
   first two periods.  A block with a word that does not come again soon enough is out.
2. *Block convolution.*  Each other block is laid over the words that follow it, at all
   distances that such a period can have.  The sums of squared differences come from one
   convolution, a number-theoretic transform, which is exact.  Where the sum is zero, the
   block occurs again.
3. *Extension.*  From each such distance, equal words are followed to both sides, which
   confirms the match and gives the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from forecourt.llm.text_arrays import GRAM_BASE, U64, Texts, Words, chunks, mix, per_text, powers, words_of

MIN_WORDS = 6
MIN_PERIODS = 4

# The transform works modulo a prime of the form k * 2**27 + 1, so blocks have up to 2**26 words.
PRIME = U64(15 * 2**27 + 1)
GENERATOR = 31
# Numbers that are transformed at once.
BATCH = 1 << 19

_roots: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _twiddles(half: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``half`` powers of a root of unity of order ``2 * half``, and of its inverse."""
    if half not in _roots:
        p = int(PRIME)
        root = pow(GENERATOR, (p - 1) // (2 * half), p)
        found = []
        for base in (root, pow(root, -1, p)):
            row = np.ones(1, U64)
            while len(row) < half:
                row = np.concatenate([row, row * U64(pow(base, len(row), p)) % PRIME])
            found.append(row)
        _roots[half] = found[0], found[1]
    return _roots[half]


def _transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, with the result in bit-reversed order."""
    half = rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(a + b) % PRIME, (a + PRIME - b) * _twiddles(half)[0] % PRIME], 2).reshape(len(rows), -1)
        half //= 2
    return rows


def _transform_back(rows: np.ndarray) -> np.ndarray:
    half, size = 1, rows.shape[1]
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * _twiddles(half)[1] % PRIME
        rows = np.stack([(a + b) % PRIME, (a + PRIME - b) % PRIME], 2).reshape(len(rows), -1)
        half *= 2
    return rows * U64(pow(size, -1, int(PRIME))) % PRIME


def squared_differences(blocks: np.ndarray, after: np.ndarray) -> np.ndarray:
    """For rows of ``n`` numbers and rows of the ``2 * n`` numbers that they are compared
    with: the sum of squared differences at each of the ``n`` first offsets, modulo PRIME."""
    n = blocks.shape[1]
    turned = np.zeros_like(after)
    turned[:, 0], turned[:, n + 1:] = blocks[:, 0], blocks[:, :0:-1]
    both = _transform_back(_transform(turned) * _transform(after) % PRIME)[:, :n]
    own = (blocks * blocks % PRIME).sum(1) % PRIME
    total = np.zeros((len(after), 2 * n + 1), U64)
    np.cumsum(after * after % PRIME, axis=1, out=total[:, 1:])
    there = (total[:, n:2 * n] - total[:, :n]) % PRIME
    return (own[:, None] + there + U64(2) * (PRIME - both)) % PRIME


def _block_repeats(codes: np.ndarray, gap: np.ndarray, rest: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` words that occur again, and how far: ``size`` to ``2 * size - 1`` words."""
    many = len(codes) // size
    near = gap[:many * size].reshape(many, size).max(1) < 2 * size
    block = np.flatnonzero(near & (rest[:many * size:size] >= 2 * size)) * size
    number = np.append(codes % PRIME, np.zeros(2 * size, U64))
    starts, distances = [block[:0]], [block[:0]]
    at_once = max(1, BATCH // (2 * size))
    for i in range(0, len(block), at_once):
        part = block[i:i + at_once]
        inner = part[:, None] + np.arange(size)
        after = part[:, None] + np.arange(size, 3 * size)
        row, offset = np.nonzero(squared_differences(number[inner], number[after]) == 0)
        starts.append(part[row])
        distances.append(offset + size)
    start, distance = np.concatenate(starts), np.concatenate(distances)
    inside = start + distance + size <= len(codes)
    return start[inside], distance[inside]


def _equal_words(total: np.ndarray, down: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray,
                 step: int) -> np.ndarray:
    """How many words (up to ``most``) agree from ``a`` and ``b`` on, or before them if
    ``step`` is -1.  Halves the range each time, comparing hashes of whole stretches."""
    low, high = np.zeros(len(a), np.int64), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        left, right = (np.minimum(x, x + step * middle) for x in (a, b))
        same = (total[left + middle] - total[left]) * down[left] == (total[right + middle] - total[right]) * down[right]
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def find_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word (counted over all texts), length and period of every run, in that order."""
    codes = mix(words.hash ^ mix(words.doc.astype(U64)))         # a run never spans two texts
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    again = np.flatnonzero(codes[order[1:]] == codes[order[:-1]])
    gap = np.full(n, n + 1)
    gap[order[again]] = order[again + 1] - order[again]

    up, down = powers(GRAM_BASE, n + 1)
    total = np.zeros(n + 1, U64)
    np.cumsum(codes * up[:n], out=total[1:])
    found, size = [np.zeros((3, 0), np.int64)], 1
    rest = words.first[words.doc + 1] - np.arange(n)             # words up to the end of the text
    while MIN_PERIODS * size <= np.diff(words.first).max(initial=0):
        start, period = _block_repeats(codes, gap, rest, size)
        right = _equal_words(total, down, start, start + period, n - start - period, 1)
        real = right >= size
        start, period, right = start[real], period[real], right[real]
        left = _equal_words(total, down, start, start + period, start, -1)
        run = np.stack([start - left, left + right + period, period])
        found.append(run[:, run[1] >= np.maximum(MIN_WORDS, MIN_PERIODS * period)])
        size *= 2
    start, length, period = np.concatenate(found, 1)
    # A stretch found with a multiple of its smallest period has the same ends.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(start) != 0) | (np.diff(length) != 0)
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _kept_text(texts: Texts, words: Words, keep: np.ndarray) -> pa.StringArray:
    """The words to keep of each text, joined by one space."""
    last = np.flatnonzero(keep)
    spaced = keep.copy()
    spaced[last[np.append(words.doc[last[1:]] != words.doc[last[:-1]], True)[:len(last)]]] = False
    edge = np.zeros(len(texts.data) + 2, np.int8)
    edge[words.start[keep]] += 1
    np.add.at(edge, words.end[keep] + spaced[keep], -1)
    stays = np.cumsum(edge[:-2], dtype=np.int8) > 0
    data = texts.data.copy()
    data[words.end[spaced]] = 32
    bounds = np.concatenate([[0], np.cumsum(per_text(stays, texts.bounds))]).astype(np.int32)
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(bounds), pa.py_buffer(data[stays].tobytes()))


def collapse_runs(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` (``start``, ``length`` and ``period`` in words, by
    start, then period), ``text`` and the columns ``carry`` for every document.

    ``text`` has each run's pattern once: a word goes if any run contains it after its
    first period.  The words that stay are joined by one space.  A null, empty or blank
    text has no runs and gives an empty text.  Each row is handled by itself, so repeated
    and missing ids change nothing.  ``carry`` must not name a column of the result.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            words = words_of(texts)
            start, length, period = find_runs(words)
            edge = np.zeros(len(words) + 1, np.int64)
            np.add.at(edge, start + period, 1)
            np.add.at(edge, start + length, -1)
            doc = words.doc[start]
            runs = pa.StructArray.from_arrays(
                [pa.array(x) for x in (start - words.first[doc], length, period)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(words.first)),
                 pa.ListArray.from_arrays(np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32), runs),
                 _kept_text(texts, words, np.cumsum(edge[:-1]) == 0), *batch.columns[2:]],
                ["doc_id", "n_words", "runs", "text", *carry])

    rows = docs.select("doc_id", "text", *carry)
    made = StructType.fromDDL("n_words long, runs array<struct<start:long,length:long,period:long>>, text string")
    return rows.mapInArrow(collapse, StructType([rows.schema["doc_id"], *made.fields, *rows.schema.fields[2:]]))
