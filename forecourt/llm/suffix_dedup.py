"""Remove long repeated passages with sparse suffix arrays.

Of all suffixes only those that begin at an anchor are kept, a few for every hundred
words (see ``repeats``).  They are sorted twice: by the words from the anchor on, and by
the words before it, read backwards.  Comparing neighbours gives how far each match
reaches to the right and to the left, and so which windows around an anchor are equal.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from forecourt.llm.repeats import cut_repeats

PASSAGE_WORDS = 50
ANCHOR_WORDS = 8


def _classes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of ``rows`` and how many leading words each shares with the one before it."""
    order = np.argsort(np.ascontiguousarray(rows.astype(">u4")).view(f"V{4 * rows.shape[1]}").ravel(), kind="stable")
    differ = rows[order[1:]] != rows[order[:-1]]
    common = np.where(differ.any(1), differ.argmax(1), rows.shape[1])
    return order, np.concatenate([[0], common])


def match_around_anchors(codes: np.ndarray, bounds: np.ndarray, place: np.ndarray, doc: np.ndarray,
                         size: int) -> np.ndarray:
    """The smallest document that has each window (a matcher for ``cut_repeats``)."""
    n, step = len(doc), np.arange(size)
    code = np.append(np.unique(codes, return_inverse=True)[1].astype(np.uint32) + 1, np.uint32(0))
    at = bounds[:-1] + place
    right, left = at[:, None] + step, at[:, None] - 1 - step
    right = code[np.where(right < bounds[1:, None], right, len(codes))]
    left = code[np.where(left >= bounds[:-1, None], left, len(codes))]
    (down, shared_right), (up, shared_left) = _classes(right), _classes(left)

    many = np.diff(bounds) - size + 1
    offset = np.cumsum(many) - many
    first = np.repeat(doc, many)
    group_right, group_left = np.empty(n, np.int64), np.empty(n, np.int64)
    for before in range(int(place.max()) + 1):          # windows that begin so many words before the anchor
        has = np.flatnonzero((place >= before) & (place - before < many))
        if len(has) < 2:
            continue
        group_right[down] = np.cumsum(shared_right < size - before)
        group_left[up] = np.cumsum(shared_left < before)
        key = group_right[has] * (n + 1) + group_left[has]
        order = np.argsort(key, kind="stable")
        new = np.flatnonzero(np.r_[True, np.diff(key[order]) != 0])
        least = np.minimum.reduceat(doc[has][order], new)
        first[(offset + place - before)[has[order]]] = np.repeat(least, np.diff(np.append(new, len(order))))
    return first


def remove_passages(docs: DataFrame, size: int = PASSAGE_WORDS) -> DataFrame:
    """Cut every word that lies in a passage of ``size`` or more words which a document
    with a smaller id has too; see ``cut_repeats`` for the result."""
    return cut_repeats(docs, match_around_anchors, size, min(ANCHOR_WORDS, size))
