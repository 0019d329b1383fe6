"""Quality filter: fixed rules on the shape of a text, then a trained verdict.

The rules count words, symbols, repeated lines and repeated word sequences.  The
verdict is a logistic regression over hashed words and letter runs, fitted on
labelled documents and calibrated, so its threshold is a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.hashed_features import BUCKETS, features, mean_weight, sample_shares
from forecourt.llm.text_arrays import (BYTE_BASE, BYTE_CODES, Texts, Words, chunks, covered, grams, per_text, spans,
                                       words_of)

KINDS = "w4"
SAMPLE_PER_LABEL = 1500             # labelled documents of each kind the model is fitted on
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 20
MAX_REPEATED = 0.30                 # share of words in repeated sequences
SEQUENCE = 8
MAX_LOW_QUALITY = 0.5               # a document goes if it is more likely bad than good


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_PER_LABEL) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 1 good or 0 bad) what low
    quality looks like.  With one kind of label, or none, nothing is called bad."""
    marked = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("label"))
    x, y = sample_shares(docs, marked, KINDS, sample)
    bad = (y == "0").astype(np.float64)
    if len(set(y)) < 2:
        return QualityModel(np.zeros(x.width), -10.0)
    rng = np.random.default_rng(0)
    aside = np.zeros(len(y), bool)
    aside[rng.permutation(len(y))[:len(y) // 5]] = len(y) >= 50
    train = np.flatnonzero(~aside)
    weigh = np.where(bad[train] == 1, 0.5 / max(1, bad[train].sum()), 0.5 / max(1, (1 - bad[train]).sum())) * len(train)
    w, b = np.zeros(x.width, np.float32), 0.0
    for epoch in range(30):
        rate = 1.0 - epoch / 30
        for part in np.array_split(rng.permutation(len(train)), max(1, len(train) // 32)):
            rows = x.rows(train[part])
            slope = (1 / (1 + np.exp(-(rows @ w + b))) - bad[train[part]]) * weigh[part] / len(part)
            w -= np.float32(200 * rate) * (rows.T @ slope.astype(np.float32) + np.float32(1e-7) * w)
            b -= 0.5 * rate * slope.sum()
    a, c = 1.0, 0.0
    if aside.any() and len(set(bad[aside])) == 2:
        # Calibrate on the documents kept aside: slope and offset by Newton's method,
        # with softened targets so that a perfect split does not claim certainty.
        z, t = x.times(w, np.flatnonzero(aside)) + b, bad[aside]
        t = np.where(t == 1, (t.sum() + 1) / (t.sum() + 2), 1 / ((1 - t).sum() + 2))
        f = np.stack([z, np.ones_like(z)], 1)
        coef = np.array([1.0, 0.0])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(f @ coef, -30, 30)))
            hess = (f * (p * (1 - p))[:, None]).T @ f + 1e-3 * np.eye(2)
            coef -= np.clip(np.linalg.solve(hess, f.T @ (p - t) + 1e-3 * (coef - [1, 0])), -2, 2)
        if coef[0] > 0:
            a, c = coef
    return QualityModel(w.astype(np.float64) * a, float(b * a + c))


def _repeated_lines(texts: Texts, words: Words) -> np.ndarray:
    """For each text, how many lines with a word equal an earlier line of it."""
    cut = np.flatnonzero(texts.data == 10)
    start = np.union1d(texts.bounds[:-1], cut + 1)
    start = start[start < len(texts.data)]
    end = np.append(start[1:], len(texts.data))
    newline = texts.data[end - 1] == 10 if len(end) else np.zeros(0, bool)
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[filled], (end - newline)[filled]
    doc = np.searchsorted(texts.bounds, start, "right") - 1
    line = spans(BYTE_CODES[texts.data], BYTE_BASE, start, end)
    order = np.lexsort((line, doc))
    again = np.zeros(len(line), bool)
    again[1:] = (line[order][1:] == line[order][:-1]) & (doc[order][1:] == doc[order][:-1])
    return np.bincount(doc[order][again], minlength=len(texts))


def _repeated_words(words: Words) -> np.ndarray:
    """Which words lie in a sequence that its text has twice or more."""
    at, key = grams(words, SEQUENCE)
    doc = words.doc[at]
    order = np.lexsort((key, doc))
    same = (key[order][1:] == key[order][:-1]) & (doc[order][1:] == doc[order][:-1])
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return covered(at[twice], len(words), SEQUENCE)


def score_quality(docs: DataFrame, model: QualityModel, max_low_quality: float = MAX_LOW_QUALITY) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too short
    or too repetitive), ``low_quality`` (calibrated probability) and ``kept``.
    A null text has no words and so fails.  Whole texts are read."""
    symbol = np.zeros(256, np.int64)
    symbol[list(SYMBOLS)] = 1

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            words = words_of(texts)
            begins = np.zeros(len(texts.data) + 1, np.int64)            # bytes that begin a character
            np.cumsum((texts.data & 0xC0) != 0x80, out=begins[1:])
            n = np.diff(words.first)
            repeated = per_text(_repeated_words(words), words.first)
            failed = (n < MIN_WORDS) | (repeated > MAX_REPEATED * n + 1e-9)
            z = np.full(len(texts), model.bias)
            for k, (buckets, first) in enumerate(features(texts, KINDS)):
                z += mean_weight(model.weights[k * BUCKETS:(k + 1) * BUCKETS], buckets, first)
            low = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n), pa.array(per_text(begins[words.end] - begins[words.start], words.first)),
                 pa.array(per_text(symbol[texts.data], texts.bounds)), pa.array(_repeated_lines(texts, words)),
                 pa.array(repeated), pa.array(failed), pa.array(low), pa.array(~failed & (low <= max_low_quality))],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                 "low_quality", "kept"])

    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, word_chars long, n_symbols long, "
               "n_dup_lines long, n_repeat_words long, base_failed boolean, low_quality double, kept boolean")
