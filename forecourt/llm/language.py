"""Language identification with averaged hashed subword embeddings.

Every run of three or four letters has an embedding, shared by runs in the same
hash bucket.  A text is the average of its runs' embeddings, and a linear softmax
names its language.  The model is fitted with stochastic gradient descent on a
bounded sample; its confidence is then calibrated on documents kept aside, so
that a text can be rejected when its best language is more likely wrong than right.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.llm.hashed_features import BUCKETS, features, mean_weight, sample_shares
from forecourt.llm.text_arrays import Texts, chunks

UNKNOWN = "und"
KINDS = "34"
SAMPLE_PER_LANGUAGE = 600           # documents of each language the model is fitted on
MIN_CONFIDENCE = 0.5
DIMENSIONS = 16


@dataclass
class LanguageModel:
    names: list[str]
    weights: np.ndarray             # a row for each bucket, a column for each language
    bias: np.ndarray


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit_languages(docs: DataFrame, language: Column, sample: int = SAMPLE_PER_LANGUAGE,
                  seed: int = 0) -> LanguageModel:
    """Learn the values of ``language`` from ``docs`` (``doc_id``, ``text``); rows
    where it is null teach nothing.  Without any label the model knows no language."""
    x, y = sample_shares(docs, docs.select("doc_id", language.alias("label")), KINDS, sample)
    names = sorted(set(y))
    if not names:
        return LanguageModel([], np.zeros((x.width, 0)), np.zeros(0))
    rng = np.random.default_rng(seed)
    target = np.searchsorted(np.array(names), y.astype(str))
    aside = np.zeros(len(y), bool)
    aside[rng.permutation(len(y))[:len(y) // 5]] = len(y) >= 50
    train = np.flatnonzero(~aside)
    balance = np.array([1.0 / max(1, (target[train] == k).sum()) for k in range(len(names))])
    balance *= len(train) / len(names)                  # rare languages weigh as much as common ones

    embed = rng.normal(0, 0.1, (x.width, DIMENSIONS)).astype(np.float32)
    out = rng.normal(0, 0.3, (DIMENSIONS, len(names))).astype(np.float32)
    bias = np.zeros(len(names), np.float32)
    epochs, size = 25, 32
    steps = epochs * -(-len(train) // size)
    step = 0
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(train), max(1, -(-len(train) // size))):
            rate = 1.0 - step / steps
            rows = x.rows(part)
            hidden = rows @ embed
            slope = _softmax(hidden @ out + bias)
            slope[np.arange(len(part)), target[part]] -= 1
            slope *= balance[target[part], None] / len(part)
            back = slope @ out.T
            out -= np.float32(0.5 * rate) * (hidden.T @ slope).astype(np.float32)
            bias -= np.float32(0.05 * rate) * slope.sum(0).astype(np.float32)
            embed -= np.float32(100 * rate) * (rows.T @ back.astype(np.float32))
            step += 1

    # The temperature that makes the held-aside documents most likely, with a
    # little doubt added, as a perfect score there proves no perfect model.
    scale = 1.0
    if aside.any():
        z = x.times(embed, np.flatnonzero(aside)) @ out + bias
        doubt = 1.0 / (len(z) + 2)
        fit = lambda s: -np.log((1 - doubt) * _softmax(s * z)[np.arange(len(z)), target[aside]] + doubt / len(names)).mean()
        scale = min(np.geomspace(0.1, 10, 41), key=fit)
    return LanguageModel(names, (embed @ out * scale).astype(np.float64), (bias * scale).astype(np.float64))


def _has_letter(texts: Texts) -> np.ndarray:
    letter = (texts.data | 32) - np.uint8(97) < 26
    count = np.zeros(len(texts.data) + 1, np.int64)
    np.cumsum(letter, out=count[1:])
    found = count[texts.bounds[1:]] > count[texts.bounds[:-1]]
    for i in np.flatnonzero(~found & (np.diff(texts.bounds) > 0)):
        found[i] = any(c.isalpha() for c in texts.data[texts.bounds[i]:texts.bounds[i + 1]].tobytes().decode("utf-8", "replace"))
    return found


def identify_languages(docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE,
                       carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``carry``, then ``lang_pred``, ``score`` (the calibrated probability
    of that language) and ``accepted`` for every document.

    A text that is null or has no letter, or any text if the model knows no
    language, is ``und`` with score 0 and not accepted.  Whole texts are read.
    """
    names = np.array([*model.names, UNKNOWN], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, "_text"):
            z = np.tile(model.bias, (len(texts), 1))
            for k, (buckets, first) in enumerate(features(texts, KINDS)):
                part = model.weights[k * BUCKETS:(k + 1) * BUCKETS]
                for c in range(z.shape[1]):
                    z[:, c] += mean_weight(part[:, c], buckets, first)
            known = _has_letter(texts) & (z.shape[1] > 0)
            p = _softmax(z) if z.shape[1] else np.zeros((len(texts), 1))
            best = np.where(known, p.argmax(1), len(names) - 1)
            score = np.where(known, p.max(1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(names[best], pa.string()), pa.array(score),
                 pa.array(known & (score >= min_confidence))], [*carry, "lang_pred", "score", "accepted"])

    kept = docs.select(*carry).schema
    return docs.select(F.col("text").alias("_text"), *carry).mapInArrow(predict, StructType(
        [*kept.fields, *StructType.fromDDL("lang_pred string, score double, accepted boolean").fields]))
