"""Hashed n-gram counts of texts, for small linear models fitted on the driver.

A model here is a table with a weight for each hash bucket and class; a text's
score is the mean weight of its n-grams.  Fitting needs counts of a bounded
sample only, and scoring is one table look-up per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.text_arrays import LOWER, Texts, Words, chunks, words_of

BUCKETS = 8192                      # for each kind of n-gram
SAMPLE_DOCUMENTS = 20_000           # documents that a model is fitted on, at most
WINDOWS = 8


def letters(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every run of ``size`` (up to 4) bytes inside a text, lower
    case, and where each text's runs begin in the list (with the total at the end)."""
    n = len(texts.data) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    data = LOWER[texts.data].astype(np.uint32)
    code = data[:n].copy()
    for k in range(1, size):
        code |= data[k:n + k] << np.uint32(8 * k)
    code *= np.uint32(2654435761)
    code ^= code >> np.uint32(15)
    code *= np.uint32(2246822519)
    inside = np.ones(n, bool)
    for k in range(1, size):                         # runs that would cross into the next text
        edge = texts.bounds[1:-1] - k
        inside[edge[(edge >= 0) & (edge < n)]] = False
    first = np.zeros(n + 1, np.int64)
    np.cumsum(inside, out=first[1:])
    return (code[inside] >> np.uint32(19)).astype(np.int64), first[np.minimum(texts.bounds, n)]


def word_buckets(words: Words) -> np.ndarray:
    return (words.hash >> np.uint64(51)).astype(np.int64)


def mean_weight(weights: np.ndarray, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mean of ``weights[buckets]`` for each text; 0 for a text without n-grams."""
    total = np.zeros(len(buckets) + 1)
    np.cumsum(weights[buckets], out=total[1:])
    return (total[first[1:]] - total[first[:-1]]) / np.maximum(1, np.diff(first))


def features(texts: Texts, kinds: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets and text starts for each kind: ``3`` and ``4`` are letter runs, ``w`` words."""
    found = []
    for kind in kinds:
        if kind == "w":
            words = words_of(texts, lower=True)
            found.append((word_buckets(words), words.first))
        else:
            found.append(letters(texts, int(kind)))
    return found


@dataclass
class Shares:
    """The share of each bucket in each document's n-grams, without the zeros."""

    bucket: np.ndarray
    share: np.ndarray
    start: np.ndarray
    end: np.ndarray
    width: int

    def __len__(self) -> int:
        return len(self.start)

    def rows(self, part: np.ndarray) -> np.ndarray:
        """Some documents as rows with a column for each bucket."""
        found = np.zeros((len(part), self.width), np.float32)
        for row, i in zip(found, part):
            row[self.bucket[self.start[i]:self.end[i]]] = self.share[self.start[i]:self.end[i]]
        return found

    def times(self, weights: np.ndarray, part: np.ndarray) -> np.ndarray:
        """The rows of ``part`` times ``weights``, a few rows at a time."""
        return np.concatenate([self.rows(few) @ weights for few in np.array_split(part, 1 + len(part) // 64)])


def sample_shares(docs: DataFrame, labels: DataFrame, kinds: str, most: int,
                  total: int = SAMPLE_DOCUMENTS) -> tuple[Shares, np.ndarray]:
    """Feature shares and labels of a sample of ``docs`` (``doc_id``, ``text``).

    ``labels`` has ``doc_id`` and ``label``.  Each label gives about ``most`` documents, or
    all if it has fewer, chosen by a hash of their id.  If that makes more than ``total``,
    every label gives fewer, so none is left out while there are no more than ``total``
    labels.  Rows without a label, id or text are left out.

    The sample is chosen before any text is read.  Only the shares of its texts reach the driver.
    """
    known = labels.select("doc_id", F.col("label").cast("string").alias("_label"), F.xxhash64("doc_id").alias("_turn"))
    # A label is dealt over several windows first, so that a common one is no single task.
    dealt = Window.partitionBy("_label", F.pmod("_turn", F.lit(WINDOWS))).orderBy("_turn")
    whole = Window.partitionBy("_label").orderBy("_turn")
    chosen = (known.where("_label is not null and doc_id is not null").withColumn("_rank", F.row_number().over(dealt))
              .where(F.col("_rank") <= -(-most // WINDOWS)).withColumn("_rank", F.row_number().over(whole))
              .orderBy("_rank", "_turn", "_label").limit(total)
              .dropDuplicates(["doc_id"]).drop("_rank"))
    width = BUCKETS * len(kinds)
    # Bounded: ``total`` rows of three numbers and names.
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            parts = []
            for k, (buckets, first) in enumerate(features(texts, kinds)):
                doc = np.repeat(np.arange(len(texts)), np.diff(first))
                key, n = np.unique(doc * width + k * BUCKETS + buckets, return_counts=True)
                parts.append((key, n / np.maximum(1, np.diff(first))[key // width]))
            key, value = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(key)
            key, value = key[order], value[order].astype(np.float32)
            first = np.searchsorted(key, np.arange(len(texts) + 1) * width).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(batch.schema.get_field_index("_label")), batch.column(batch.schema.get_field_index("_turn")),
                 pa.ListArray.from_arrays(first, pa.array((key % width).astype(np.int32))),
                 pa.ListArray.from_arrays(first, pa.array(value))], ["label", "turn", "bucket", "share"])

    table = rows.mapInArrow(count, "label string, turn long, bucket array<int>, share array<float>").toArrow()
    order = np.argsort(table.column("turn").to_numpy(), kind="stable")       # the same order in every run
    size = np.array([len(x) for batch in table.to_batches() for x in batch.column("bucket")], np.int64)
    end = np.cumsum(size)
    flat = [np.concatenate([np.zeros(0, kind), *(batch.column(name).flatten().to_numpy() for batch in table.to_batches())])
            for name, kind in (("bucket", np.int32), ("share", np.float32))]
    return (Shares(*flat, (end - size)[order], end[order], width),
            np.array(table.column("label").to_pylist(), object)[order])
