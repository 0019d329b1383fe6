"""Find and cut word windows that an earlier document has too.

A window is a fixed number of consecutive words.  A word goes if a window covers it
whose words also stand, in the same order, in a document with a smaller id.  All
windows are judged on the texts as given.

Comparing every window with every other would move the corpus many times over.
Instead, each window names an *anchor*: of the short word sequences in it, the one
with the smallest hash.  Equal windows have equal anchors, and neighbouring windows
mostly share one, so

1. the anchors of all documents are sorted, and those of a single document drop out;
2. for the others, the stretch of text whose windows name the anchor is sent to the
   task that owns the anchor, where a matcher finds the first owner of each window;
3. the repeated stretches go back to their documents, which are cut.

Whole copies of a text are set aside first, as all their windows repeat.  No anchor
makes a task too large, however many documents have it.  Of equal stretches, each task
that reads texts sends on the first only (the others of the same document are found again
when it is cut), and the windows of a frequent anchor are
dealt by their own content, which equal windows share too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.config import scratch_path
from forecourt.llm.text_arrays import (BYTE_BASE, GRAM_BASE, Words, chunks, covered, grams, mix, per_text, spans,
                                       words_of)
from forecourt.sources.writes import remove_own_folder

# Words that a matcher gets at once, unless a single anchor has more.
BLOCK_WORDS = 500_000
# Stretches that a task remembers in order to send each only once.
KNOWN_STRETCHES = 200_000

# Gets the words of several stretches (one array of codes, where each stretch
# begins, its anchor's place in it, its document) and the window size; returns the
# smallest document for every window of every stretch, in order.
Matcher = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]


def anchored_stretches(words: Words, size: int, gram: int) -> tuple[np.ndarray, ...]:
    """Stretches of windows with one anchor: first word, end, place and hash of the anchor."""
    n = len(words) - size + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    start = np.arange(len(words) - gram + 1)
    key = spans(words.hash, GRAM_BASE, start, start + gram)
    # The leftmost smallest hash of a growing range, doubled as far as it goes.
    low, place, reach, width = key, start, 1, size - gram + 1
    while reach < width:
        step = min(reach, width - reach)
        right = low[step:] < low[:-step]
        low, place = np.where(right, low[step:], low[:-step]), np.where(right, place[step:], place[:-step])
        reach += step
    inside = words.doc[:n] == words.doc[size - 1:]
    window = np.flatnonzero(inside)
    if not len(window):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    place = place[window]
    new = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (np.diff(window) != 1)])
    last = np.append(new[1:], len(window)) - 1
    return window[new], window[last] + size, place[new], key[place[new]]


def _flag_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by anchor and document, keep those whose anchor another
    document has.  The first and last row of a batch stay in any case, as their
    neighbours are not at hand: that costs a little work later, and loses nothing."""
    for batch in batches:
        anchor, doc = (batch.column(k).to_numpy() for k in (0, 1))
        link = (anchor[1:] == anchor[:-1]) & (doc[1:] != doc[:-1])
        keep = np.ones(len(anchor), bool)
        keep[1:-1] = link[1:] | link[:-1]
        yield batch.filter(pa.array(keep))


def _first_owners(match: Matcher, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For rows sorted by anchor and document: the word ranges of each document
    that repeat windows of an earlier one."""

    def ranges(doc: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (doc, begin, end)], ["doc", "begin", "end"])

    def settle(rows: list[tuple]) -> pa.RecordBatch:
        doc, start, place, words = zip(*rows)
        doc, start, place = (np.array(x, np.int64) for x in (doc, start, place))
        bounds = np.cumsum([0, *(len(w) // 4 for w in words)])
        codes = np.frombuffer(b"".join(words), np.uint32)
        owner = match(codes, bounds, place, doc, size)
        many = np.diff(bounds) - size + 1
        mine = np.repeat(np.arange(len(doc)), many)
        at = start[mine] + np.arange(len(mine)) - np.repeat(np.cumsum(many) - many, many)
        late = np.flatnonzero(owner < doc[mine])
        mine, at = mine[late], at[late]
        new = np.flatnonzero(np.r_[True, (np.diff(mine) != 0) | (np.diff(at) != 1)][:len(at)])
        last = np.append(new[1:], len(at))[:len(new)] - 1
        return ranges(doc[mine[new]], at[new], at[last] + size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, total, current, seen = [], 0, None, {}
        for batch in batches:
            again = []
            for anchor, doc, start, end, place, same, words in zip(*(c.to_pylist() for c in batch.columns)):
                if words is None:               # known before
                    again.append((doc, start, end))
                    continue
                if anchor != current:
                    current, seen = anchor, {}
                    if total > BLOCK_WORDS:
                        yield settle(rows)
                        rows, total = [], 0
                first = seen.setdefault(same, doc)
                if first < doc:                 # an earlier document has the whole stretch
                    again.append((doc, start, end))
                else:
                    rows.append((doc, start, place, words))
                    total += len(words) // 4
            if again:
                yield ranges(*(np.array(x, np.int64) for x in zip(*again)))
        if rows:
            yield settle(rows)

    return run


def cut_repeats(docs: DataFrame, match: Matcher, size: int, gram: int, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, ``removed`` (word ranges, begin and
    end), ``text`` (what is left, with its own white space) and the columns ``carry``
    for every document.

    A null text has no words and gives an empty text.  Texts shorter than a window
    stay whole, also if they are copies.  Rows without an id stay whole.
    """
    spark = docs.sparkSession
    whole, docs = docs.select("doc_id", "text", *carry), docs.select("doc_id", "text")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            words = words_of(texts)
            begin, _, _, key = anchored_stretches(words, size, gram)
            first = np.searchsorted(begin, words.first).astype(np.int32)
            whole = spans(words.hash, GRAM_BASE, words.first[:-1], words.first[1:])
            other = spans(words.hash ^ np.uint64(GRAM_BASE), BYTE_BASE, words.first[:-1], words.first[1:])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(words.first)), pa.array(whole.view(np.int64)),
                 pa.array(other.view(np.int64)), pa.ListArray.from_arrays(first, pa.array(key.view(np.int64)))],
                ["doc_id", "n", "text_a", "text_b", "anchors"])

    anchor_path = path = scratch_path(spark, "anchors")
    docs.where("doc_id is not null").mapInArrow(
        anchors, "doc_id long, n long, text_a long, text_b long, anchors array<long>").where(
        F.col("n") >= size).write.parquet(path)
    found = spark.read.parquet(path)
    same = ["n", "text_a", "text_b"]
    firsts = found.groupBy(*same).agg(F.min("doc_id").alias("first"))
    copies = found.select("doc_id", *same).join(firsts, same).where("doc_id > first").select("doc_id", F.lit(True).alias("copy"))

    shared = (found.select(F.explode("anchors").alias("anchor"), "doc_id")
              .repartitionByRange("anchor", "doc_id").sortWithinPartitions("anchor", "doc_id")
              .mapInArrow(_flag_shared, "anchor long, doc_id long"))
    wanted = shared.groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    path = scratch_path(spark, "shared-anchors")
    wanted.join(copies, "doc_id", "full").write.parquet(path)
    wanted = spark.read.parquet(path)
    remove_own_folder(spark, anchor_path)           # its content is in the table just written

    single = wanted.where("copy is null")
    entries = single.select("doc_id", F.explode("anchors").alias("anchor"))
    frequent = entries.groupBy("anchor").count().where(F.col("count") > BLOCK_WORDS // (10 * size)).select("anchor")
    dealt = entries.join(frequent, "anchor").groupBy("doc_id").agg(F.collect_list("anchor").alias("frequent"))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts = {}
        for batch, texts in chunks(batches):
            words = words_of(texts)
            begin, end, place, key = anchored_stretches(words, size, gram)
            asked, often = (np.unique(batch.column(c).flatten().to_numpy().view(np.uint64)) for c in (2, 3))
            keep = np.isin(key, asked)
            begin, end, place, key = begin[keep], end[keep], place[keep], key[keep]
            if not len(begin):
                continue
            split = np.isin(key, often)
            many = np.where(split, end - begin - size + 1, 1)
            mine = np.repeat(np.arange(len(begin)), many)
            begin = begin[mine] + np.arange(len(mine)) - np.repeat(np.cumsum(many) - many, many)
            end = np.where(split[mine], begin + size, end[mine])
            place, doc = place[mine] - begin, words.doc[begin]
            content = spans(words.hash, GRAM_BASE, begin, end)
            key = np.where(split[mine], content, key[mine]).view(np.int64)
            ids = batch.column(0).to_numpy()[doc]

            if len(firsts) > KNOWN_STRETCHES:
                firsts = {}
            fresh, known = np.zeros((2, len(ids)), bool)
            for i, (same, own) in enumerate(zip(content.tolist(), ids.tolist())):
                first = firsts.get(same)
                if first is None or own < first:
                    firsts[same], fresh[i] = own, True
                else:
                    known[i] = first < own
            # Known stretches become one range if no window lies between them.
            old, new = np.flatnonzero(known), np.flatnonzero(fresh)
            lead = np.flatnonzero(np.r_[True, (begin[old[1:]] > end[old[:-1]] - size + 1) | (np.diff(doc[old]) != 0)][:len(old)])
            old, last = old[lead], old[np.append(lead[1:], len(old))[:len(lead)] - 1]
            rows, ends = np.concatenate([new, old]), np.concatenate([end[new], end[last]])
            code = (words.hash >> np.uint64(32)).astype(np.uint32)
            base = words.first[doc[rows]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([key[new], ids[old]])), pa.array(ids[rows]), pa.array(begin[rows] - base),
                 pa.array(ends - base), pa.array(place[rows]), pa.array(content[rows].view(np.int64)),
                 pa.array([code[a:b].tobytes() for a, b in zip(begin[new], end[new])] + [None] * len(old), pa.binary())],
                ["anchor", "doc", "start", "end", "place", "same", "words"])

    repeated = (docs.join(single.join(dealt, "doc_id", "left"), "doc_id").select("doc_id", "text", "anchors", "frequent")
                .mapInArrow(stretches, "anchor long, doc long, start long, end long, place long, same long, words binary")
                .repartition("anchor").sortWithinPartitions("anchor", "doc")
                .mapInArrow(_first_owners(match, size), "doc long, begin long, end long"))
    ranges = repeated.groupBy(F.col("doc").alias("doc_id")).agg(F.collect_list(F.struct("begin", "end")).alias("ranges"))
    path = scratch_path(spark, "repeats")
    ranges.join(wanted.where("copy").select("doc_id", "copy"), "doc_id", "full").write.parquet(path)
    ranges = spark.read.parquet(path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            words = words_of(texts)
            lists, copy = batch.column(2), batch.column(3).fill_null(False).to_numpy(zero_copy_only=False)
            doc = np.repeat(np.arange(len(texts)), lists.value_lengths().fill_null(0).to_numpy())
            flat = lists.flatten()
            edge = np.zeros(len(words) + 1, np.int64)
            np.add.at(edge, words.first[doc] + flat.field("begin").to_numpy(), 1)
            np.add.at(edge, words.first[doc] + flat.field("end").to_numpy() - size + 1, -1)
            # A window that goes takes its like in the same document with it.
            at, same = grams(words, size)
            same = same ^ mix(words.doc[at].astype(np.uint64))
            late = np.isin(same, np.unique(same[np.cumsum(edge)[at] > 0]))
            gone = covered(at[late], len(words), size) | copy[words.doc]
            # A word goes with the white space after it.
            step = np.zeros(len(texts.data) + 1, np.int64)
            until = np.minimum(np.append(words.start[1:], len(texts.data)), texts.bounds[words.doc + 1])
            np.add.at(step, words.start[gone], 1)
            np.add.at(step, until[gone], -1)
            keep = np.cumsum(step[:-1]) == 0
            bounds = np.concatenate([[0], np.cumsum(per_text(keep, texts.bounds))]).astype(np.int32)
            text = pa.StringArray.from_buffers(len(texts), pa.py_buffer(bounds), pa.py_buffer(texts.data[keep].tobytes()))
            begin = np.flatnonzero(gone & np.r_[True, ~gone[:-1] | (np.diff(words.doc) != 0)][:len(gone)])
            end = np.flatnonzero(gone & np.r_[~gone[1:] | (np.diff(words.doc) != 0), True][:len(gone)]) + 1
            base = words.first[words.doc[begin]] if len(begin) else begin
            removed = pa.ListArray.from_arrays(
                np.searchsorted(begin, words.first).astype(np.int32),
                pa.StructArray.from_arrays([pa.array(begin - base), pa.array(end - base)], ["begin", "end"]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(words.first)), pa.array(per_text(gone, words.first)), removed, text,
                 *batch.columns[4:]], ["doc_id", "n_words", "n_removed", "removed", "text", *carry])

    fields = StructType.fromDDL(
        "doc_id long, n_words long, n_removed long, removed array<struct<begin:long,end:long>>, text string").fields
    return whole.join(ranges, "doc_id", "left").select("doc_id", "text", "ranges", "copy", *carry).mapInArrow(
        cut, StructType([*fields, *whole.select(*carry).schema.fields]))
