"""Align the tokens of two tokenizers, and count which of them stand for the same text.

Both tokenizers cut a text's bytes.  Where both cut, a *group* ends: the tokens of the one
inside it stand for those of the other.  Two tokens that share a byte are *linked*.  How
many documents link a pair of ids tells how well the pair translates.

The counts come from inverted lists.  Documents are numbered in blocks, and each pair of
ids has a compressed bitmap of the documents in a block that link it.  A pair can be linked
several times in one document, so its bitmap has planes: plane k holds the documents whose
number of links has the binary digit k.  The union of a pair's planes has its documents,
and adding up over all blocks gives its count.  Only counts travel between blocks; they
come back to each block, whose bitmaps return them to its documents as scores.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.config import scratch_path
from forecourt.llm.byte_bpe import SPLIT_PATTERN
from forecourt.llm.text_arrays import chunks

# A block ends once it has so many entries (a pair of ids in a document) or documents.
BLOCK_ENTRIES = 1_500_000
BLOCK_DOCUMENTS = 1 << 16
ID_BITS = 24
SPACE = "▁"


class _Tokenizers:
    """Both tokenizers, with the bytes that each id stands for."""

    def __init__(self, ranks: dict[bytes, int], pieces: bytes):
        self.first = tiktoken.Encoding("first", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        made = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            made[rank] = token
        self.first_bytes = made
        self.second_bytes = [
            bytes([int(piece[3:-1], 16)]) if self.second.is_byte(i) else piece.replace(SPACE, " ").encode()
            for i, piece in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size())))]
        self.lengths = [np.array([len(x) for x in table]) for table in (self.first_bytes, self.second_bytes)]
        # Every id as text, followed by what comes after it: inside a group and at its end.
        self.written = [f"{i}{mark}" for table, last in ((self.first_bytes, "|"), (self.second_bytes, ";"))
                        for mark in (",", last) for i in range(len(table))]

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """The ids of a text, with a space put before it, in both vocabularies.  None if
        the text is empty or one of them does not give its bytes back."""
        if text:
            first, second = self.first.encode_ordinary(" " + text), self.second.encode(text)
            whole = b" " + text.encode()
            if (b"".join(map(self.first_bytes.__getitem__, first)) == whole
                    and b"".join(map(self.second_bytes.__getitem__, second)) == whole):
                return first, second
        return [], []


_ready: dict[int, _Tokenizers] = {}


def _tokenizers(key: int, ranks: dict[bytes, int], pieces: bytes) -> _Tokenizers:
    """Built once in each worker."""
    if key not in _ready:
        _ready.clear()
        _ready[key] = _Tokenizers(ranks, pieces)
    return _ready[key]


class _Aligned:
    """Tokens, groups and links of several texts."""

    def __init__(self, tools: _Tokenizers, texts: list[str | None]):
        found = [tools.encode(text) for text in texts]
        ids = [np.array([i for both in found for i in both[side]], np.int64) for side in (0, 1)]
        self.first = [np.array([0, *accumulate(len(both[side]) for both in found)]) for side in (0, 1)]
        # Where each token ends, counted over the bytes of all texts.
        ends = [np.cumsum(tools.lengths[side][ids[side]]) for side in (0, 1)]
        cuts = np.sort(np.concatenate(ends), kind="stable")
        twice = cuts[1:] == cuts[:-1]
        groups, cuts = cuts[1:][twice], cuts[np.append(~twice, True)[:len(cuts)]]
        # Between two cuts lies one link.
        self.left, self.right = (ids[side][np.searchsorted(ends[side], cuts)] for side in (0, 1))
        text_end = np.append(0, ends[0])[self.first[0]]
        self.first_link = np.searchsorted(cuts, text_end, "right")
        self.first_group = np.searchsorted(groups, text_end, "right")

        of = [np.searchsorted(groups, end) for end in ends]                 # the group of each token
        upto = [np.searchsorted(end, groups, "right") for end in ends]      # tokens up to the end of each group
        order = np.zeros(len(ids[0]) + len(ids[1]), np.int64)
        last = [groups[group] == end for group, end in zip(of, ends)]
        sizes = [len(table) for table in tools.lengths]
        order[np.arange(len(ids[0])) + np.append(0, upto[1])[of[0]]] = ids[0] + sizes[0] * last[0]
        order[np.arange(len(ids[1])) + upto[0][of[1]]] = ids[1] + sizes[1] * last[1] + 2 * sizes[0]
        words, bounds = list(map(tools.written.__getitem__, order.tolist())), self.first[0] + self.first[1]
        self.groups = ["".join(words[a:b])[:-1] for a, b in zip(bounds, bounds[1:])]


def _bitmaps(entries: np.ndarray, many: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For sorted ``entries`` (pair and document) of a block, with the links of each: per
    plane its weight, the pairs, and their bitmaps.  A bitmap with few bits is a list of
    their places, two bytes each, which is shorter than the bitmap."""
    plane = 0
    while (many >> plane).any():
        part = entries[many >> plane & 1 > 0]
        pair, place = part >> 16, part & 0xFFFF
        start = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])[:len(pair)])
        size = np.diff(np.append(start, len(pair)))
        dense = 2 * size >= width
        row = np.cumsum(dense) - 1
        bits = np.zeros((int(dense.sum()), 8 * width), bool)
        owner = np.repeat(np.arange(len(start)), size)
        inside = dense[owner]
        bits[row[owner[inside]], place[inside]] = True
        packed = np.packbits(bits, axis=1, bitorder="little")
        listed = place.astype("<u2").tobytes()
        yield 1 << plane, pair[start], [
            packed[row[i]].tobytes() if dense[i] else listed[2 * a:2 * (a + n)]
            for i, (a, n) in enumerate(zip(start.tolist(), size.tolist()))]
        plane += 1


def _places(bitmaps: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and place of every bit."""
    size = np.array([len(x) for x in bitmaps])
    dense = np.flatnonzero(size == width)
    sparse = np.flatnonzero(size != width)
    bits = np.frombuffer(b"".join(bitmaps[i] for i in dense), np.uint8).reshape(-1, width)
    row, place = np.nonzero(np.unpackbits(bits, axis=1, bitorder="little"))
    listed = np.frombuffer(b"".join(bitmaps[i] for i in sparse), "<u2")
    return (np.concatenate([dense[row], np.repeat(sparse, size[sparse] // 2)]),
            np.concatenate([place, listed.astype(np.int64)]))


def align_tokens(docs: DataFrame, ranks: dict[bytes, int], pieces: bytes,
                 keep: Mapping[str, Column] | None = None) -> DataFrame:
    """One row for each document: ``doc_id``; ``n_a`` and ``n_b``, its tokens; ``n_groups``;
    ``n_links``; the columns ``keep``; ``n_best``, how many links are the most widespread
    of their first id; and ``count_sum``, the sum over links of the documents with that pair.

    The first tokenizer is given by its byte-level ranks, the second by the content of a
    sentencepiece model, which itself puts a space before a text.  ``keep`` has
    expressions over ``groups``, the aligned ids as text (``a1,a2|b1;a3|b2,b3``), by
    default that text itself.  Special tokens in a text are plain text.  A text that is
    null or empty, or that either tokenizer does not give back byte for byte, has no
    tokens.  Whole texts are read, and every row counts by itself, also if ids repeat.
    """
    spark = docs.sparkSession
    keep = keep or {"groups": F.col("groups")}
    key = hash((pieces, frozenset(ranks.items())))
    kind = docs.schema["doc_id"].dataType.simpleString()
    own = StructType.fromDDL(f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string")
    lists = StructType.fromDDL("pair long, documents int, weight int, bitmap binary")
    schema = StructType([*StructType.fromDDL("block long, place int").fields, *own.fields, *lists.fields])

    def rows(block: int, place: np.ndarray, columns: dict[str, pa.Array]) -> pa.RecordBatch:
        n = len(place)
        columns |= {"block": pa.array(np.full(n, block)), "place": pa.array(place, pa.int32())}
        return pa.RecordBatch.from_arrays(
            [columns[name] if name in columns else pa.nulls(n, empty[name]) for name in empty], list(empty))

    empty = {"block": pa.int64(), "place": pa.int32(), "doc_id": None, "n_a": pa.int64(), "n_b": pa.int64(),
             "n_groups": pa.int64(), "n_links": pa.int64(), "groups": pa.string(), "pair": pa.int64(),
             "documents": pa.int32(), "weight": pa.int32(), "bitmap": pa.binary()}

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = _tokenizers(key, ranks, pieces)
        block, held, entries, many = TaskContext.get().partitionId() << 32, 0, [], []

        def lists_of_block() -> Iterator[pa.RecordBatch]:
            entry, links = np.concatenate(entries), np.concatenate(many)
            order = np.argsort(entry, kind="stable")
            entry, links = entry[order], links[order]
            pair = entry >> 16
            start = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])[:len(pair)])
            documents = dict(zip(pair[start].tolist(), np.diff(np.append(start, len(pair))).tolist()))
            for weight, pairs, bitmaps in _bitmaps(entry, links, -(-held // 8)):
                # The union of a pair's planes is counted once, with the first of them.
                yield rows(block, np.full(len(pairs), held), {
                    "pair": pa.array(pairs), "weight": pa.array(np.full(len(pairs), weight), pa.int32()),
                    "documents": pa.array([documents.pop(p, 0) for p in pairs.tolist()], pa.int32()),
                    "bitmap": pa.array(bitmaps, pa.binary())})

        for batch, texts in chunks(batches):
            empty["doc_id"] = batch.column(0).type
            for at in range(0, batch.num_rows, BLOCK_DOCUMENTS):
                part = batch.slice(at, BLOCK_DOCUMENTS)
                n = part.num_rows
                if held and (held + n > BLOCK_DOCUMENTS or sum(map(len, entries)) > BLOCK_ENTRIES):
                    yield from lists_of_block()
                    block, held, entries, many = block + 1, 0, [], []
                found = _Aligned(tools, part.column(1).to_pylist())
                doc = np.repeat(np.arange(n) + held, np.diff(found.first_link))
                entry, links = np.unique((found.left << ID_BITS | found.right) << 16 | doc, return_counts=True)
                entries.append(entry)
                many.append(links)
                counts = [*found.first, found.first_group, found.first_link]
                yield rows(block, np.arange(n) + held, {"doc_id": part.column(0), "groups": pa.array(found.groups, pa.string())} | {
                    name: pa.array(np.diff(first)) for name, first in zip(("n_a", "n_b", "n_groups", "n_links"), counts)})
                held += n
        if held:
            yield from lists_of_block()

    path = scratch_path(spark, "alignments")
    stored = ["block", "place", "doc_id", "n_a", "n_b", "n_groups", "n_links", *keep, *lists.names]
    (docs.select("doc_id", "text").mapInArrow(invert, schema)
     .select(*stored[:7], *[F.when(F.col("pair").isNull(), c).alias(name) for name, c in keep.items()], *lists.names)
     .write.parquet(path))
    aligned = spark.read.parquet(path)

    pairs = spark.read.parquet(path).where("documents > 0")
    counts = pairs.groupBy("pair").agg(F.sum("documents").alias("count"))
    best = F.max("count").over(Window.partitionBy(F.shiftright("pair", ID_BITS)))     # as many pairs as the other has ids
    counts = counts.withColumn("best", F.col("count") == best)
    scores = pairs.select("block", "pair").join(counts, "pair")

    names = [*stored[2:7], *keep]

    def give_back(rows: pa.Table, scores: pa.Table) -> pa.Table:
        own = rows.filter(rows.column("pair").is_null())
        lists = rows.filter(rows.column("pair").is_valid())
        total = np.zeros((2, own.num_rows), np.int64)
        if lists.num_rows:
            known = scores.column("pair").to_numpy()
            order = np.argsort(known)
            at = order[np.searchsorted(known, lists.column("pair").to_numpy(), sorter=order)]
            weight = lists.column("weight").to_numpy().astype(np.int64)
            row, place = _places(lists.column("bitmap").to_pylist(), -(-own.num_rows // 8))
            np.add.at(total[0], place, (weight * scores.column("best").to_numpy()[at])[row])
            np.add.at(total[1], place, (weight * scores.column("count").to_numpy()[at])[row])
        place = own.column("place").to_numpy()
        return own.select(names).append_column("n_best", pa.array(total[0][place])).append_column(
            "count_sum", pa.array(total[1][place]))

    made = StructType([*aligned.select(*names).schema.fields, *StructType.fromDDL("n_best long, count_sum long").fields])
    return aligned.groupBy("block").cogroup(scores.groupBy("block")).applyInArrow(give_back, made)
