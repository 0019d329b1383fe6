"""Token ids of a corpus in Parquet files that can be read in parts.

The files hold one row for each document, in ascending order of ids over all files.  Token
ids are a list column with a dictionary, which packs each id into as many bits as the
vocabulary needs; the other columns, which rise slowly, are delta-encoded.  Row groups and
pages have fixed sizes, and every page is listed in an index with its smallest and largest
values.  So a reader that wants a few documents, or only their lengths, reads little else.

Beside the files lies a table with a row for each, which says where its tokens begin in
the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forecourt.llm.text_arrays import BYTE_BASE, BYTE_CODES, Texts, chunks, spans, words_of

END_ID = 2
FORMAT = {
    "parquet.writer.version": "v2",                     # delta encoding for integers without a dictionary
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}
# Pieces remembered by one worker; when full, it starts anew.
REMEMBERED = 600_000
# A tokenizer that splits at white space also splits before these marks, after a letter.
LETTER, MARK = np.zeros((2, 256), bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True
MARK[list(b'.,;:!?()"')] = True


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and splits words from the
    marks after them, so that a text's ids are those of its pieces in order.  Each piece
    is given to the tokenizer once and then remembered."""

    def __init__(self, tokenizer: str):
        self.encode_batch = Tokenizer.from_str(tokenizer).encode_batch
        parts = self._ids(["a", "b", "c", ".", "d", "?"])
        if self._ids(["a b\t\n\x0b\x0c\rc. d?"])[0].tolist() != parts[0].tolist():
            raise ValueError("the tokenizer does not treat words and marks separately")
        self._forget()

    def _forget(self) -> None:
        self.place: dict[int, int] = {}
        self.bounds, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def _ids(self, pieces: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, and how many each has.  Many go to the tokenizer as one text."""
        ids, owners = [], []
        for i in range(0, len(pieces), 1000):
            part = pieces[i:i + 1000]
            found = self.encode_batch([" ".join(part)], add_special_tokens=False)[0]
            starts = np.cumsum([0, *(len(piece) + 1 for piece in part[:-1])])
            at = np.array([a for a, _ in found.offsets], np.int64)
            ids.append(np.array(found.ids, np.int32))
            owners.append(i + np.searchsorted(starts, at, "right") - 1)
        return np.concatenate(ids), np.bincount(np.concatenate(owners), minlength=len(pieces))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where those of each begin (with their number at the end)."""
        words = words_of(texts)
        begins, ends = np.zeros((2, len(texts.data) + 1), bool)
        begins[1:-1] = ends[1:-1] = LETTER[texts.data[:-1]] & MARK[texts.data[1:]]
        begins[words.start] = ends[words.end] = True
        start, end = np.flatnonzero(begins), np.flatnonzero(ends)
        pieces = spans(BYTE_CODES[texts.data], BYTE_BASE, start, end)
        same, first, which = np.unique(pieces, return_index=True, return_inverse=True)
        if len(self.place) > REMEMBERED:
            self._forget()
        known = self.place
        new = [i for i, piece in enumerate(same.tolist()) if piece not in known]
        if new:
            at, raw = first[new], texts.data.tobytes()
            ids, many = self._ids([raw[a:b].decode() for a, b in zip(start[at].tolist(), end[at].tolist())])
            known.update(zip(same[new].tolist(), range(len(known), len(known) + len(new))))
            self.bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum(many))
            self.ids = np.append(self.ids, ids)
        place = np.array([known[piece] for piece in same.tolist()], np.int64)[which]
        begin, many = self.bounds[place], self.bounds[place + 1] - self.bounds[place]
        upto = np.concatenate([[0], np.cumsum(many)])
        return (self.ids[np.repeat(begin - upto[:-1], many) + np.arange(upto[-1])],
                upto[np.searchsorted(start, texts.bounds)])


_ready: dict[str, WordEncoder] = {}


def _encoder(tokenizer: str) -> WordEncoder:
    """Built once in each worker, so that it keeps what it remembers."""
    if tokenizer not in _ready:
        _ready.clear()
        _ready[tokenizer] = WordEncoder(tokenizer)
    return _ready[tokenizer]


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Encode every whole text of ``docs`` (``doc_id``, ``text``) into new files at ``path``.

    ``tokenizer`` is the content of a JSON file of the tokenizers library.  No special
    tokens are added but ``end_id``, which ends each document, so a null or empty text has
    this one id.  Rows that share an id are all kept, next to each other; rows without an
    id come first.  An empty table gives files without rows.

    The vocabulary, whose size does not depend on the input, is sent to each worker.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = _encoder(tokenizer), 0
        for batch, texts in chunks(batches):
            ids, first = encoder.encode(texts)
            ids = np.insert(ids, first[1:], end_id)
            first = first + np.arange(len(first))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(before + first[:-1]), pa.array(np.diff(first)),
                 pa.ListArray.from_arrays(first.astype(np.int32), pa.array(ids, pa.int32()))],
                ["doc_id", "offset", "n_tokens", "ids"])
            before += int(first[-1])

    kind = docs.schema["doc_id"].dataType.simpleString()
    order = ["doc_id", F.xxhash64("text")]
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions(*order)
     .mapInArrow(encode, f"doc_id {kind}, offset long, n_tokens long, ids array<int>")
     .withColumn("file", F.spark_partition_id())
     .write.options(**FORMAT).parquet(f"{path}/documents"))
    spark = docs.sparkSession
    files = spark.read.parquet(f"{path}/documents").groupBy("file").agg(F.sum("n_tokens").alias("file_tokens"))
    # One row for each file, so the running total is small work.
    before = Window.partitionBy(F.lit(0)).orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files.withColumn("file_start", F.coalesce(F.sum("file_tokens").over(before), F.lit(0))).write.parquet(f"{path}/files")


def read_tokens(spark: SparkSession, path: str, first: int | None = None, end: int | None = None) -> DataFrame:
    """``doc_id``, ``start`` (the number of tokens before the document in the corpus),
    ``n_tokens`` and ``ids`` of every document at ``path``.

    With ``first`` and ``end``, only documents with a token in that range of the corpus;
    other files, row groups and pages are not read.  So are columns that are not used.
    """
    docs, files = spark.read.parquet(f"{path}/documents"), spark.read.parquet(f"{path}/files")
    if first is not None or end is not None:
        first, end = first or 0, end if end is not None else 1 << 62
        hit = files.where((F.col("file_start") < end) & (F.col("file_start") + F.col("file_tokens") > first)).agg(
            F.min("file"), F.max("file"), F.min_by("file_start", "file"), F.max_by("file_start", "file")).first()
        if hit[0] is None:
            docs = docs.limit(0)
        else:
            offset = F.col("offset")
            docs = docs.where(F.col("file").between(hit[0], hit[1])
                              & ((F.col("file") < hit[1]) | (offset < end - hit[3]))
                              & ((F.col("file") > hit[0]) | (offset + F.col("n_tokens") > first - hit[2])))
    return docs.join(F.broadcast(files), "file").select(                # a row for each file
        "doc_id", (F.col("file_start") + F.col("offset")).alias("start"), "n_tokens", "ids")
