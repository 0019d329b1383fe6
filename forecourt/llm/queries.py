"""Corpus jobs as functions of a session and a folder of Parquet tables."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.config import scratch_path
from forecourt.llm.alignment import align_tokens
from forecourt.llm.byte_bpe import encode_texts, read_ranks, vocabulary_path
from forecourt.llm.fingerprints import fingerprint_edits
from forecourt.llm.jaccard_join import similar_groups
from forecourt.llm.language import fit_languages, identify_languages
from forecourt.llm.mixing import mix_sources
from forecourt.llm.periodic_runs import collapse_runs
from forecourt.llm.quality import fit_quality, score_quality
from forecourt.llm.sharding import assign_shards
from forecourt.llm.substring_dedup import remove_substrings
from forecourt.llm.suffix_dedup import remove_passages
from forecourt.llm.text_arrays import WORD_BREAK
from forecourt.llm.token_files import read_tokens, write_tokens

SHARDS = [f"shard-{k:03d}" for k in range(64)]

# The corpus as a tree: the broad crawl (its own source) and curated sources, then
# languages, then sources.  Weights count among siblings; names not listed weigh 1.
CRAWL = "src0"
MIX_WEIGHTS = {
    ("crawl",): 1.0, ("curated",): 2.5,
    ("crawl", "en"): 3.0, ("curated", "en"): 3.0,
}


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, kept from training to measure accuracy."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_BREAK.replace("[", "[^", 1)))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of an edited copy of each."""
    return fingerprint_edits(documents(spark, root))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(documents(spark, root), size=3, percent=90)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, from a model that never saw the held-out quarter."""
    docs = documents(spark, root)
    aside = held_out(F.col("doc_id"))
    model = fit_languages(docs, F.when(~aside, F.col("lang")))
    return identify_languages(docs, model).select(
        "doc_id", aside.alias("held_out"), "lang_pred", "score", "accepted")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of each document as a digest, and a digest of the text decoded from them."""
    ranks = read_ranks(vocabulary_path())
    return encode_texts(documents(spark, root), ranks, decode=True).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with the training shard each belongs to."""
    return assign_shards(documents(spark, root), ["doc_id"], SHARDS)


def documents_without_shared_windows(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the 13-word windows of earlier ones."""
    kept = F.trim(F.regexp_replace("text", WORD_BREAK, " "))
    return remove_substrings(documents(spark, root)).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The corpus in its target mix of domains, languages and sources."""
    return mix(documents(spark, root))


def mix(docs: DataFrame) -> DataFrame:
    levels = {"domain": F.when(F.col("source") == CRAWL, "crawl").otherwise("curated"),
              "language": F.col("lang"), "source": F.col("source")}
    return mix_sources(docs, levels, word_count(F.col("text")), MIX_WEIGHTS)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts and the trained verdict for each document."""
    docs = documents(spark, root)
    return score_quality(docs, fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet")))


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 50 words or more from earlier ones."""
    return remove_passages(documents(spark, root))


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Token ids written to training files in order of document, and what the files hold."""
    path = scratch_path(spark, "token-files")
    with open(vocabulary_path(name="word_bpe_49k.json"), encoding="utf-8") as tokenizer:
        write_tokens(documents(spark, root), tokenizer.read(), path)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, size = batch.column(3), batch.column(2).to_numpy()
            raw, end = ids.flatten().to_numpy().astype("<u4", copy=False), np.cumsum(size)
            sums = [zlib.crc32(raw[a:b]) for a, b in zip((end - size).tolist(), end.tolist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_tokens(spark, path).mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def aligned_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies match in each document, and how widespread the matches are."""
    with open(vocabulary_path(name="piece_bpe_32k.model"), "rb") as pieces:
        return align_tokens(documents(spark, root), read_ranks(vocabulary_path()), pieces.read(), {
            "groups_sha256": F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))})


def strongest_runs(docs: DataFrame) -> DataFrame:
    """Each document's periodic runs, the one that repeats most often, and the text without repeats."""
    found = collapse_runs(docs)
    # Runs come by start and period, so of equal ones the first stays.
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(
        b.length * a.period > a.length * b.period, b).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
