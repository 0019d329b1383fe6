"""Prepare a training corpus: from raw documents to token ids in five stages.

Each stage is a function of the session, the documents that the stage before it kept,
and the folder of the tables.  Its result is written as Parquet and read again, so a
lost machine costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.config import scratch_path
from forecourt.llm.byte_bpe import encode_texts, read_ranks, vocabulary_path
from forecourt.llm.jaccard_join import similar_groups
from forecourt.llm.language import fit_languages, identify_languages
from forecourt.llm.queries import mix
from forecourt.llm.substring_dedup import remove_substrings


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach."""
    model = fit_languages(docs, F.col("lang"))
    found = identify_languages(docs.select("text", F.struct("*").alias("document")), model, carry=["document"])
    return found.where("accepted").select("document.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    path = scratch_path(spark, "near-copies")
    similar_groups(docs).where("doc_id <> component_id").select("doc_id").write.parquet(path)
    return docs.join(spark.read.parquet(path), "doc_id", "left_anti").select(*docs.columns)


def no_shared_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that earlier documents have; a document of nothing else goes."""
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("document")
    cut = remove_substrings(docs.select("doc_id", "text", rest), carry=["document"])
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.where("n_removed = 0 or n_removed < n_words").select(
        *[new.get(c, F.col("document").getField(c)).alias(c) for c in docs.columns])


def target_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Bring domains, languages and sources to their target weights."""
    return mix(docs.select("doc_id", "text", "lang", "source", F.struct("*").alias("document"))).select("document.*")


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every document, ready for training."""
    return encode_texts(docs, read_ranks(vocabulary_path()))


STAGES = [
    ("known_language", known_language),
    ("one_of_each_group", one_of_each_group),
    ("no_shared_passages", no_shared_passages),
    ("target_mix", target_mix),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
