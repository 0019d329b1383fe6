"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.config import scratch_path

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_lean(rows: DataFrame, path: str) -> None:
    """Write a table and remove the shuffle files that it took."""
    conf = rows.sparkSession.conf
    before = conf.get(REMOVE_SHUFFLES)
    conf.set(REMOVE_SHUFFLES, "true")
    try:
        rows.write.parquet(path)
    finally:
        conf.set(REMOVE_SHUFFLES, before)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is linked to, directly or
    not) for every node of ``links``, a table with the columns ``a`` and ``b``.

    Each round hangs all neighbours of a node on the smallest of them, first the
    larger ones, then the smaller ones, which ends in one star for each component
    after a few rounds, however long its chains are.  Smallest neighbours are
    found by partial aggregation, so a node with very many links is no burden, and
    every round is written to the shared scratch folder.
    """
    spark = links.sparkSession

    def stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
        path = scratch_path(spark, "links")
        write_lean(edges.where("a > b").distinct(), path)
        kept = spark.read.parquet(path)
        mark = kept.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return kept, tuple(mark)

    def pairs(edges: DataFrame, *found: tuple[str, str]) -> DataFrame:
        """The columns named in ``found`` as rows ``a`` and ``b``, from one pass over ``edges``."""
        made = F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in found])
        return edges.select(F.inline(made))

    def hang(edges: DataFrame) -> DataFrame:
        """Edges (a, b): every b of an a, and a itself, gets the smallest of them."""
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        return edges.join(least, "a").select("a", "b", F.least("a", "least").alias("least"))

    edges, mark = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while mark[0]:
        larger = hang(pairs(edges, ("a", "b"), ("b", "a"))).where("b > a").select(
            F.col("b").alias("a"), F.col("least").alias("b"))
        star = hang(larger.where("a > b").distinct())
        edges, now = stored(pairs(star, ("b", "least"), ("a", "least")))
        if now == mark:
            break
        mark = now
    return pairs(edges, ("a", "b"), ("b", "b")).toDF("node", "component").distinct()
