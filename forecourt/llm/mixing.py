"""Mix a corpus to target weights over a tree of groups (domain, language, source).

The token budget flows down the tree.  At each node it is split among the
children by weight; a child that has too few tokens gets all it has, and its
siblings share the shortage by their weights.  Only what a whole family cannot
supply reaches the siblings of its parent, and so on up.  Each leaf then reads
its documents in seeded epochs, every epoch in a new random order, and keeps
the longest prefix of whole documents that fits its budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.config import checkpoint_root, scratch_path

# A leaf's order is cut into so many slices, so that the running total of even
# the largest leaf is taken over slices first and inside one slice afterwards.
SLICES = 4096
SEPARATOR = "\x1f"


def _weight(path: Column, weights: Mapping[tuple[str, ...], float]) -> Column:
    """The weight given for a path of names; 1 for a path that is not listed."""
    if not weights:
        return F.lit(1.0)
    table = F.create_map(*[F.lit(x) for k, w in weights.items() for x in (SEPARATOR.join(k), float(w))])
    return F.coalesce(F.element_at(table, path), F.lit(1.0))


def split_budget(leaves: DataFrame, levels: Sequence[str], supply: str,
                 weights: Mapping[tuple[str, ...], float], total: Column) -> DataFrame:
    """``leaves`` (one row for each leaf, with its names in ``levels`` and its
    ``supply`` of tokens) with the column ``budget``.

    A leaf with weight 0 anywhere on its path gets nothing and is left out, so that its
    tokens don't count as its parents' supply.  ``total`` is a column that has the same
    value on every row.
    """
    checkpoint_root(leaves.sparkSession)
    nodes = leaves.withColumn("budget", total.cast("double"))
    for depth in range(1, len(levels) + 1):
        nodes = nodes.where(_weight(F.concat_ws(SEPARATOR, *levels[:depth]), weights) > 0)
    for depth in range(1, len(levels) + 1):
        parent, own = list(levels[:depth - 1]), list(levels[:depth])
        children = (nodes.groupBy(*own).agg(F.sum(supply).cast("double").alias("_has"),
                                            F.first("budget").alias("_budget"))
                    .withColumn("_weight", _weight(F.concat_ws(SEPARATOR, *own), weights)))
        family = Window.partitionBy(*(parent or [F.lit(0)]))
        by_fill = family.orderBy(F.col("_has") / F.col("_weight"), *own).rowsBetween(
            Window.unboundedPreceding, -1)
        # A child is exhausted if the budget still suffices once every sibling
        # has got as much for its weight as this child can give.
        before, lighter = (F.coalesce(F.sum(c).over(by_fill), F.lit(0.0)) for c in ("_has", "_weight"))
        level = F.col("_has") / F.col("_weight")
        children = (children.withColumn("_all", F.sum("_weight").over(family))
                    .withColumn("_spent", before + level * (F.col("_all") - lighter) <= F.col("_budget"))
                    .withColumn("_left", F.col("_budget") - F.sum(
                        F.when(F.col("_spent"), F.col("_has")).otherwise(0.0)).over(family))
                    .withColumn("_open", F.sum(
                        F.when(F.col("_spent"), 0.0).otherwise(F.col("_weight"))).over(family))
                    .select(*own, F.when(F.col("_spent"), F.col("_has")).otherwise(
                        F.greatest(F.lit(0.0), F.col("_left")) * F.col("_weight") / F.col("_open")).alias("budget")))
        # A node stands on both sides of the join, so without a cut each level doubles the plan.
        nodes = nodes.drop("budget").join(children, own).checkpoint()
    return nodes


def mix_sources(docs: DataFrame, levels: Mapping[str, Column], tokens: Column,
                weights: Mapping[tuple[str, ...], float], share: float = 1.0,
                max_epochs: int = 2, seed: int = 0) -> DataFrame:
    """The documents of the mix: the columns of ``docs`` and ``epoch`` (1 for
    the first reading; a document read twice comes twice).

    ``levels`` names the tree's levels from the top and says how to find each
    document's group; a null name counts as the empty name.  ``weights`` maps
    paths such as ``("crawl", "en")`` to weights among siblings.  The mix aims
    at ``share`` times the tokens of ``docs``; a column ``epoch`` of ``docs`` is replaced; a leaf is read ``max_epochs``
    times at most, so it may come out smaller.  Documents without tokens cost
    nothing and follow their place in the order.  Rows equal in id and text
    stay together.  An empty table gives an empty mix.
    """
    spark = docs.sparkSession
    keys = [f"_{name}" for name in levels]
    named = {k: F.coalesce(c.cast("string"), F.lit("")) for k, c in zip(keys, levels.values())}
    row = F.xxhash64("doc_id", "text").alias("_row")
    # The documents' own columns stay in a struct, where no name clashes with those used here.
    marked = docs.select(*[c.alias(k) for k, c in named.items()], row,
                         F.struct(*[c for c in docs.columns if c != "epoch"]).alias("_document"))

    # Counted once, and kept without the texts for the steps that follow.
    path = scratch_path(spark, "mix-counts")
    docs.select(*[c.alias(k) for k, c in named.items()], row,
                F.coalesce(tokens.cast("long"), F.lit(0)).alias("_tokens")).write.parquet(path)
    counts = spark.read.parquet(path)

    leaves = counts.groupBy(*keys).agg(F.sum("_tokens").alias("_size"))
    whole = leaves.agg(F.sum("_size").alias("_whole"))
    leaves = leaves.withColumn("_supply", F.col("_size") * max_epochs).join(whole)
    budgets = split_budget(leaves, keys, "_supply", weights, F.col("_whole") * F.lit(float(share)))
    rounds = F.when(F.col("_size") > 0, F.floor(F.col("budget") / F.col("_size") + 1e-9)).otherwise(F.lit(1))
    path = scratch_path(spark, "mix-budgets")
    (budgets.select(*keys, rounds.cast("long").alias("_rounds"),
                    (F.col("budget") - rounds * F.col("_size")).alias("_rest")).write.parquet(path))
    budgets = spark.read.parquet(path)

    # The last, partial epoch: find where in its order the budget ends.
    order = F.xxhash64("_row", F.lit(seed), "_rounds")
    slices = F.shiftrightunsigned(order, 52).cast("int")
    placed = (counts.join(budgets.where("_rest > 0"), keys)
              .select(*keys, "_tokens", "_rest", order.alias("_order"), slices.alias("_slice")))
    running = Window.partitionBy(*keys).orderBy("_slice")
    edge = (placed.groupBy(*keys, "_slice").agg(F.sum("_tokens").alias("_in"), F.first("_rest").alias("_rest"))
            .withColumn("_upto", F.sum("_in").over(running))
            .where("_upto > _rest and _upto - _in <= _rest")
            .select(*keys, "_slice", (F.col("_upto") - F.col("_in")).alias("_before")))
    inside = Window.partitionBy(*keys).orderBy("_order")
    stop = (placed.join(edge, [*keys, "_slice"])
            .withColumn("_upto", F.col("_before") + F.sum("_tokens").over(inside))
            .groupBy(*keys).agg(F.min("_slice").alias("_last"),
                                F.max(F.when(F.col("_upto") <= F.col("_rest"), F.col("_order"))).alias("_stop")))
    path = scratch_path(spark, "mix-stops")
    budgets.join(stop, keys, "left").write.parquet(path)
    plan = spark.read.parquet(path)

    partial = (F.col("_rest") > 0) & (
        F.col("_last").isNull() | (slices < F.col("_last"))
        | ((slices == F.col("_last")) & (order <= F.col("_stop"))))
    times = F.col("_rounds") + F.when(partial, 1).otherwise(0)
    return (marked.join(plan, keys).withColumn("_times", times.cast("int")).where("_times > 0")
            .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("_times"))))
            .select("_document.*", "epoch"))
