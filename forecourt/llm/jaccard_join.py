"""Link documents that share most of their word n-grams, and group what is linked.

Two documents link when the Jaccard likeness of their sets of distinct shingles
(n consecutive words) reaches a threshold.  The work has four steps.

1. *Copies.*  Documents with equal sets become one representative.
2. *Who can link.*  A set has most of its shingles in common with any set it links to.
   So a set with too many shingles that no other set has links with nothing.  A part of
   all shingles, chosen by hash, shows this for most sets, and all shingles for the rest.
   What remains are near copies and little else, so passages that many documents share
   do not chain the corpus together in the next step.
3. *Who can meet.*  A set is cut by hash into so many segments that two sets above
   the threshold must have several equal ones, so the smallest need no comparison.
   Only documents with a segment in common are candidates; the groups that they form
   are handled apart from each other.
4. *Signature trees.*  Inside a group, sets are bitmaps over the tokens that occur
   there at least twice.  A tree joins the bitmaps of documents of similar size by
   OR and keeps their range of sizes.  The tree is traversed against itself, and a
   pair of nodes is dropped when the overlap its bitmaps allow is too small for its
   sizes, or when all its documents are linked already.

A group too large for one task is split into blocks.  Each block is first compared
with one common block, which links most copies.  Documents that are still apart but
have a segment in common are then compared segment by segment, so no link is lost.
Counts of their shingles by hash show beforehand which of them differ too much to link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.config import scratch_path
from forecourt.llm.components import connected_components, write_lean
from forecourt.llm.text_arrays import GRAM_BASE, U64, Texts, chunks, grams, mix, spans, words_of
from forecourt.sources.writes import remove_own_folder

SHINGLE_WORDS = 5
MIN_PERCENT = 80

# Sets whose sizes are within this ratio are cut into the same number of segments.
CLASS_RATIO = 1.5
BLOCK_TOKENS = 400_000
FANOUT = 16
SPREAD = 64                 # tasks that share the rows of a large group
SLICES = 4                  # of all segments, searched one after the other
BINS = 256                  # counts by which sets are compared before their texts


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles (hashes, sorted) of each text, and where each text's begin.
    A text with fewer than ``size`` words has one shingle, all its words."""
    words = words_of(texts, lower=True)
    at, key = grams(words, size)
    doc = words.doc[at]
    n = np.diff(words.first)
    short = np.flatnonzero((n > 0) & (n < size))
    if len(short):
        doc = np.concatenate([doc, short])
        key = np.concatenate([key, spans(words.hash, GRAM_BASE, words.first[short], words.first[short + 1])])
    order = np.lexsort((key, doc))
    doc, key = doc[order], key[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])
    doc, key = doc[new], key[new]
    return key, np.searchsorted(doc, np.arange(len(texts) + 1))


def _segments(key: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Owner and signature of all segments, of which a set shares some with any set it links to."""
    size = np.diff(first)
    owners, signatures = [], []
    own = np.ceil(np.log(np.maximum(size, 1)) / np.log(CLASS_RATIO) - 1e-9).astype(np.int64)
    for up in range(1 + int(np.ceil(np.log(100 / percent) / np.log(CLASS_RATIO)))):
        # The class of the larger set counts; the smaller one also looks into classes above.
        largest = np.floor(CLASS_RATIO ** (own + up) + 1e-6)
        smallest = np.floor(CLASS_RATIO ** (own + up - 1) + 1e-6) + 1
        take = (size > 0) & ((up == 0) | (100 * size >= percent * smallest))
        differ = np.floor((100 - percent) * 2 * largest / (100 + percent) + 1e-9).astype(np.int64)
        many = np.where(differ == 0, 1, differ + 2 + differ // 3)
        doc = np.repeat(np.arange(len(size)), np.where(take, size, 0))
        mine = key[np.repeat(take, size)]
        if not len(mine):
            continue
        part = ((mine >> U64(32)) * many[doc].astype(U64) >> U64(32)).astype(np.int64)
        start = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | (doc[1:] != doc[:-1])])
        total, length = np.add.reduceat(mix(mine), start), np.diff(start, append=len(mine))
        doc, part = doc[start], part[start]
        place = ((own + up)[doc] << 32 | part).astype(U64)
        filled = np.bincount(doc, minlength=len(size))
        signature = mix(total + mix(place))
        # Linked sets have ``many - differ`` equal segments or more.  In an order that both share, the first
        # of these is among the first ``differ + 1`` of each.  Long segments lead: few other sets have them.
        order = np.lexsort((signature, -length, doc))
        order = order[np.arange(len(doc)) - (np.cumsum(filled) - filled)[doc] <= differ[doc]]
        owners.append(doc[order])
        signatures.append(signature[order])
        # If so many segments are empty that only empty ones might agree, those count too.
        for d in np.flatnonzero(take & (many - filled >= many - differ)):
            empty = np.setdiff1d(np.arange(many[d]), part[doc == d])
            owners.append(np.full(len(empty), d))
            signatures.append(mix(mix(((own[d] + up) << 32 | empty).astype(U64))))
    if not owners:
        return np.zeros(0, np.int64), np.zeros(0, U64)
    owner, signature = np.concatenate(owners), np.concatenate(signatures)
    order = np.argsort(owner, kind="stable")
    return owner[order], signature[order]


class _Forest:
    """Which documents are linked so far."""

    def __init__(self, groups: np.ndarray):
        self.root = np.unique(groups, return_inverse=True)[1]

    def join(self, a: int, b: int) -> bool:
        x, y = self.root[a], self.root[b]
        if x != y:
            self.root[self.root == y] = x
        return x != y


def tree_links(sets: list[np.ndarray], known: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all documents linked directly or not, from a traversal of
    their signature tree.  ``known`` has equal values for documents linked before."""
    size = np.array([len(s) for s in sets])
    order = np.argsort(size, kind="stable")
    size, forest = size[order], _Forest(known[order])
    token = np.concatenate([sets[i] for i in order])
    _, token, often = np.unique(token, return_inverse=True, return_counts=True)
    bit = np.cumsum(often > 1) - 1
    doc = np.repeat(np.arange(len(sets)), size)[often[token] > 1]
    token = bit[token[often[token] > 1]]
    bits = np.zeros((len(sets), (int(bit[-1]) >> 6) + 1 if len(bit) and bit[-1] >= 0 else 1), U64)
    np.bitwise_or.at(bits, (doc, token >> 6), U64(1) << (token & 63).astype(U64))

    levels = [(bits, size, size)]                   # from documents up to the root
    while len(levels[-1][1]) > 1:
        below, low, high = levels[-1]
        start = np.arange(0, len(low), FANOUT)
        levels.append((np.bitwise_or.reduceat(below, start), np.minimum.reduceat(low, start),
                       np.maximum.reduceat(high, start)))
    found = []
    todo = [(len(levels) - 1, 0, 0)]
    while todo:
        depth, a, b = todo.pop()
        width = FANOUT ** depth
        reach = forest.root[a * width:(a + 1) * width], forest.root[b * width:(b + 1) * width]
        if depth and (reach[0] == reach[0][0]).all() and (reach[1] == reach[0][0]).all():
            continue
        if not depth:
            if a != b and forest.join(a, b):
                found.append((int(order[a]), int(order[b])))
            continue
        below, low, high = levels[depth - 1]
        left = np.arange(a * FANOUT, min((a + 1) * FANOUT, len(low)))
        right = np.arange(b * FANOUT, min((b + 1) * FANOUT, len(low)))
        overlap = np.array([np.bitwise_count(below[i] & below[right]).sum(1, dtype=np.int64) for i in left])
        least = low[left][:, None] + low[right][None, :]
        # Overlap o links sizes x and y if 100 o >= percent (x + y - o).
        may = ((100 + percent) * overlap >= percent * least) & (
            100 * high[left][:, None] >= percent * low[right][None, :]) & (
            100 * high[right][None, :] >= percent * low[left][:, None])
        if a == b:
            may &= left[:, None] <= right[None, :]
        todo.extend((depth - 1, int(left[i]), int(right[j])) for i, j in np.argwhere(may))
    return found


def bin_counts(key: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many shingles of each set have each remainder modulo ``BINS``, up to 255."""
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    counts = np.bincount(doc * BINS + (key % U64(BINS)).astype(np.int64), minlength=(len(first) - 1) * BINS)
    return np.minimum(counts, 255).astype(np.uint8).reshape(-1, BINS)


def may_link(counts: np.ndarray, size: np.ndarray, known: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may link to one with another value of ``known``.  Two sets differ in at
    least as many shingles as their counts do, so a set that links is never left out."""
    order = np.argsort(size, kind="stable")
    counts, size, known = counts[order], size[order], known[order]
    end = np.searchsorted(percent * size, 100 * size, "right")
    may = np.zeros(len(size), bool)
    for i in range(len(size)):
        others = i + 1 + np.flatnonzero(known[i + 1:end[i]] != known[i])
        if len(others):
            there = counts[others]
            differ = (np.maximum(there, counts[i]) - np.minimum(there, counts[i])).sum(1, dtype=np.int64)
            near = others[(100 + percent) * differ <= (100 - percent) * (size[i] + size[others])]
            may[near] = True
            may[i] |= len(near) > 0
    found = np.zeros(len(size), bool)
    found[order] = may
    return found


def similar_groups(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id among the
    documents that links lead to, for every document.

    Words are compared with A-Z in lower case.  A text that is null or has no word
    has an empty set and links with nothing, not even its like.  Rows without an id
    stay alone.

    Every shingle and segment that a link may need is compared, so no link is lost.  Segments
    are searched in ``SLICES`` parts, one after the other.  The shuffle files of each step and the
    tables of shingles, segments and texts are removed as soon as they have served.
    """
    spark = docs.sparkSession
    # Of a set without partners, half as many shingles again as may differ are enough to show it.
    reach = U64(min((1 << 64) - 1, (1 << 64) * 3 * (100 - percent) // 200))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            key, first = shingle_sets(texts, size)
            some = np.concatenate([[0], np.cumsum(key <= reach)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(first)), _sums(key, first), _sums(key ^ U64(GRAM_BASE), first),
                 _lists(key[key <= reach], some[first])],
                ["doc_id", "n_shingles", "set_a", "set_b", "shingles"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            key, first = shingle_sets(texts, size)
            owner, signature = _segments(key, first, percent)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.diff(first)), _sums(key, first), _lists(key, first),
                 _lists(signature, np.searchsorted(owner, np.arange(len(texts) + 1)))],
                ["doc_id", "text", "n_shingles", "set_a", "shingles", "segments"])

    signed_path, path = scratch_path(spark, "shingles"), scratch_path(spark, "sets")
    docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_a long, set_b long, shingles array<long>").write.parquet(signed_path)
    signed = spark.read.parquet(signed_path)
    signed.drop("shingles").write.parquet(path)
    sets = spark.read.parquet(path)
    copies = ["n_shingles", "set_a", "set_b"]

    has_set = "n_shingles > 0 and doc_id is not null"
    filled = sets.where(has_set)
    one = filled.groupBy(*copies).agg(F.min("doc_id").alias("rep"))
    path = scratch_path(spark, "perhaps")
    write_lean(_with_partners(one, signed.where(has_set), percent).select(F.col("rep").alias("doc_id")).distinct(), path)
    remove_own_folder(spark, signed_path)
    # These grow with the corpus, so they are never broadcast.
    cut_path, close_path = scratch_path(spark, "segments"), scratch_path(spark, "close")
    write_lean(docs.select("doc_id", "text").join(spark.read.parquet(path).hint("merge"), "doc_id", "left_semi").mapInArrow(
        cut, "doc_id long, text string, n_shingles long, set_a long, shingles array<long>, segments array<long>"), cut_path)
    rows = spark.read.parquet(cut_path)
    write_lean(_with_partners(rows.drop("shingles"), rows, percent).select("doc_id", "text", "n_shingles", "segments"),
               close_path)
    remove_own_folder(spark, cut_path)
    close = spark.read.parquet(close_path)

    path = scratch_path(spark, "near")
    for part in range(SLICES):
        parts = close.select(F.col("doc_id").alias("rep"), F.explode(_slice("segments", part)).alias("segment"))
        shared = parts.groupBy("segment").agg(F.min("rep").alias("hub"), F.max("rep").alias("other")).where("hub < other")
        write_lean(parts.join(shared.select("segment", "hub"), "segment").where("rep <> hub").select(
            F.col("rep").alias("a"), F.col("hub").alias("b")).distinct(), f"{path}/part={part}")
    near = spark.read.parquet(path).select("a", "b")
    groups = connected_components(near).select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
    members = groups.join(close.select("doc_id", F.col("n_shingles").alias("n")).dropDuplicates(["doc_id"]), "doc_id")
    linked = _link_groups(close, members, size, percent)
    remove_own_folder(spark, close_path)

    reps = one.select(*copies, "rep").join(
        linked.select(F.col("node").alias("rep"), "component"), "rep", "left").select(
        *copies, F.coalesce("component", "rep").alias("component_id"))
    return (filled.select("doc_id", *copies).join(reps, copies).select("doc_id", "n_shingles", "component_id")
            .unionByName(sets.where("n_shingles = 0 or doc_id is null").select(
                "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))


def _sums(key: np.ndarray, first: np.ndarray) -> pa.Array:
    """A hash of each set, whatever the order of its shingles."""
    total = np.concatenate([np.zeros(1, U64), np.cumsum(mix(key), dtype=U64)])
    return pa.array((total[first[1:]] - total[first[:-1]]).view(np.int64))


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(first.astype(np.int32), pa.array(values.view(np.int64)))


def _with_partners(sets: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """The ``sets`` that may link to another one.  ``rows`` have the ``shingles`` of all sets,
    or those in a range of hashes.

    Two linked sets share at least ``percent`` of each, so a set may have no more than the
    rest of its shingles for itself.
    """
    alone = (rows.select("set_a", F.explode("shingles").alias("shingle")).groupBy("shingle")
             .agg(F.min("set_a").alias("set_a"), F.max("set_a").alias("other")).where("set_a = other")
             .groupBy("set_a").agg(F.count("*").alias("alone")))
    return sets.join(alone, "set_a", "left").where(
        100 * F.coalesce("alone", F.lit(0)) <= (100 - percent) * F.col("n_shingles")).drop("alone")


def _with_group(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Put the columns of ``table``, a row for each large group, beside the rows of
    that group.  The rows of one group are spread over ``SPREAD`` tasks."""
    spread = table.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return (rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int"))
            .join(spread, ["group", "salt"], "left").drop("salt"))


def _slice(segments: str, number: int) -> Column:
    """The segments of an array that belong to one of the ``SLICES`` parts of all."""
    return F.filter(segments, lambda s: F.pmod(s, F.lit(SLICES)) == number)


def _meetings(met: DataFrame, packs: int) -> DataFrame:
    """Tasks (``pack``, ``low``, ``high``) in which all documents meet that share a segment
    but are not ``known`` to be linked."""
    mixed = (met.groupBy("segment").agg(F.min("known").alias("low"), F.max("known").alias("high"), F.sum("n").alias("n"),
                                        F.count("*").alias("docs"), F.bit_xor(F.xxhash64("doc_id")).alias("which"))
             .where("low < high").groupBy("docs", "n", "which").agg(F.min("segment").alias("segment"))
             .select("segment", F.ceil(F.col("n") / BLOCK_TOKENS).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), "parts").cast("int")
    pack = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("segment"), F.lit(packs))).otherwise(F.col("segment"))
    return (met.select("doc_id", "known", "segment").join(mixed, "segment").withColumn("part", part)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("doc_id", "known", pack.alias("pack"), F.least("part", "other").alias("low"),
                    F.greatest("part", "other").alias("high")).distinct())


def _link_groups(docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Components of the real links (``node``, ``component``) inside groups of candidates,
    given as ``doc_id``, ``group`` and the size ``n`` of the document's set."""
    spark = docs.sparkSession

    def resign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            key, first = shingle_sets(texts, size)
            owner, signature = _segments(key, first, percent)
            large = batch.column("blocks").to_numpy() > 1               # only large groups meet by segment again
            owner, signature = (a[large[owner]] for a in (owner, signature))
            counts = [c.tobytes() if again else None for c, again in zip(bin_counts(key, first), large)]
            starts = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("text", "doc_id", "group", "blocks", "block")), pa.array(np.diff(first)),
                 pa.array(counts, pa.binary()), pa.ListArray.from_arrays(starts, pa.array(signature.view(np.int64)))],
                ["text", "doc_id", "group", "blocks", "block", "n", "counts", "segments"])

    # Blocks are dealt before the texts come in, so only ids and sizes move for it.
    blocks = F.ceil(F.sum("n") / BLOCK_TOKENS).cast("int")
    large = members.groupBy("group").agg(blocks.alias("blocks")).where("blocks > 1")
    members = _with_group(members, large).withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn(
        "block", F.pmod(F.xxhash64("doc_id", F.lit(2)), "blocks").cast("int"))
    path = scratch_path(spark, "candidates")
    # The candidates grow with the corpus, so they are never broadcast.  They keep their texts,
    # which take less room than the hashes of their shingles.
    write_lean(
        docs.select("doc_id", "text").join(members.hint("merge"), "doc_id").dropDuplicates(["doc_id"])
        .select("text", "doc_id", "group", "blocks", "block")
        .mapInArrow(resign, "text string, doc_id long, group long, blocks int, block int, n long, counts binary, "
                            "segments array<long>"),
        path)
    rows = spark.read.parquet(path)

    def compare(table: pa.Table) -> pa.Table:
        doc, known = (table.column(c).to_numpy() for c in ("doc_id", "known"))
        sets = []
        for _, texts in chunks(table.to_batches()):
            key, first = shingle_sets(texts, size)
            sets += [key[a:b] for a, b in zip(first, first[1:])]
        pairs = tree_links(sets, known, percent)
        return pa.table({"a": pa.array([doc[a] for a, _ in pairs], pa.int64()),
                         "b": pa.array([doc[b] for _, b in pairs], pa.int64())})

    def near_enough(table: pa.Table) -> pa.Table:
        counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.uint8).reshape(-1, BINS)
        may = may_link(counts, table.column("n").to_numpy(), table.column("known").to_numpy(), percent)
        return table.drop_columns(["n", "counts"]).filter(pa.array(may))

    # First every block by itself and with block 0 of its group.
    everywhere = F.when(F.col("block") == 0, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    first = (rows.select("group", F.explode(everywhere).alias("task"), "doc_id", F.col("doc_id").alias("known"), "text")
             .groupBy("group", "task").applyInArrow(compare, "a long, b long"))
    found_path = scratch_path(spark, "found")
    write_lean(first, found_path)
    links = spark.read.parquet(found_path)
    split = rows.where("blocks > 1")
    if split.isEmpty():
        remove_own_folder(spark, path)
        return connected_components(links)

    # Then documents of a large group meet again where different components share a
    # segment.  Segments with the same documents count once.  Who meets is stored before the
    # texts come in, so the shuffle files of both steps never lie side by side.
    found = connected_components(links).select(F.col("node").alias("doc_id"), "component")
    # Small segments are compared many at once: a document has several mixed ones.
    packs = 1 + 16 * split.agg(F.sum("n")).first()[0] // BLOCK_TOKENS // SLICES
    rest_path = scratch_path(spark, "rest")
    for slice_ in range(SLICES):
        met = (split.select("doc_id", "n", _slice("segments", slice_).alias("segments")).join(found, "doc_id", "left")
               .select("doc_id", "n", F.coalesce("component", "doc_id").alias("known"), F.explode("segments").alias("segment")))
        tasks_path = scratch_path(spark, "meetings")
        write_lean(_meetings(met, packs).join(split.select("doc_id", "n", "counts"), "doc_id").groupBy("pack", "low", "high")
                   .applyInArrow(near_enough, "doc_id long, known long, pack long, low int, high int"), tasks_path)
        tasks = spark.read.parquet(tasks_path).join(split.select("doc_id", "text"), "doc_id")
        write_lean(tasks.groupBy("pack", "low", "high").applyInArrow(compare, "a long, b long"), f"{rest_path}/part={slice_}")
        remove_own_folder(spark, tasks_path)
    rest = spark.read.schema("a long, b long").parquet(*[f"{rest_path}/part={n}" for n in range(SLICES)])
    linked = connected_components(links.unionByName(rest))      # stored, so the candidates have served
    remove_own_folder(spark, path)
    return linked
