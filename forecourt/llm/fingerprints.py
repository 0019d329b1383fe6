"""Compact fingerprints of texts whose likeness estimates how much they share.

One-permutation MinHash: each shingle (five consecutive words) is hashed once;
the hash's top bits choose one of 128 bins and the smallest hash in each bin is
its value.  An empty bin copies the first filled bin in an order of its own, the
same for every text, so that short texts stay comparable.  Of every value only
the low four bits are kept, one hexadecimal digit, and the likeness is corrected
for digits that agree by chance.

All of it is built-in column functions, so rows stay inside the JVM.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.text_arrays import WORD_BREAK

SHINGLE_WORDS = 5
BINS = 128
LOW_BITS = 4
_BIN_SHIFT = 57                         # the top seven bits of a hash name its bin
_BELOW_BIN = (1 << _BIN_SHIFT) - 1


def _numbers(values, kind: str = "int") -> Column:
    """A constant array of numbers."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


# The largest value of each bin stands for "empty", so that every bin occurs.
_EMPTY = [_signed((b << _BIN_SHIFT) | _BELOW_BIN) for b in range(BINS)]
# For each bin in turn, all bins in the order in which it looks for a filled one.
_ORDERS = [c for b in range(BINS) for c in random.Random(b).sample(range(BINS), BINS)]


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """``rows`` with the fingerprint of the column ``text`` as ``name``: 128
    hexadecimal digits, or an empty string for a text that is null or has no
    word.  A text of fewer than five words has one shingle, all its words."""
    size = SHINGLE_WORDS
    hashed = rows.withColumn("_words", F.transform(
        F.filter(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), lambda w: w != ""), lambda w: F.xxhash64(w)))
    words = F.col("_words")
    # Bins in the order of their smallest values: a sorted list puts each bin's minimum first.
    hashed = hashed.withColumn("_sorted", F.when(F.size(words) > 0, F.sort_array(F.concat(
        F.when(F.size(words) >= size, F.transform(
            F.slice(words, 1, F.greatest(F.lit(0), F.size(words) - (size - 1))),
            lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, size)])))
        .otherwise(F.array(F.xxhash64(words))), _numbers(_EMPTY, "bigint")))))
    bin_of = lambda h: F.shiftrightunsigned(h, _BIN_SHIFT)
    ordered = F.col("_sorted")
    hashed = hashed.withColumn("_bins", F.transform(
        F.filter(ordered, lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(ordered, i - 1)))),
        lambda h: F.when(h.bitwiseAND(F.lit(_BELOW_BIN)) != _BELOW_BIN, h)))
    bins = F.col("_bins")
    hashed = hashed.withColumn("_filled", F.size(F.filter(bins, lambda h: h.isNotNull())))

    def donor(b: Column, tries: Column) -> Column:
        """The value of the first filled bin among the first ``tries`` in bin ``b``'s order."""
        order = F.slice(_numbers(_ORDERS), b * BINS + 1, tries)
        return F.get(bins, F.get(F.filter(order, lambda c: F.get(bins, c).isNotNull()), 0))

    # A few tries nearly always suffice; the whole order settles the rest.  A copied
    # value is hashed with its new bin: else one chance agreement of two values
    # would count in every bin that copies them.
    few = F.least(F.lit(BINS), F.ceil(F.lit(3.0 * BINS) / F.col("_filled"))).cast("int")
    dense = F.transform(bins, lambda h, b: F.coalesce(
        h, F.xxhash64(F.coalesce(donor(b, few), donor(b, F.lit(BINS))), b)).bitwiseAND(F.lit((1 << LOW_BITS) - 1)))
    packed = F.array_join(F.transform(dense, lambda d: F.lower(F.hex(d))), "")
    return (hashed.withColumn(name, F.when(F.col("_filled") > 0, packed).otherwise(""))
            .drop("_words", "_sorted", "_bins", "_filled"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles (0 to 1) from two fingerprints.  Two
    texts without words are alike; one without words is like no other."""
    # Eight digits at a time: bits that differ are gathered in each digit's lowest bit.
    part = lambda x, k: F.conv(F.substring(x, 8 * k + 1, F.lit(8)), 16, 10).cast("bigint")
    apart = F.transform(F.sequence(F.lit(0), F.lit(BINS // 8 - 1)), lambda k: part(a, k).bitwiseXOR(part(b, k)))
    apart = F.transform(apart, lambda d: d.bitwiseOR(F.shiftright(d, 1)))
    apart = F.transform(apart, lambda d: F.bit_count(
        d.bitwiseOR(F.shiftright(d, 2)).bitwiseAND(F.lit(0x11111111))))
    other = F.aggregate(apart, F.lit(0), lambda total, d: total + d)
    chance = 1.0 / (1 << LOW_BITS)
    same = 1.0 - other / F.lit(float(BINS))
    return (F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0)
            .otherwise(F.greatest(F.lit(0.0), (same - chance) / (1.0 - chance))))


def with_next(rows: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """``rows`` in descending order of ``key``, each with columns of the row that
    follows it (``columns`` maps new names to old); after the last comes the first.

    There is no global sort in one task: the keys are cut into ranges at known
    keys, and the first row of each range is also sent to the range before it.
    Null keys come last; rows with equal keys are ordered by the columns asked for.
    """
    spark = rows.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx(
        key, [i / parts for i in range(1, parts + 1)], 20 * parts).alias("cuts")).first()["cuts"]
    cuts = sorted(set(cuts or []))
    width = max(1, int(len(cuts) ** 0.5))
    coarse, fine = cuts[width - 1::width], cuts
    # The number of cuts below the key, found in two short steps.
    jump = F.size(F.filter(_numbers(coarse, "bigint"), lambda c: c < F.col(key))) if coarse else F.lit(0)
    marked = rows.withColumn("_jump", jump * width)
    rest = F.size(F.filter(F.slice(_numbers(fine, "bigint"), F.col("_jump") + 1, width), lambda c: c < F.col(key)))
    marked = marked.withColumn("_range", F.when(F.col(key).isNull() | F.lit(not cuts), 0)
                               .otherwise(F.col("_jump") + rest)).drop("_jump")
    above = F.pmod(F.col("_range") + 1, F.lit(max(1, len(cuts)))).cast("int")
    first = F.array_contains(_numbers(cuts, "bigint"), F.col(key)) if cuts else F.lit(False)
    copies = F.when(first, F.array(F.struct(F.lit(False).alias("guest"), F.col("_range").alias("at")),
                                   F.struct(F.lit(True).alias("guest"), above.alias("at")))).otherwise(
        F.array(F.struct(F.lit(False).alias("guest"), F.col("_range").alias("at"))))
    order = Window.partitionBy("_at").orderBy(
        "_guest", F.col(key).desc_nulls_last(), *columns.values())
    return (marked.withColumn("_copy", F.explode(copies))
            .select(*rows.columns, F.col("_copy.guest").alias("_guest"), F.col("_copy.at").alias("_at"))
            .withColumns({new: F.lead(old).over(order) for new, old in columns.items()})
            .where("not _guest").drop("_guest", "_at"))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, to see how far an edit
    moves them.

    In the edited copy the last third of the characters gives way to the start of
    the next document (descending ``doc_id``).  Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and the likeness
    of the fingerprint to the edited copy's (``near_edited``) and to the next
    document's (``near_next``).  A null text counts as empty.
    """
    own = with_fingerprint(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "text", "fingerprint")
    pairs = with_next(own, "doc_id", {"_next": "text", "_next_fingerprint": "fingerprint"})
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    edited = (pairs.withColumn("_edited", F.concat(
        F.substring("text", F.lit(1), n - third), F.substring(F.coalesce("_next", F.lit("")), F.lit(1), third)))
        .select("doc_id", n.cast("long").alias("n_chars"), "fingerprint", "_next_fingerprint", "_edited"))
    edited = with_fingerprint(edited, "_edited", "edited_fingerprint")
    return edited.select(
        "doc_id", "n_chars", F.sha2("_edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.coalesce("_next_fingerprint", F.lit(""))).alias("near_next"))
