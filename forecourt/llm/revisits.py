"""Turn "not modified" web captures into full ones.

A crawler that asks for a page it knows may get status 304 and no body.  Such a
revisit stands for the latest earlier full response of the same page: this
module finds it, checks that the validators (ETag, Last-Modified) agree, and
merges the headers that a 304 answer may update into the stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A 304 answer describes no body of its own, so headers about the body stay.
BODY_HEADERS = ["content-encoding", "content-length", "content-range", "content-type", "transfer-encoding"]
TRACKING = r"^(utm_[a-z]+|ref|fbclid|gclid|sessionid)(=|$)"


def canonical_url(url: Column) -> Column:
    """One spelling for the addresses of a page: no scheme, ``www.``, default
    port, fragment, tracking parameter or final slash; host in lower case and
    parameters sorted.  Null stays null."""
    bare = F.regexp_replace(F.trim(url), r"(?i)^https?://|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), "/+$", "")
    given = F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")
    query = F.array_join(F.array_sort(F.filter(
        given, lambda p: (p != "") & ~F.lower(p).rlike(TRACKING))), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _same_validators(mine: Column, stored: Column) -> Column:
    """An ETag decides if both have one (a weak mark is ignored), else
    Last-Modified does; without a common validator nothing contradicts."""
    tag = lambda h: F.regexp_replace(h["etag"], "^W/", "")
    return F.coalesce(tag(mine) == tag(stored), mine["last-modified"] == stored["last-modified"], F.lit(True))


def resolve_revisits(records: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """One row for each revisit in ``records``, a table of captures with
    ``record_id``, ``url``, ``captured_at`` (timestamp), ``status``, ``headers``
    (map with lower-case names) and ``body``.

    Returns ``record_id``, ``url``, ``captured_at``, ``outcome``
    (``resolved``, ``validators_differ``, or ``no_earlier_response``, also for a null
    address or time), ``source_id`` (the full response used), ``headers`` and
    ``body``; the last three are null unless resolved.  Of full responses at the
    same moment the one with the largest ``record_id`` counts, and it must be
    earlier than the revisit.

    A page visited very often is handled in slices of time: the latest response
    is sought in the revisit's own slice, and otherwise carried over from the
    last slice that has one.  Bodies join at the end and are not sorted.
    """
    micros = F.unix_micros(F.col("captured_at").cast("timestamp"))
    slim = records.where(F.col("status").isin(200, 304)).select(
        "record_id", "url", "captured_at", "status", "headers", canonical_url(F.col("url")).alias("_page"),
        micros.alias("_at"), F.floor(micros / F.lit(slice_seconds * 1_000_000)).alias("_slice"))
    known = slim.where(F.col("_page").isNotNull() & F.col("captured_at").isNotNull())
    newest = F.max_by(F.struct(F.col("record_id").alias("id"), "headers"),
                      F.when(F.col("status") == 200, F.struct("_at", "record_id")))

    slices = known.groupBy("_page", "_slice").agg(newest.alias("_newest"))
    earlier = Window.partitionBy("_page").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("_page", "_slice", F.last("_newest", ignorenulls=True).over(earlier).alias("_carried"))

    # A range up to one microsecond earlier leaves out responses of the same moment.
    within = Window.partitionBy("_page", "_slice").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    found = (known.withColumn("_latest", newest.over(within)).where("status = 304")
             .join(carried, ["_page", "_slice"], "left")
             .withColumn("_source", F.coalesce("_latest", "_carried"))
             .withColumns({"source_id": F.col("_source.id"), "_headers": F.col("_source.headers")}))

    same = _same_validators(F.col("headers"), F.col("_headers"))
    outcome = (F.when(F.col("source_id").isNull(), "no_earlier_response")
               .when(same, "resolved").otherwise("validators_differ"))
    mine = F.map_filter(F.coalesce("headers", F.create_map().cast("map<string,string>")),
                        lambda k, v: ~k.isin(BODY_HEADERS))
    old = F.map_filter(F.coalesce("_headers", F.create_map().cast("map<string,string>")),
                       lambda k, v: ~F.map_contains_key(mine, k))
    resolved = found.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "outcome",
        F.when(F.col("outcome") == "resolved", F.col("source_id")).alias("source_id"),
        F.when(F.col("outcome") == "resolved", F.map_concat(old, mine)).alias("headers"))
    lost = slim.where((F.col("status") == 304) & (F.col("_page").isNull() | F.col("captured_at").isNull())).select(
        "record_id", "url", "captured_at", F.lit("no_earlier_response").alias("outcome"),
        F.lit(None).cast(resolved.schema["source_id"].dataType).alias("source_id"),
        F.lit(None).cast("map<string,string>").alias("headers"))
    bodies = records.where("status = 200").groupBy(F.col("record_id").alias("_id")).agg(F.first("body").alias("body"))
    return (resolved.unionByName(lost).join(bodies, F.col("source_id") == F.col("_id"), "left").drop("_id"))
