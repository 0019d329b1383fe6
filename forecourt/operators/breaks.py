"""Breaks in a station's history: days on which its revenue changed level, and stretches
in which one of its feeds was silent although it usually sells then.

Scale: sales are added up per station and day, or per feed and hour, before any window, so
a busy station costs one task a few thousand short rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.calendar import ntz
from forecourt.operators.staging import distinct_sales

MIN_MISSED_SALES = 8


def revenue_shifts(combined: DataFrame, stations: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per station, the day that splits ``start``..``end`` into two parts whose days differ
    least from the mean of their part, with both means and the share of the variation that
    they explain.

    ``combined`` has ``total_revenue`` per ``station_id`` and ``sale_date``; a day without a
    row counts as 0.  Of equally good days the earliest wins.  A station with the same
    revenue on all days gives no row.

    The best split follows from running sums, which are whole cents, so ties are exact.
    """
    keys = ["station_id", "sale_date"]
    days = stations.select("station_id").distinct().withColumn("sale_date", F.explode(F.sequence(F.lit(start), F.lit(end))))
    sold = combined.where(F.col("sale_date").between(start, end)).select(*keys, (F.col("total_revenue") * 100).alias("cents"))
    station = Window.partitionBy("station_id")
    earlier = station.orderBy("sale_date").rowsBetween(Window.unboundedPreceding, -1)
    cents, whole = F.coalesce("cents", F.lit(0)).cast("decimal(16,0)"), "decimal(18,0)"
    sums = (days.join(sold, keys, "left").withColumn("cents", cents)
            .select(*keys, F.count(F.lit(1)).over(earlier).alias("n"), F.sum("cents").over(earlier).cast(whole).alias("before"),
                    F.count(F.lit(1)).over(station).alias("n_all"), F.sum("cents").over(station).cast(whole).alias("all"),
                    F.var_pop(F.col("cents").cast("double")).over(station).alias("variance"))
            .where("n > 0 AND variance > 0"))
    rest = F.col("n_all") - F.col("n")
    # How far the parts' means lie apart, times both sizes.
    gap = (F.col("all") * F.col("n").cast("decimal(9,0)") - F.col("before") * F.col("n_all").cast("decimal(9,0)")).cast(whole)
    scored = sums.withColumn("gain", gap * gap / (F.col("n") * rest).cast("decimal(12,0)"))
    best = scored.groupBy("station_id").agg(F.max_by(
        F.struct("sale_date", "n", "before", "n_all", "all", "variance", "gain"),
        F.struct("gain", F.datediff(F.lit(end), "sale_date"))).alias("b")).select("station_id", "b.*")
    mean = lambda total, n: total.cast("double") / n / 100
    return best.select(
        "station_id", F.col("sale_date").alias("shift_date"), mean(F.col("before"), F.col("n")).alias("mean_before"),
        mean(F.col("all") - F.col("before"), rest).alias("mean_after"),
        F.least(F.lit(1.0), F.col("gain").cast("double") / (F.col("n_all") * F.col("n_all") * F.col("variance"))).alias("explained"))


def feed_outages(fuel: DataFrame, store: DataFrame, start: dt.date, end: dt.date,
                 min_missed: float = MIN_MISSED_SALES) -> DataFrame:
    """Runs of clock hours from ``start`` to ``end`` without a sale of a station's pump or shop
    feed, in which it usually makes ``min_missed`` sales or more.

    What is usual is the feed's mean number of sales at the same hour of the day.  Refunds
    are sales here, repeated deliveries count once, and stations need not be known.

    Only hours with sales are looked at: the silences lie between them.
    """
    days = (end - start).days + 1
    feed = ["source", "station_id"]
    first, after = ntz(start), ntz(end + dt.timedelta(days=1))
    hour_of = F.floor(F.timestamp_diff("MINUTE", first, F.date_trunc("hour", "transaction_date").cast("timestamp_ntz")) / 60)

    def sales(rows: DataFrame, source: str) -> DataFrame:
        inside = rows.where((F.col("transaction_date") >= first) & (F.col("transaction_date") < after)
                            & F.col("station_id").isNotNull())
        return distinct_sales(inside.select("sale_id", "station_id", "transaction_date")).select(
            F.lit(source).alias("source"), "station_id", hour_of.cast("int").alias("hour"))

    busy = sales(fuel, "fuel_sales").unionByName(sales(store, "store_sales")).groupBy(*feed, "hour").agg(
        F.count(F.lit(1)).alias("sales"))
    # Sales before each hour of the day, over the whole period; the last is their total.
    usual = busy.groupBy(*feed).agg(F.array(*[
        F.sum(F.when(F.col("hour") % 24 < h, F.col("sales")).otherwise(0)) for h in range(25)]).alias("upto"))
    order = Window.partitionBy(*feed).orderBy("hour")
    before = F.coalesce(F.lag("hour").over(order) + 1, F.lit(0))
    last = F.lead("hour").over(order).isNull()
    gap = lambda a, b: F.struct(a.alias("from"), b.alias("until"))
    silent = (busy.select(*feed, F.array(gap(before, F.col("hour")), F.when(last, gap(F.col("hour") + 1, F.lit(24 * days)))).alias("gaps"))
              .select(*feed, F.explode("gaps").alias("gap")).where("gap.from < gap.until").select(*feed, "gap.*"))
    passed = lambda hour: F.floor(hour / 24) * F.get("upto", F.lit(24)) + F.get("upto", hour % 24)
    missed = (passed(F.col("until")) - passed(F.col("from"))).cast("double") / days
    at = lambda hour: first + F.make_dt_interval(hours=hour)
    return (silent.join(usual, feed).withColumn("missed_sales", missed).where(F.col("missed_sales") >= min_missed)
            .select(*feed, at(F.col("from")).alias("silent_from"), at(F.col("until")).alias("silent_until"),
                    (F.col("until") - F.col("from")).cast("int").alias("hours"), "missed_sales"))
