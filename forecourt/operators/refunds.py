"""Pair refunds with the sales they take back, to tell real refunds from faulty negative sales.

Scale: only sales that have the station, product and amount of some refund are looked at,
and repeated deliveries are removed after that.  The matching itself is two windows over
such small groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.text import clean_code, strip_spaces
from forecourt.operators.staging import distinct_sales

GROUP = ["station_id", "product", "amount"]


def _matches(sales: DataFrame, source: str) -> DataFrame:
    """Refunds of one kind of sales, which have a ``product``, with their matches.

    In order of time, sales pile up and a refund takes the topmost.  The height of the pile
    is a running sum.  A refund that lowers it from some height takes the sale that last
    raised it to there; if a refund was the last to pass, or nothing, no sale is left.
    """
    rows = sales.select("sale_id", "station_id", "product", "transaction_date", "total_amount",
                        F.abs("total_amount").alias("amount"))
    refunds = rows.where("total_amount < 0")
    fits = "station_id IS NOT NULL AND product IS NOT NULL AND transaction_date IS NOT NULL"
    wanted = refunds.where(fits).select(*GROUP).distinct()
    sold = rows.where("total_amount > 0").where(fits).join(wanted, GROUP, "left_semi")
    step = F.signum("total_amount").cast("int")
    # A sale of the same moment is not earlier, so refunds come first.
    order = ["transaction_date", "step", "sale_id"]
    events = distinct_sales(refunds.where(fits).unionByName(sold)).withColumn("step", step)
    height = F.sum("step").over(Window.partitionBy(*GROUP).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    passed = events.withColumn("level", height + F.when(F.col("step") < 0, 1).otherwise(0))
    last = F.lag(F.struct("step", "sale_id", "transaction_date")).over(
        Window.partitionBy(*GROUP, "level").orderBy(*order))
    matched = passed.withColumn("last", last).where("step < 0").withColumn("sale", F.when(F.col("last.step") > 0, F.col("last")))
    columns = [F.lit(source).alias("source"), F.col("sale_id").alias("refund_id"), "station_id",
               F.col("total_amount").alias("refund_amount")]
    alone = distinct_sales(refunds.where(f"NOT ({fits})"))
    return matched.select(*columns, F.col("sale.sale_id").alias("matched_sale_id"),
                          F.col("sale.transaction_date").alias("sold_at")).unionByName(
        alone.select(*columns, F.lit(None).cast("long").alias("matched_sale_id"),
                     F.lit(None).cast("timestamp_ntz").alias("sold_at")))


def refund_matches(fuel: DataFrame, store: DataFrame) -> DataFrame:
    """Every refund (negative amount) with the sale that it takes back, if there is one.

    A sale fits if it has the same station, product and amount and is earlier.  Refunds
    choose in order of time (then id), each the latest fitting sale that is still free
    (then the greatest id), so no sale is taken twice.  A refund without a station,
    product or time stays unmatched.
    """
    return _matches(fuel.withColumn("product", clean_code("fuel_type")), "fuel_sales").unionByName(
        _matches(store.withColumn("product", strip_spaces("product_name")), "store_sales"))
