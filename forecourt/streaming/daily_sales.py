"""Streaming station-day sales: pump and shop totals kept current as sales
arrive, accepting a sale up to 48 hours after its day ends.

Plan: both landing folders are read as streams and unioned; staging rules
apply (positive volume/quantity and amount); a sale is accepted when it
arrives before its day + 3 days.  Accepted sales are stored once each, by day,
and the totals of the days a batch touches are computed anew from them.  So the
result does not depend on the order of the files or on how long a copy takes,
and nothing is kept in memory between batches.  Progress lives in the shared
checkpoint folder, so a stopped query resumes where it left off.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import schemas
from forecourt.streaming.arrivals import FILES_PER_BATCH, keep_totals, read_arrivals, read_totals, stream_checkpoint

ACCEPT_DAYS_AFTER_SALE_DAY = 3


def _with_deadline(fuel: DataFrame, store: DataFrame, accept_days: int) -> DataFrame:
    """Pump and shop sales (streams or tables) in one shape, filtered by the
    staging rules, with the time by which each must have arrived."""
    fuel_rows = (fuel.where((F.col("gallons") > 0) & (F.col("total_amount") > 0))
                 .select(F.lit("fuel").alias("source"), "sale_id", "station_id",
                         "transaction_date", "gallons", "total_amount", "created_at"))
    store_rows = (store.where((F.col("quantity") > 0) & (F.col("total_amount") > 0))
                  .select(F.lit("store").alias("source"), "sale_id", "station_id",
                          "transaction_date", F.lit(None).cast("decimal(10,3)").alias("gallons"),
                          "total_amount", "created_at"))
    rows = fuel_rows.unionByName(store_rows).withColumn(
        "sale_date", F.to_date("transaction_date"))
    return rows.withColumn("deadline", F.date_add("sale_date", accept_days).cast("timestamp_ntz"))


def accepted_sales(fuel: DataFrame, store: DataFrame,
                   accept_days: int = ACCEPT_DAYS_AFTER_SALE_DAY) -> DataFrame:
    """Staged pump and shop sales that arrived in time.  One without an arrival time is
    neither accepted nor late."""
    return _with_deadline(fuel, store, accept_days).where("created_at < deadline").drop("deadline")


def late_sales(fuel: DataFrame, store: DataFrame,
               accept_days: int = ACCEPT_DAYS_AFTER_SALE_DAY) -> DataFrame:
    """Staged pump and shop sales that :func:`accepted_sales` turns away as late."""
    return _with_deadline(fuel, store, accept_days).where("created_at >= deadline").drop("deadline")


def station_day_totals(accepted: DataFrame) -> DataFrame:
    """Per station and day: pump and shop counts and revenue, total gallons."""
    is_fuel = F.col("source") == "fuel"
    zero2 = F.lit(0).cast("decimal(20,2)")
    agg = accepted.groupBy("station_id", "sale_date").agg(
        F.count_if(is_fuel).alias("fuel_sales"),
        F.sum("gallons").alias("g"),
        F.sum(F.when(is_fuel, F.col("total_amount"))).alias("fr"),
        F.count_if(~is_fuel).alias("store_sales"),
        F.sum(F.when(~is_fuel, F.col("total_amount"))).alias("sr"))
    fuel_rev = F.coalesce(F.col("fr").cast("decimal(20,2)"), zero2)
    store_rev = F.coalesce(F.col("sr").cast("decimal(20,2)"), zero2)
    return agg.select(
        "station_id", "sale_date", "fuel_sales",
        F.coalesce(F.col("g").cast("decimal(20,3)"), F.lit(0).cast("decimal(20,3)")).alias("total_gallons"),
        fuel_rev.alias("fuel_revenue"), "store_sales", store_rev.alias("store_revenue"),
        (fuel_rev + store_rev).cast("decimal(21,2)").alias("total_revenue"))


def late_day_totals(late: DataFrame) -> DataFrame:
    """:func:`station_day_totals` of late sales, with the arrival of the last one."""
    last = late.groupBy("station_id", "sale_date").agg(F.max("created_at").alias("last_arrival"))
    totals = station_day_totals(late).select(
        F.col("station_id").alias("s"), F.col("sale_date").alias("d"),
        F.col("fuel_sales").alias("late_fuel_sales"), F.col("total_gallons").alias("late_gallons"),
        F.col("fuel_revenue").alias("late_fuel_revenue"), F.col("store_sales").alias("late_store_sales"),
        F.col("store_revenue").alias("late_store_revenue"))
    return last.join(totals, F.col("station_id").eqNullSafe(F.col("s")) & (F.col("sale_date") == F.col("d"))).select(
        "station_id", "sale_date", *totals.columns[2:], "last_arrival")


def _keep_day_totals(spark: SparkSession, fuel_landing: str, store_landing: str, table_path: str, name: str,
                     files_per_batch: int, choose: Callable[[DataFrame, DataFrame], DataFrame],
                     totals: Callable[[DataFrame], DataFrame]) -> DataFrame:
    fuel = read_arrivals(spark, fuel_landing, schemas.FUEL_SALES, files_per_batch)
    store = read_arrivals(spark, store_landing, schemas.STORE_SALES, files_per_batch)
    sink = keep_totals(f"{table_path.rstrip('/')}_sales", table_path, ["source", "sale_id"], F.col("sale_date"),
                       totals, F.col("sale_date"))
    query = (choose(fuel, store).writeStream.option("checkpointLocation", stream_checkpoint(spark, name))
             .foreachBatch(sink).trigger(availableNow=True).start())
    query.awaitTermination()
    none = choose(spark.createDataFrame([], schemas.FUEL_SALES), spark.createDataFrame([], schemas.STORE_SALES))
    return read_totals(spark, table_path, totals(none).schema)


def streaming_daily_sales(spark: SparkSession, fuel_landing: str, store_landing: str,
                          table_path: str, name: str = "daily-sales",
                          files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Run the streaming station-day totals over everything that has landed,
    merge them into ``table_path`` and return the table.  The accepted sales are
    kept beside it, in ``<table_path>_sales``."""
    return _keep_day_totals(spark, fuel_landing, store_landing, table_path, name, files_per_batch,
                            accepted_sales, station_day_totals)


def streaming_late_sales(spark: SparkSession, fuel_landing: str, store_landing: str,
                         table_path: str, name: str = "late-sales",
                         files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The sales that :func:`streaming_daily_sales` turns away as late, per station and
    day, kept in ``table_path`` in the same way."""
    return _keep_day_totals(spark, fuel_landing, store_landing, table_path, name, files_per_batch,
                            late_sales, late_day_totals)
