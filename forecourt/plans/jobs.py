"""Batch jobs that read raw tables and write tables.

Every job takes DataFrames (or paths) and explicit ``as_of`` / ``now``
arguments instead of reading the clock, so reruns are repeatable.  Written
tables are plain Parquet folders; rewrites go through staged copies (see
:mod:`forecourt.sources.writes`).  Small intermediate results that several
outputs share (the station-day rollups) are checkpointed to the shared
checkpoint folder, which both reuses them and cuts their lineage, so a lost
executor does not force the whole scan to be redone.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import schemas
from forecourt.config import checkpoint_root
from forecourt.functions.calendar import ntz
from forecourt.operators import inventory, quality, reports, rollups, staging
from forecourt.sources import lake, writes


class QualityGateFailed(RuntimeError):
    """The nightly gate found negative or future-dated pump sales."""


def _table_stats(spark: SparkSession, name: str, path: str) -> DataFrame:
    return spark.read.parquet(path).agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum("total_revenue"), F.lit(0)).cast("decimal(38,2)").alias("total_revenue"))


def build_marts(spark: SparkSession, stations: DataFrame, fuel: DataFrame, store: DataFrame,
                out: str) -> DataFrame:
    """Publish the three staging views, then fully replace the two marts
    ``<out>/fct_daily_sales`` and ``<out>/daily_station_performance``.

    The pump and shop day rollups feed both marts; they are computed once and
    checkpointed.  Returns one row per written table with its row count and
    total revenue.  A rerun replaces both tables.
    """
    checkpoint_root(spark)
    stg_fuel = staging.stg_fuel_sales(fuel)
    stg_store = staging.stg_store_sales(store)
    stg_stations = staging.stg_stations(stations)
    for name, df in [("stg_fuel_sales", stg_fuel), ("stg_store_sales", stg_store),
                     ("stg_stations", stg_stations)]:
        writes.materialize(df, name, "view")
    fuel_days = rollups.daily_fuel(stg_fuel).checkpoint()
    store_days = rollups.daily_store(stg_store).checkpoint()
    out = out.rstrip("/")
    writes.materialize(rollups.fct_from_daily(fuel_days, store_days, stg_stations),
                       "fct_daily_sales", "table", f"{out}/fct_daily_sales")
    writes.materialize(rollups.performance_from_daily(fuel_days, store_days, stg_stations),
                       "daily_station_performance", "table", f"{out}/daily_station_performance")
    return (_table_stats(spark, "fct_daily_sales", f"{out}/fct_daily_sales")
            .unionByName(_table_stats(spark, "daily_station_performance",
                                      f"{out}/daily_station_performance")))


def run_model_build(spark: SparkSession, stations: DataFrame, fuel: DataFrame, store: DataFrame,
                    metrics_path: str, out: str, now: dt.datetime) -> DataFrame:
    """Build the staging views and marts, test them, and record the build's status.

    ``dbt_tests`` is the number of assertions that hold; one that fails does not stop
    the run.  A model that cannot be built does, before the metrics are touched.
    Returns the metrics table after the upsert.
    """
    build_marts(spark, stations, fuel, store, out)
    suite = quality.run_test_suite(stations, fuel, store, spark.table("stg_fuel_sales"),
                                   spark.table("stg_store_sales"), spark.table("daily_station_performance"))
    passed = suite.where("failures = 0").count()
    batch = writes.metric_batch(spark, {"dbt_last_run": "Success", "dbt_staging_models": "3",
                                        "dbt_mart_models": "2", "dbt_tests": str(passed)}, now)
    return writes.upsert_metrics(spark, metrics_path, batch, now)


# The attributes of a station whose changes are kept.
STATION_VERSION = ["station_name", "location", "city", "is_active"]


def snapshot_station_history(spark: SparkSession, stations: DataFrame, history_path: str,
                             now: dt.datetime) -> DataFrame:
    """Add the stations' versions as of ``now`` to the history at ``history_path``.

    A version that differs from the station's current one closes it (``valid_to``) and
    becomes current.  Stations that did not change, or are no longer listed, keep their
    rows, so a repeated run changes nothing.  Returns the whole history.
    """
    seen = stations.select("station_id", *STATION_VERSION, ntz(now).alias("valid_from"),
                           F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    writes.finish_replacement(spark, history_path)
    if not writes.path_exists(spark, f"{history_path}/_SUCCESS"):
        return copy_table(spark, seen, history_path)
    history = spark.read.parquet(history_path)
    current = history.where("valid_to IS NULL").alias("h")
    same = F.col("n.station_id") == F.col("h.station_id")
    for c in STATION_VERSION:
        same &= F.col(f"n.{c}").eqNullSafe(F.col(f"h.{c}"))
    new = seen.alias("n").join(current, same, "left_anti")
    replaced = new.select("station_id", F.lit(True).alias("replaced"))
    ends = F.when(F.col("valid_to").isNull() & F.col("replaced"), ntz(now)).otherwise(F.col("valid_to"))
    kept = history.join(replaced, "station_id", "left").withColumn("valid_to", ends).drop("replaced")
    writes.replace_table(spark, kept.unionByName(new), history_path)
    return spark.read.parquet(history_path)


def _counts_text(row_value: int) -> str:
    return str(int(row_value))


def run_daily_etl(spark: SparkSession, stations: DataFrame, fuel: DataFrame, store: DataFrame,
                  metrics_path: str, lake_path: str, report_path: str,
                  as_of: dt.date, now: dt.datetime) -> DataFrame:
    """The nightly job for the day before ``as_of``.

    1. Extract the day's raw pump and shop sales and count them.
    2. Load the day's pump sales into the month-partitioned lake (replacing
       any earlier load of that day).
    3. Gate over all pump sales: a negative amount or a sale stamped after
       ``now`` raises :class:`QualityGateFailed`; no report is written and
       the metrics table is left unchanged.
    4. Write the per-station report (legacy summary of the day).
    5. Upsert ``etl_last_run``, ``etl_fuel_count``, ``etl_store_count``.

    Returns the metrics table after the upsert.
    """
    counts = reports.etl_batch_counts(reports.extract_fuel_sales(fuel, as_of),
                                      reports.extract_store_sales(store, as_of)).collect()[0]
    lake.load_day_to_lake(fuel, lake_path, as_of)
    gate = {r["check_name"]: r for r in quality.quality_gate(fuel, stations, now).collect()}
    failed = [n for n, r in gate.items() if not r["passed"]]
    if failed:
        detail = ", ".join(f"{n}={gate[n]['observed']}" for n in failed)
        raise QualityGateFailed(f"quality gate failed: {detail}")
    report = reports.daily_report(stations, fuel, store, as_of)
    report.write.mode("overwrite").parquet(report_path)
    batch = writes.metric_batch(spark, {
        "etl_last_run": "Success",
        "etl_fuel_count": _counts_text(counts["fuel_records"]),
        "etl_store_count": _counts_text(counts["store_records"]),
    }, now)
    return writes.upsert_metrics(spark, metrics_path, batch, now)


def run_inventory_check(spark: SparkSession, stations: DataFrame, fuel_inventory: DataFrame,
                        stock: DataFrame, metrics_path: str, out: str,
                        now: dt.datetime) -> DataFrame:
    """The four-hourly stock job: low tanks, low stock and its per-station
    digest, the alert summary and stock metrics per market are written under
    ``out``; then ``inv_last_run``, ``inv_fuel_alerts`` and
    ``inv_stock_alerts`` are upserted.  Alerts never fail the run; a joined
    tank with capacity 0 does, before the metrics are touched.  Returns the
    metrics table after the upsert."""
    out = out.rstrip("/")
    low_fuel = inventory.low_fuel_tanks(fuel_inventory, stations)
    low_stock = inventory.low_stock_items(stock, stations)
    low_fuel.write.mode("overwrite").parquet(f"{out}/low_fuel_tanks")
    low_stock.write.mode("overwrite").parquet(f"{out}/low_stock_items")
    low_fuel = spark.read.parquet(f"{out}/low_fuel_tanks")
    low_stock = spark.read.parquet(f"{out}/low_stock_items")
    inventory.low_stock_digest(low_stock).write.mode("overwrite").parquet(f"{out}/low_stock_digest")
    summary = inventory.reorder_summary(low_fuel, low_stock).collect()[0]
    inventory.inventory_metrics(stock, stations).write.mode("overwrite").parquet(f"{out}/inventory_metrics")
    batch = writes.metric_batch(spark, {
        "inv_last_run": "Success",
        "inv_fuel_alerts": str(int(summary["fuel_alerts"])),
        "inv_stock_alerts": str(int(summary["stock_alerts"])),
    }, now)
    return writes.upsert_metrics(spark, metrics_path, batch, now)


# Default status metrics, all stamped 1970-01-01 00:00:00.
SEED_METRICS = {
    "etl_last_run": "Pending",
    "etl_fuel_count": "0",
    "etl_store_count": "0",
    "etl_next_run": "Not Scheduled",
    "inv_last_run": "Pending",
    "inv_fuel_alerts": "0",
    "inv_stock_alerts": "0",
    "dbt_last_run": "Pending",
    "dbt_staging_models": "0",
    "dbt_mart_models": "0",
    "dbt_tests": "0",
}
SEED_TIME = dt.datetime(1970, 1, 1, 0, 0, 0)


def seed_dashboard_metrics(spark: SparkSession, metrics_path: str) -> DataFrame:
    """Insert the default status metrics whose names are absent; existing rows
    win, whatever their value.  Safe to rerun.  Returns the table."""
    seeds = writes.metric_batch(spark, SEED_METRICS, SEED_TIME)
    writes.finish_replacement(spark, metrics_path)
    merged = writes.insert_if_absent(spark.read.parquet(metrics_path), seeds, ["metric_name"])
    writes.replace_table(spark, merged, metrics_path)
    return spark.read.parquet(metrics_path)


def copy_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- incremental refresh of the station-day mart ---------------------------------

def _arrived_by(sales: DataFrame, t: dt.datetime) -> DataFrame:
    ts = ntz(t)
    return sales.where(F.col("created_at").isNull() | (F.col("created_at") <= ts))


def station_day_mart(fuel: DataFrame, store: DataFrame, upto: dt.datetime) -> DataFrame:
    """The station-day sales mart (pump and shop totals side by side) over
    the sales that had arrived by ``upto``; NULL stations excluded."""
    combined = rollups.combine_daily_sales(
        rollups.daily_fuel(staging.stg_fuel_sales(_arrived_by(fuel, upto))),
        rollups.shop_totals(staging.stg_store_sales(_arrived_by(store, upto))))
    return combined.where(F.col("station_id").isNotNull())


def _watermark_path(mart_path: str) -> str:
    return f"{mart_path.rstrip('/')}_watermark.json"


def read_watermark(spark: SparkSession, mart_path: str) -> dt.datetime | None:
    path = _watermark_path(mart_path)
    if not writes.path_exists(spark, path):
        return None
    text = "".join(r.value for r in spark.read.text(path).collect())
    return dt.datetime.fromisoformat(json.loads(text)["upto"])


def _write_watermark(spark: SparkSession, mart_path: str, upto: dt.datetime) -> None:
    doc = json.dumps({"upto": upto.isoformat()})
    spark.createDataFrame([(doc,)], "value string").coalesce(1).write.mode("overwrite").text(
        _watermark_path(mart_path))


# The stored station-day mart is partitioned by day: a refresh replaces whole days.
MART_PARTITION = "day_part"


def read_station_day_mart(spark: SparkSession, mart_path: str) -> DataFrame:
    """The stored station-day mart, without its partition column."""
    return spark.read.parquet(mart_path).drop(MART_PARTITION)


def _write_mart(mart: DataFrame, mart_path: str, mode: str) -> None:
    (mart.withColumn(MART_PARTITION, F.date_format("sale_date", "yyyy-MM-dd")).hint("rebalance", MART_PARTITION)
     .write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(MART_PARTITION).parquet(mart_path))


def build_station_day_mart(spark: SparkSession, fuel: DataFrame, store: DataFrame,
                           mart_path: str, upto: dt.datetime) -> DataFrame:
    """Full rebuild of the stored station-day mart as of ``upto``."""
    _write_mart(station_day_mart(fuel, store, upto), mart_path, "static")
    _write_watermark(spark, mart_path, upto)
    return read_station_day_mart(spark, mart_path)


def merge_daily_sales_increment(spark: SparkSession, fuel: DataFrame, store: DataFrame,
                                mart_path: str, previous: dt.datetime,
                                upto: dt.datetime) -> DataFrame:
    """Refresh the stored mart with the sales that arrived after ``previous``
    and by ``upto``.

    The days those sales belong to are computed anew from the raw sales, read for
    these days only, and replaced as a whole; other days are left as stored.  The
    result equals a full rebuild as of ``upto``.  Nothing is taken from the stored
    days, so a refresh that died halfway is simply repeated.  ``upto`` is recorded
    as the new high-water mark at the end.
    """
    def touched(sales: DataFrame) -> DataFrame:
        return (sales.where((F.col("created_at") > ntz(previous)) & (F.col("created_at") <= ntz(upto)))
                .select(F.to_date("transaction_date").alias("sale_date")))

    days = sorted(r[0] for r in touched(fuel).unionByName(touched(store)).distinct().collect() if r[0])
    if days:
        def only_touched(sales: DataFrame) -> DataFrame:
            sold = F.col("transaction_date")
            return sales.where((sold >= ntz(days[0])) & (sold < ntz(days[-1] + dt.timedelta(days=1)))
                               & F.to_date(sold).isin(days))

        _write_mart(station_day_mart(only_touched(fuel), only_touched(store), upto), mart_path, "dynamic")
    _write_watermark(spark, mart_path, upto)
    return read_station_day_mart(spark, mart_path)


# --- de-duplication and quarantine -------------------------------------------------

def dedupe_redelivered_sales(spark: SparkSession, fuel: DataFrame, store: DataFrame,
                             out: str) -> DataFrame:
    """Write ``<out>/fuel_sales`` and ``<out>/store_sales`` with one row per
    ``sale_id`` (copies are identical, so all columns are kept unchanged) and
    return rows in, rows out and copies dropped per table."""
    out = out.rstrip("/")
    parts = []
    for name, df in [("fuel_sales", fuel), ("store_sales", store)]:
        target = f"{out}/{name}"
        staging.distinct_sales(df).write.mode("overwrite").parquet(target)
        both = (df.select(F.lit(True).alias("stored"))
                .unionByName(spark.read.parquet(target).select(F.lit(False).alias("stored"))))
        parts.append(both.agg(F.count_if("stored").alias("rows_in"),
                              F.count_if(~F.col("stored")).alias("rows_out")).select(
            F.lit(name).alias("source"), "rows_in", "rows_out",
            (F.col("rows_in") - F.col("rows_out")).alias("copies_dropped")))
    return parts[0].unionByName(parts[1])


def stage_with_quarantine(spark: SparkSession, fuel: DataFrame, store: DataFrame,
                          out: str) -> DataFrame:
    """Write the staged pump and shop sales and, beside them, the quarantine
    of every distinct sale staging rejects, with its reason.  Returns the
    quarantine table."""
    out = out.rstrip("/")
    staging.stg_fuel_sales(fuel).write.mode("overwrite").parquet(f"{out}/stg_fuel_sales")
    staging.stg_store_sales(store).write.mode("overwrite").parquet(f"{out}/stg_store_sales")
    quality.quarantine_rejected_sales(fuel, store).write.mode("overwrite").parquet(
        f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def append_store_sales(spark: SparkSession, path: str, batch: DataFrame,
                       now: dt.datetime) -> DataFrame:
    """Append a batch of new shop sales to the table at ``path`` with fresh
    ``sale_id`` keys and column defaults; returns the table afterwards."""
    return writes.append_rows(spark, path, batch, schemas.STORE_SALES, "sale_id",
                              schemas.DEFAULTS["store_sales"], now)


def generate_sample_history(spark: SparkSession, stations: DataFrame, market_bases: DataFrame,
                            products: DataFrame, out: str, start: dt.date, end: dt.date,
                            seed: int, now: dt.datetime, scale: float = 1.0) -> DataFrame:
    """Write synthetic pump sales, shop sales, a stock snapshot and tanks for
    every station over ``start``..``end`` under ``out`` and return the row
    count of each written table.  The same seed writes the same rows."""
    from forecourt.operators import synth
    out = out.rstrip("/")
    targets = synth.station_daily_targets(stations, market_bases, start, end,
                                          scale=scale, seed=seed).checkpoint()
    tables = {
        "fuel_sales": synth.generate_fuel_sales(targets, seed, now),
        "store_sales": synth.generate_store_sales(targets, products, seed, now),
        "inventory": synth.generate_inventory(stations, products, seed, now),
        "fuel_inventory": synth.generate_fuel_inventory(stations, seed, now),
    }
    counts = []
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        counts.append(spark.read.parquet(f"{out}/{name}")
                      .agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
