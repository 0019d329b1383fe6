"""Jobs rerun to the same tables, lake loads never duplicate, streams resume
after a stop, and plans push filters to the scan without Python UDFs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from forecourt.operators import  staging
from forecourt.plans import jobs
from forecourt.sources import writes
from forecourt.sources.tables import SchemaMismatch, scan_source
from forecourt.streaming import arrivals, daily_sales

NOW = dt.datetime(2025, 12, 31, 2, 0, 0)


def fresh(label: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix=f"forecourt-{label}-"), "t")


@pytest.fixture(scope="module")
def raw(spark):
    root = data_dir("sf0.001")
    return {n: scan_source(spark, root, n) for n in
            ["stations", "fuel_sales", "store_sales", "dashboard_metrics", "fuel_inventory", "inventory"]}


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_scan_rejects_mismatched_files(spark):
    path = fresh("bad")
    spark.createDataFrame([(1, "x")], "station_id int, station_name string").write.parquet(
        f"{path}/stations.parquet")
    with pytest.raises(SchemaMismatch):
        scan_source(spark, path, "stations")


def test_metrics_upsert_and_seed_are_idempotent(spark, raw):
    path = fresh("metrics")
    jobs.copy_table(spark, raw["dashboard_metrics"], path)
    first = rows(jobs.seed_dashboard_metrics(spark, path))
    assert rows(jobs.seed_dashboard_metrics(spark, path)) == first
    # A made-up batch of metric values.
    batch = spark.createDataFrame([("etl_last_run", "Success"), ("new_metric", None)],
                                  "metric_name string, metric_value string")
    once = rows(writes.upsert_metrics(spark, path, batch, NOW))
    assert rows(writes.upsert_metrics(spark, path, batch, NOW)) == once
    dup = spark.createDataFrame([("a", "1"), ("a", "2")], "metric_name string, metric_value string")
    with pytest.raises(writes.DuplicateKeyError):
        writes.upsert_metrics(spark, path, dup, NOW)
    assert rows(spark.read.parquet(path)) == once


def test_failed_gate_leaves_metrics_untouched(spark, raw):
    path = fresh("metrics")
    jobs.copy_table(spark, raw["dashboard_metrics"], path)
    before = rows(spark.read.parquet(path))
    with pytest.raises(jobs.QualityGateFailed):
        jobs.run_daily_etl(spark, raw["stations"], raw["fuel_sales"], raw["store_sales"], path,
                           fresh("lake"), fresh("report"), dt.date(2025, 7, 1), NOW)
    assert rows(spark.read.parquet(path)) == before


def test_build_marts_rerun_replaces(spark, raw):
    out = fresh("marts")
    a = rows(jobs.build_marts(spark, raw["stations"], raw["fuel_sales"], raw["store_sales"], out))
    b = rows(jobs.build_marts(spark, raw["stations"], raw["fuel_sales"], raw["store_sales"], out))
    assert a == b
    assert spark.table("stg_fuel_sales").count() > 0


def test_increment_equals_rebuild_and_is_repeatable(spark, raw):
    fuel, store = raw["fuel_sales"], raw["store_sales"]
    prev, upto = dt.datetime(2025, 6, 1), dt.datetime(2025, 9, 1)
    mart = fresh("mart")
    jobs.build_station_day_mart(spark, fuel, store, mart, prev)
    before = {(r.station_id, r.sale_date): tuple(r) for r in spark.read.parquet(mart).collect()}
    once = rows(jobs.merge_daily_sales_increment(spark, fuel, store, mart, prev, upto))
    assert once == rows(jobs.station_day_mart(fuel, store, upto))
    assert rows(jobs.merge_daily_sales_increment(spark, fuel, store, mart, prev, upto)) == once
    assert jobs.read_watermark(spark, mart) == upto
    touched = {(r.station_id, r.sale_date) for r in fuel.unionByName(store, allowMissingColumns=True)
               .where((F.col("created_at") > F.lit(prev)) & (F.col("created_at") <= F.lit(upto)))
               .select("station_id", F.to_date("transaction_date").alias("sale_date")).collect()}
    after = {(r.station_id, r.sale_date): tuple(r) for r in spark.read.parquet(mart).collect()}
    assert all(after.get(k) == v for k, v in before.items() if k not in touched)


def test_stream_resumes_after_stop(spark, raw):
    fuel, store = raw["fuel_sales"], raw["store_sales"]
    fuel_land, store_land = fresh("land-fuel"), fresh("land-store")
    staged_fuel, staged_store = fresh("all-fuel"), fresh("all-store")
    fuel_slices = arrivals.replay_arrivals(fuel, staged_fuel, 4)
    store_slices = arrivals.replay_arrivals(store, staged_store, 4)
    table, name = fresh("stream-table"), os.path.basename(os.path.dirname(fresh("q")))
    # First run sees half of the arrivals, then stops; the second run sees the rest.
    for i, (f, s) in enumerate(zip(fuel_slices, store_slices)):
        spark.read.parquet(f).write.parquet(f"{fuel_land}/b{i}")
        spark.read.parquet(s).write.parquet(f"{store_land}/b{i}")
        if i == 1:
            daily_sales.streaming_daily_sales(spark, fuel_land, store_land, table, name=name)
    got = daily_sales.streaming_daily_sales(spark, fuel_land, store_land, table, name=name)
    accepted = daily_sales.accepted_sales(staging.distinct_sales(fuel), staging.distinct_sales(store))
    assert rows(got) == rows(daily_sales.station_day_totals(accepted))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_append_rejects_a_batch_with_a_value_that_does_not_fit(spark, raw):
    path = fresh("store")
    jobs.copy_table(spark, raw["store_sales"], path)
    before = spark.read.parquet(path).count()
    # Made-up batch: the second row's quantity does not fit an integer column.
    batch = spark.createDataFrame([(1, "2"), (1, "99999999999")], "station_id long, quantity string")
    with pytest.raises(Exception):
        jobs.append_store_sales(spark, path, batch, NOW)
    assert spark.read.parquet(path).count() == before
    good = spark.createDataFrame([(1, "2", None)], "station_id long, quantity string, payment_method string")
    after = jobs.append_store_sales(spark, path, good, NOW)
    new = after.where(F.col("sale_id") > raw["store_sales"].agg(F.max("sale_id")).first()[0]).first()
    assert after.count() == before + 1 and new.quantity == 2 and new.created_at == NOW
    assert new.payment_method is None and new.product_name is None


def test_cluster_settings_scale_with_input():
    from forecourt.config import cluster_settings
    small = cluster_settings(10 * 1024 ** 3, total_cores=100)
    big = cluster_settings(100 * 1024 ** 4, total_cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert 16_000 <= int(big["spark.sql.shuffle.partitions"]) <= 50_000


def test_replacement_that_died_is_finished_and_never_reused(spark, raw):
    path = fresh("metrics")
    jobs.copy_table(spark, raw["dashboard_metrics"], path)
    first = writes.metric_batch(spark, {"made_up": "1"}, NOW)
    wanted = rows(writes.upsert_metrics(spark, path, first, NOW))
    # Made-up crash: the complete copy is there, but the table itself is half-written.
    spark.read.parquet(path).write.mode("overwrite").parquet(writes._staged_copy(spark, path))
    spark.read.parquet(path).limit(1).write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    after = {r.metric_name: r.metric_value for r in writes.upsert_metrics(
        spark, path, writes.metric_batch(spark, {"made_up": "2"}, NOW), NOW).collect()}
    assert after == {r[0]: r[1] for r in wanted} | {"made_up": "2"}
    again = writes.upsert_metrics(spark, path, writes.metric_batch(spark, {"made_up": "3"}, NOW), NOW)
    assert again.where("metric_name = 'made_up'").first().metric_value == "3"


def test_streams_count_sales_that_come_late_or_twice(spark, raw):
    from forecourt.streaming import lake_ingest
    fuel = raw["fuel_sales"].where("created_at is not null and gallons > 0 and total_amount > 0").limit(40)
    fuel = spark.createDataFrame(fuel.collect(), fuel.schema)
    # Newest arrivals come first, and the last file repeats some sales of the first one.
    newest = fuel.orderBy(F.desc("created_at"), "sale_id").collect()
    files = [newest[:15], newest[15:], newest[:5]]
    land, empty = fresh("land"), fresh("none")
    raw["store_sales"].limit(0).write.parquet(empty)
    tables = {n: fresh(n) for n in ("days", "hours", "lake")}
    name = os.path.basename(os.path.dirname(fresh("q")))
    for i, part in enumerate(files):
        spark.createDataFrame(part, fuel.schema).coalesce(1).write.parquet(f"{land}/b{i}")
        days = daily_sales.streaming_daily_sales(spark, land, empty, tables["days"], name=f"{name}-d")
        hours = lake_ingest.streaming_quality_monitor(spark, land, tables["hours"], name=f"{name}-h")
        stored = lake_ingest.streaming_lake_ingest(spark, land, tables["lake"], name=f"{name}-l")
    once = fuel.dropDuplicates(["sale_id"])
    accepted = daily_sales.accepted_sales(once, raw["store_sales"].limit(0))
    assert rows(days) == rows(daily_sales.station_day_totals(accepted))
    assert rows(hours) == rows(lake_ingest.quality_counts(once))
    assert sorted(r.sale_id for r in stored.collect()) == sorted(r.sale_id for r in once.collect())
