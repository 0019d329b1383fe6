"""Jobs that keep history or repair stored tables.  All rows are made up for the tests."""

from __future__ import annotations

from decimal import Decimal as D

from conftest import ts
from test_edge_cases import frame
from forecourt import schemas
from forecourt.config import scratch_path
from forecourt.plans import jobs


def _sale(sale_id, day, amount):
    return dict(sale_id=sale_id, station_id=1, transaction_date=ts(f"2025-03-{day:02d} 08:00:00"),
                fuel_type="Regular", gallons=D("1.000"), price_per_gallon=D("3.000"), total_amount=D(amount))


def test_station_history_keeps_each_version_once(spark):
    def stations(*rows):
        return frame(spark, schemas.STATIONS, [dict(zip(("station_id", "station_name", "location", "city"), r))
                                               for r in rows])

    path = scratch_path(spark, "history")
    days = [ts(f"2025-03-0{d} 00:00:00") for d in (1, 2, 3)]
    jobs.snapshot_station_history(spark, stations((1, "A", "X", None), (2, "B", "X", None)), path, days[0])
    later = stations((1, "A", "Y", None), (3, "C", "X", None))
    jobs.snapshot_station_history(spark, later, path, days[1])
    history = jobs.snapshot_station_history(spark, later, path, days[2])
    assert sorted((r.station_id, r.location, r.valid_from, r.valid_to) for r in history.collect()) == [
        (1, "X", days[0], days[1]), (1, "Y", days[1], None), (2, "X", days[0], None), (3, "X", days[1], None)]


def test_model_build_counts_the_assertions_that_hold(spark):
    stations = frame(spark, schemas.STATIONS, [dict(station_id=1, station_name="A", location="X", is_active=True)])
    good = frame(spark, schemas.FUEL_SALES, [_sale(1, 1, "3.00")])
    bad = frame(spark, schemas.FUEL_SALES, [_sale(1, 1, "3.00"), _sale(1, 1, "3.00")])
    shop = frame(spark, schemas.STORE_SALES, [])
    path, now = scratch_path(spark, "metrics"), ts("2025-03-02 02:00:00")
    metrics = frame(spark, schemas.DASHBOARD_METRICS, [
        dict(metric_name="dbt_tests", metric_value="0"), dict(metric_name="DBT_TESTS", metric_value="kept")])
    metrics.write.parquet(path)
    for fuel, passed in ((good, "16"), (bad, "15")):
        after = jobs.run_model_build(spark, stations, fuel, shop, path, scratch_path(spark, "marts"), now)
        assert {r.metric_name: r.metric_value for r in after.collect()} == {
            "dbt_last_run": "Success", "dbt_staging_models": "3", "dbt_mart_models": "2",
            "dbt_tests": passed, "DBT_TESTS": "kept"}
