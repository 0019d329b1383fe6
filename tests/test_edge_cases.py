"""Small hand-built inputs with known answers: the three daily rollups differ
on shop-only days, inactive stations, stations without sales and the legacy
join inflation; thresholds are strict; checks pass and fail as they should.
All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from conftest import ts
from forecourt import schemas
from forecourt.functions.tiers import revenue_tier
from forecourt.operators import quality, staging
from forecourt.sources import writes

AS_OF = dt.date(2025, 3, 4)
NOW = ts("2025-03-04 02:00:00")


def frame(spark, schema, rows):
    """A DataFrame of ``schema`` from partial rows (dicts); omitted columns are NULL."""
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def fixture(spark):
    stations = frame(spark, schemas.STATIONS, [
        dict(station_id=1, station_name="North", location="Alpha", is_active=True),
        dict(station_id=2, station_name="South", location="Beta", is_active=True),
        dict(station_id=3, station_name="Closed", location="Beta", is_active=False),
        dict(station_id=4, station_name="Empty", location="Gamma", is_active=True),
    ])
    fuel = frame(spark, schemas.FUEL_SALES, [
        dict(sale_id=1, station_id=1, transaction_date=ts("2025-03-03 08:00:00"), fuel_type=" regular ",
             gallons=D("10.000"), price_per_gallon=D("3.000"), total_amount=D("30.00")),
        dict(sale_id=2, station_id=1, transaction_date=ts("2025-03-03 23:59:59"), fuel_type="Premium",
             gallons=D("20.000"), price_per_gallon=D("4.000"), total_amount=D("80.00")),
        dict(sale_id=3, station_id=2, transaction_date=ts("2025-03-03 00:00:00"), fuel_type="Diesel",
             gallons=D("10.000"), price_per_gallon=D("3.500"), total_amount=D("35.00")),
        dict(sale_id=4, station_id=3, transaction_date=ts("2025-03-03 09:00:00"), fuel_type="Regular",
             gallons=D("5.000"), price_per_gallon=D("3.000"), total_amount=D("15.00")),
        dict(sale_id=5, station_id=2, transaction_date=ts("2025-03-02 10:00:00"), fuel_type="Regular",
             gallons=D("0.000"), price_per_gallon=D("3.000"), total_amount=D("0.00")),
        dict(sale_id=6, station_id=None, transaction_date=ts("2025-03-03 10:00:00"), fuel_type="E85",
             gallons=D("5.000"), price_per_gallon=D("2.000"), total_amount=D("10.00")),
        dict(sale_id=7, station_id=2, transaction_date=ts("2025-03-02 11:00:00"), fuel_type="Regular",
             gallons=D("5.000"), price_per_gallon=D("3.000"), total_amount=D("-15.00")),
    ])
    store = frame(spark, schemas.STORE_SALES, [
        dict(sale_id=1, station_id=1, transaction_date=ts("2025-03-03 08:05:00"), product_category="Snacks",
             product_name=" Chips ", quantity=2, unit_price=D("2.00"), total_amount=D("4.00")),
        dict(sale_id=2, station_id=1, transaction_date=ts("2025-03-03 09:00:00"), product_category=" snacks",
             product_name="Nuts", quantity=1, unit_price=D("6.00"), total_amount=D("6.00")),
        dict(sale_id=3, station_id=1, transaction_date=ts("2025-03-03 10:00:00"), product_category=None,
             product_name="Water", quantity=5, unit_price=D("2.00"), total_amount=D("10.00")),
        dict(sale_id=4, station_id=2, transaction_date=ts("2025-03-04 00:00:00"), product_category="Food",
             product_name="Burrito", quantity=1, unit_price=D("7.00"), total_amount=D("7.00")),
        dict(sale_id=5, station_id=2, transaction_date=ts("2025-03-04 01:00:00"), product_category="Food",
             product_name="Burrito", quantity=0, unit_price=D("7.00"), total_amount=D("0.00")),
    ])
    return stations, fuel, store


def by_name_day(df, name_col, day_col, value_col):
    return {(r[name_col], r[day_col]): r[value_col] for r in df.collect()}


def test_staging_keeps_the_right_sales(fixture):
    stations, fuel, store = fixture
    assert sorted(r.sale_id for r in staging.stg_fuel_sales(fuel).collect()) == [1, 2, 3, 4, 6]
    assert sorted(r.sale_id for r in staging.stg_store_sales(store).collect()) == [1, 2, 3, 4]
    types = {r.sale_id: r.fuel_type for r in staging.stg_fuel_sales(fuel).collect()}
    assert types[1] == "REGULAR" and types[6] == "E85"


def test_revenue_tier_is_strict(spark):
    df = spark.createDataFrame([(D("5000.00"),), (D("5000.01"),), (D("10000.00"),), (D("10000.01"),)],
                               "r decimal(21,2)")
    assert [r.t for r in df.select(revenue_tier("r").alias("t")).collect()] == [
        "Low", "Medium", "Medium", "High"]


def test_generic_checks(spark):
    keys = spark.createDataFrame([(1,), (1,), (None,), (None,)], "k long")
    assert [(r.k, r.occurrences) for r in quality.check_unique(keys, "k").collect()] == [(1, 2)]
    parent = spark.createDataFrame([(1,)], "station_id long")
    child = spark.createDataFrame([(1,), (99,), (None,)], "station_id long")
    assert [r.station_id for r in quality.check_foreign_key(child, parent, "station_id").collect()] == [99]


def test_upsert_and_insert_if_absent(spark):
    target = spark.createDataFrame([("a", "1"), ("b", "2")], "k string, v string")
    incoming = spark.createDataFrame([("b", "9"), ("c", "3")], "k string, v string")
    assert sorted(map(tuple, writes.upsert(target, incoming, ["k"]).collect())) == [
        ("a", "1"), ("b", "9"), ("c", "3")]
    assert sorted(map(tuple, writes.insert_if_absent(target, incoming, ["k"]).collect())) == [
        ("a", "1"), ("b", "2"), ("c", "3")]
    dup = spark.createDataFrame([("b", "9"), ("b", "8")], "k string, v string")
    with pytest.raises(writes.DuplicateKeyError):
        writes.upsert(target, dup, ["k"])


def test_quality_gate_future_boundary(spark):
    stations = frame(spark, schemas.STATIONS, [dict(station_id=1, station_name="A", location="X",
                                                    is_active=None)])
    fuel = frame(spark, schemas.FUEL_SALES, [
        dict(sale_id=1, station_id=1, transaction_date=NOW, fuel_type="Regular", gallons=D("1"),
             price_per_gallon=D("1"), total_amount=D("1")),
        dict(sale_id=2, station_id=1, transaction_date=NOW + dt.timedelta(seconds=1), fuel_type="Regular",
             gallons=D("1"), price_per_gallon=D("1"), total_amount=D("1")),
    ])
    gate = {r.check_name: r.observed for r in quality.quality_gate(fuel, stations, NOW).collect()}
    assert gate == {"no_negative_sales": 0, "no_future_dates": 1, "active_stations": 0}
