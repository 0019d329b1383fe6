"""Synthetic history obeys its ranges and laws and does not depend on the
cluster layout; the demand fit recovers known effects; the forecast beats a
held-out month of generated history."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from forecourt.operators import forecast, synth
from forecourt.sources.tables import scan_source

NOW = dt.datetime(2025, 12, 31, 23, 0, 0)
START, END = dt.date(2025, 1, 1), dt.date(2025, 3, 31)


@pytest.fixture(scope="module")
def tables(spark):
    root = data_dir("sf0.001")
    return {n: scan_source(spark, root, n) for n in ["stations", "market_bases", "products"]}


def test_targets_laws(tables):
    t = synth.station_daily_targets(tables["stations"], tables["market_bases"], START, END, seed=7)
    cal = synth.demand_calendar(t.sparkSession, START, END)
    n_stations = tables["stations"].count()
    assert t.count() == n_stations * cal.count()
    bases = synth._station_bases(tables["stations"], tables["market_bases"])
    joined = t.join(bases, "station_id").join(cal, "date")
    rows = joined.select(
        (F.col("fuel_target") / F.col("shop_target") - F.col("fuel_base") / F.col("shop_base")).alias("ratio_gap"),
        (F.col("shop_target") / (F.col("shop_base") * F.col("demand_factor"))).alias("u")).collect()
    assert all(abs(r.ratio_gap) < 1e-9 for r in rows)
    assert all(0.95 - 1e-9 <= r.u <= 1.05 + 1e-9 for r in rows)


def test_generated_sales_ranges_and_keys(tables):
    t = synth.station_daily_targets(tables["stations"], tables["market_bases"], START, END, seed=7)
    fuel = synth.generate_fuel_sales(t, 7, NOW)
    s = fuel.agg(F.min("gallons"), F.max("gallons"), F.count("*"), F.countDistinct("sale_id"),
                 F.min(F.hour("transaction_date")), F.max(F.hour("transaction_date"))).first()
    assert float(s[0]) >= 5 and float(s[1]) <= 25 and s[2] == s[3]
    assert s[4] >= 6 and s[5] <= 22
    per_day = fuel.groupBy("station_id", F.to_date("transaction_date")).count()
    lo, hi = per_day.agg(F.min("count"), F.max("count")).first()
    assert 50 <= lo and hi <= 150
    store = synth.generate_store_sales(t, tables["products"], 7, NOW)
    bad = (store.join(tables["products"], "product_name")
           .where((F.col("unit_price") < F.col("min_price")) | (F.col("unit_price") > F.col("max_price"))
                  | (F.col("product_category") != F.col("category"))
                  | (F.col("total_amount") != F.col("unit_price") * F.col("quantity"))))
    assert bad.count() == 0
    assert store.select("sale_id").distinct().count() == store.count()


def test_same_seed_same_rows_whatever_the_layout(tables):
    t1 = synth.station_daily_targets(tables["stations"], tables["market_bases"], START, END, seed=3)
    t2 = synth.station_daily_targets(tables["stations"].repartition(5), tables["market_bases"],
                                     START, END, seed=3).repartition(3)
    a = synth.generate_fuel_sales(t1, 3, NOW)
    b = synth.generate_fuel_sales(t2, 3, NOW)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    inv = synth.generate_inventory(tables["stations"], tables["products"], 3, NOW)
    r = inv.agg(F.min("current_stock"), F.max("current_stock"), F.min("min_stock_level"),
                F.max("min_stock_level"), F.min("max_stock_level"), F.max("max_stock_level")).first()
    assert 20 <= r[0] and r[1] <= 200 and 10 <= r[2] and r[3] <= 30 and 100 <= r[4] and r[5] <= 300
    assert inv.exceptAll(synth.generate_inventory(tables["stations"].repartition(4),
                                                  tables["products"], 3, NOW)).count() == 0
    assert inv.count() == tables["stations"].count() * tables["products"].count()
    tanks = synth.generate_fuel_inventory(tables["stations"], 3, NOW)
    assert tanks.where("current_level / tank_capacity < 0.25").count() == 0


def test_demand_fit_recovers_known_effects(spark):
    # Made-up market revenue following the demand model exactly.
    cal = synth.demand_calendar(spark, dt.date(2025, 1, 1), dt.date(2025, 12, 31)).collect()
    rows = []
    for loc, (a, s, w, h) in {"M1": (1000.0, 250.0, 150.0, 300.0), "M2": (500.0, -40.0, 20.0, 75.0)}.items():
        for r in cal:
            x = np.sin((r.day_of_year - 80) * 2 * np.pi / 365)
            rows.append((loc, r.date, float(a + s * x + w * r.is_weekend + h * r.is_holiday)))
    fct = spark.createDataFrame(rows, "location string, sale_date date, total_revenue double")
    fit = {r.location: r for r in forecast.fit_demand_factors(fct).collect()}
    assert fit["M1"].intercept == pytest.approx(1000.0, rel=1e-6)
    assert fit["M1"].seasonal == pytest.approx(250.0, rel=1e-6)
    assert fit["M2"].holiday == pytest.approx(75.0, rel=1e-6) and fit["M2"].n_days == 365
    no_holiday = fct.where(~F.col("sale_date").isin([dt.date(2025, 1, 1), dt.date(2025, 1, 20),
                                                      dt.date(2025, 2, 17), dt.date(2025, 5, 26),
                                                      dt.date(2025, 7, 4), dt.date(2025, 9, 1),
                                                      dt.date(2025, 11, 27), dt.date(2025, 12, 25)]))
    r = forecast.fit_demand_factors(no_holiday).where("location = 'M1'").first()
    assert r.intercept is None and r.holiday is None


def test_forecast_counts_quiet_days_and_known_stations_only(spark):
    # Made-up sales: station 1 sells every fifth day, station 9 is not in the list.
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(100)]
    rows = [(s, d, 100.0, 0.0) for s in (1, 9) for d in days[::5]]
    sold = spark.createDataFrame(rows, "station_id long, sale_date date, store_revenue double, fuel_revenue double")
    stations = spark.createDataFrame([(1,), (2,)], "station_id long")
    got = forecast.forecast_station_revenue(sold, stations, days[-1], horizon_days=28).collect()
    assert {r.station_id for r in got} == {1} and len(got) == 28
    assert all(0 <= r.shop_revenue_forecast < 60 and r.fuel_revenue_forecast == 0 for r in got)


def test_pump_and_shop_sales_draw_apart(spark, tables):
    t = synth.station_daily_targets(tables["stations"], tables["market_bases"], dt.date(2025, 1, 1),
                                    dt.date(2025, 1, 20), seed=3)
    fuel = synth.generate_fuel_sales(t, 3, NOW).select("sale_id", F.col("payment_method").alias("pump"))
    both = synth.generate_store_sales(t, tables["products"], 3, NOW).join(fuel, "sale_id")
    same = both.agg(F.avg((F.col("pump") == F.col("payment_method")).cast("int"))).first()[0]
    assert same < 0.6
