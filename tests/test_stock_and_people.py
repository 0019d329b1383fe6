"""Stock jobs, outlier days, purchasing reports, people and station versions on hand-made
rows, and the sizing of lake writes.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import statistics
from decimal import Decimal as D

import pytest

from conftest import data_dir, ts
from forecourt import schemas
from forecourt.config import scratch_path
from forecourt.operators import  purchasing, quality
from forecourt.plans import jobs, people
from forecourt.sources.tables import scan_source
from test_edge_cases import frame

NOW = ts("2025-03-02 02:00:00")


@pytest.fixture(scope="module")
def stations(spark):
    return frame(spark, schemas.STATIONS, [dict(station_id=i, station_name=n, location=m, is_active=True)
                                           for i, n, m in ((1, "A", "X"), (2, "B", "Y"))])


def tanks(spark, *rows):
    return frame(spark, schemas.FUEL_INVENTORY, [
        dict(fuel_inventory_id=i, station_id=s, fuel_type=" diesel", tank_capacity=D(c), current_level=D(v))
        for i, (s, c, v) in enumerate(rows)])


def shelves(spark, *rows):
    names = ("station_id", "product_name", "current_stock", "min_stock_level", "max_stock_level", "unit_cost", "updated_at")
    return frame(spark, schemas.INVENTORY, [dict(zip(names, r), inventory_id=i) for i, r in enumerate(rows)])


def test_inventory_check_records_its_alerts(spark, stations):
    path = scratch_path(spark, "metrics")
    frame(spark, schemas.DASHBOARD_METRICS, [dict(metric_name="inv_fuel_alerts", metric_value="9"),
                                             dict(metric_name="etl_last_run", metric_value="Failed")]).write.parquet(path)
    stock = shelves(spark, (1, "Tea", 1, 2), (2, "Gum", 0, 2), (2, "Tea", 5, 2))
    run = lambda fuel: jobs.run_inventory_check(spark, stations, fuel, stock, path, scratch_path(spark, "alerts"), NOW)
    want = {"inv_last_run": "Success", "inv_fuel_alerts": "1", "inv_stock_alerts": "2", "etl_last_run": "Failed"}
    assert {r.metric_name: r.metric_value for r in run(tanks(spark, (1, "100", "3"), (2, "100", "80"))).collect()} == want
    with pytest.raises(Exception, match="capacity 0"):
        run(tanks(spark, (1, "0", "3")))
    assert {r.metric_name: r.metric_value for r in spark.read.parquet(path).collect()} == want


def test_sample_history_is_complete_and_repeatable(spark):
    root, start = data_dir("sf0.001"), dt.date(2025, 3, 1)
    tables = [scan_source(spark, root, t) for t in ("stations", "market_bases", "products")]
    made = []
    for _ in range(2):
        out = scratch_path(spark, "history")
        counts = jobs.generate_sample_history(spark, *tables, out, start, start + dt.timedelta(days=2), 5, NOW, 0.1)
        read = {r.table_name: spark.read.parquet(f"{out}/{r.table_name}") for r in counts.collect()}
        assert {r.table_name: r.row_count for r in counts.collect()} == {t: df.count() for t, df in read.items()}
        made.append({t: sorted(map(str, df.collect())) for t, df in read.items()})
        sold = read["fuel_sales"].selectExpr("min(date(transaction_date))", "max(date(transaction_date))").first()
        assert tuple(sold) == (start, start + dt.timedelta(days=2))
    assert made[0] == made[1] and set(made[0]) == {"fuel_sales", "store_sales", "inventory", "fuel_inventory"}
    assert all(made[0].values())


def test_purchasing_reports_by_hand(spark, stations):
    stock = shelves(spark, (1, "Tea ", 9, 2, 20, D("1.00"), ts("2025-01-01 00:00:00")),      # an older row of Tea
                    (1, "Tea", 1, 2, 20, D("2.00"), ts("2025-02-01 00:00:00")), (1, "Gum", 0, 2, None, D("0.50")),
                    (2, "Tea", 4, 2, 9, D("3.00")), (2, "Ice", 7, 2, 9, None), (9, "Tea", 0, 2, 9, D("1.00")))
    fuel = tanks(spark, (1, "100", "10"), (1, "200", "20"), (2, "100", "25"))
    assert {tuple(r) for r in purchasing.replenishment_orders(fuel, stock, stations).collect()} == {
        ("fuel", 1, "DIESEL", D("270.00"), None), ("shop", 1, "Tea", D("19.00"), D("38.00")), ("shop", 1, "Gum", None, None)}
    sold = spark.createDataFrame([(1, "Tea", 3, D("9.00")), (1, "Tea", 1, D("3.00")), (2, "Ice", 2, D("5.00"))],
                                 "station_id long, product_name string, quantity int, total_amount decimal(10,2)")
    assert sorted(tuple(r) for r in purchasing.shop_gross_margin(sold, stock).collect()) == [
        (1, "Tea", 4, D("12.00"), D("8.00"), D("4.00"), pytest.approx(100 / 3)), (2, "Ice", 2, D("5.00"), None, None, None)]
    assert {tuple(r) for r in purchasing.inventory_turnover(stock, stations, sold).collect()} == {
        ("X", D("2.00"), D("8.00"), 4.0), ("Y", D("12.00"), D("0.00"), 0.0)}


def test_people_that_break_a_rule_are_refused(spark):
    staff = spark.createDataFrame([(1, "Ann", "Lee"), (2, None, "Lee"), (3, "Bo", "x" * 51), (4, "é" * 50, "Y")],
                                  "employee_id long, first_name string, last_name string")
    day = dt.date(2025, 3, 1)
    shifts = spark.createDataFrame([(1, 1, day), (2, 2, day), (3, 1, None), (4, None, day), (5, 77, day)],
                                   "shift_id long, employee_id long, shift_date date")
    members = spark.createDataFrame([(5, "a@x", None), (3, "a@x", "Gold"), (4, None, None), (6, None, None), (7, "e" * 101, "Gold")],
                                    "customer_id long, email string, tier string")
    out = scratch_path(spark, "people")
    for _ in range(2):                                          # a rerun replaces the tables
        rows = {(r.table_name, r.row_id): tuple(r)[2:] for r in people.load_staff_and_members(
            spark, staff, shifts, members, out, NOW).collect()}
    no = (False, None, None, None)
    assert rows == {
        **{("employees", i): (True, True, None, None) if i in (1, 4) else no for i in (1, 2, 3, 4)},
        **{("employee_shifts", i): (True, None, None, None) if i in (1, 4) else no for i in (1, 2, 3, 4, 5)},
        ("loyalty_customers", 3): (True, None, 0, "Gold"), ("loyalty_customers", 4): (True, None, 0, None),
        ("loyalty_customers", 5): no, ("loyalty_customers", 6): (True, None, 0, None), ("loyalty_customers", 7): no}
    assert spark.read.parquet(f"{out}/employees").where(f"created_at = timestamp_ntz'{NOW}'").count() == 2
    assert {r.reason for r in spark.read.parquet(f"{out}/refused/employee_shifts").collect()} == {
        "shift_date is missing", "the employee is not known"}
    assert jobs.copy_table(spark, members.drop("tier"), scratch_path(spark, "m")).count() == 5
    plain = people.load_staff_and_members(spark, staff, shifts, members.drop("tier"), out, NOW)
    assert {r.tier for r in plain.where("loaded AND table_name = 'loyalty_customers'").collect()} == {"Bronze"}
