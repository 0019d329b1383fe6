"""Level shifts and silent feeds against plain-Python versions.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal as D
from fractions import Fraction

import pytest

from forecourt.operators import breaks

START, END = dt.date(2025, 1, 1), dt.date(2025, 1, 30)
DAYS = [START + dt.timedelta(days=i) for i in range(30)]


def test_revenue_shifts(spark):
    rnd = random.Random(2)
    revenue = {s: [D(rnd.randrange(90_000, 110_000)) / 100 + (300 if i >= 3 * s else 0) for i in range(30)] for s in range(1, 8)}
    revenue |= {8: [D(5)] * 30, 9: [D(0)] * 10 + [D(7)] * 10 + [D(0)] * 10, 10: [D(0)] * 30}       # flat, tied, no sales
    rows = [(s, d, v) for s, days in revenue.items() for d, v in zip(DAYS, days) if v] + [(77, START, D(9)), (1, END + dt.timedelta(1), D(9999))]
    combined = spark.createDataFrame(rows, "station_id long, sale_date date, total_revenue decimal(21,2)")
    stations = spark.createDataFrame([(s,) for s in revenue], "station_id long")
    error = lambda part: sum((Fraction(v) - sum(map(Fraction, part)) / len(part)) ** 2 for v in part)
    want = {}
    for s, days in revenue.items():
        if len(set(days)) > 1:
            best = min(range(1, 30), key=lambda i: (error(days[:i]) + error(days[i:]), i))
            want[s] = (DAYS[best], pytest.approx(float(sum(days[:best]) / best)), pytest.approx(float(sum(days[best:]) / (30 - best))),
                       pytest.approx(float(1 - (error(days[:best]) + error(days[best:])) / error(days))))
    assert {r[0]: tuple(r[1:]) for r in breaks.revenue_shifts(combined, stations, START, END).collect()} == want
    assert all(want[s][0] == DAYS[3 * s] for s in range(1, 8)) and want[9][0] == DAYS[10]
    more = combined.selectExpr("station_id", "sale_date", "total_revenue").where("station_id < 8").selectExpr(
        "station_id", "sale_date", "cast(total_revenue + 1000 as decimal(21,2)) total_revenue")
    moved = breaks.revenue_shifts(more, stations.where("station_id < 8"), START, END).collect()
    assert {r.station_id: r.shift_date for r in moved} == {s: want[s][0] for s in range(1, 8)}


def test_feed_outages(spark):
    rnd = random.Random(3)
    midnight = dt.datetime.combine(START, dt.time())
    sales = {}
    for i in range(9000):
        hour = rnd.choice([6, 7, 8, 8, 8, 12, 17, 17, 18, 23]) + 24 * rnd.randrange(30)
        station = rnd.choice([1, 1, 1, 2, None])
        if not (station == 1 and 100 <= hour < 160 or station == 2 and hour >= 690):
            sales[i] = (station, midnight + dt.timedelta(hours=hour, seconds=rnd.choice([0, 3599, rnd.randrange(3600)])))
    outside = [(99_999, 1, midnight - dt.timedelta(seconds=1)), (99_998, 1, midnight + dt.timedelta(days=30))]
    rows = [(i, *sale) for i, sale in sales.items()] + outside
    frame = lambda rows: spark.createDataFrame(rows, "sale_id long, station_id long, transaction_date timestamp_ntz")
    want = set()
    for source, kept in (("fuel_sales", lambda i: i % 2), ("store_sales", lambda i: i % 2 == 0)):
        for station in (1, 2):
            busy = Counter((t - midnight) // dt.timedelta(hours=1) for i, (s, t) in sales.items() if s == station and kept(i))
            usual = [sum(n for hour, n in busy.items() if hour % 24 == h) for h in range(24)]
            begin = None
            for hour in range(721):
                if hour < 720 and hour not in busy:
                    begin = hour if begin is None else begin
                elif begin is not None:
                    missed = sum(usual[h % 24] for h in range(begin, hour)) / 30
                    if missed >= 8:
                        want.add((source, station, midnight + dt.timedelta(hours=begin), midnight + dt.timedelta(hours=hour),
                                  hour - begin, round(missed, 9)))
                    begin = None
    fuel, store = ([r for r in rows if r[0] % 2 == side] for side in (1, 0))
    got = breaks.feed_outages(frame(fuel + fuel[:50]), frame(store), START, END).collect()
    assert {(*r[:5], round(r[5], 9)) for r in got} == want and len(got) == len(want)
    assert {w[1] for w in want} == {1, 2}
