"""Refund matching against a plain-Python version.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

from forecourt.operators.refunds import refund_matches


def plain(rows: list[tuple]) -> dict:
    free = {r for r in rows if r[4] is not None and r[4] > 0 and None not in r[1:4]}
    found = {}
    for r in sorted({r for r in rows if r[4] is not None and r[4] < 0}, key=lambda r: (r[3] or dt.datetime.max, r[0])):
        fits = [s for s in free if None not in r[1:4] and s[1] == r[1] and s[2].strip(" ") == r[2].strip(" ")
                and s[4] == -r[4] and s[3] < r[3]]
        best = max(fits, key=lambda s: (s[3], s[0]), default=None)
        free.discard(best)
        found[r[0]] = (r[1], r[4], best and best[0], best and best[3])
    return found


def test_refunds_take_the_latest_free_sale(spark):
    rnd = random.Random(4)
    day = dt.datetime(2025, 3, 1)
    rows = [(i, rnd.choice([1, 1, 2, None]), rnd.choice(["Cola", " Cola ", "Ice", None]),
             None if rnd.random() < 0.03 else day + dt.timedelta(hours=rnd.randrange(60)),
             rnd.choice([D("2.50"), D("-2.50"), D("4.00"), D("-4.00"), D("0.00"), None])) for i in range(600)]
    rows += rows[::7]                       # delivered twice
    rnd.shuffle(rows)
    shop = spark.createDataFrame(
        rows, "sale_id long, station_id long, product_name string, transaction_date timestamp_ntz, total_amount decimal(10,2)")
    pump = shop.withColumnRenamed("product_name", "fuel_type")
    want = plain(rows)
    got = refund_matches(pump, shop).collect()
    assert len(got) == 2 * len(want)
    for source in ("fuel_sales", "store_sales"):
        assert {r.refund_id: tuple(r[2:]) for r in got if r.source == source} == want
    taken = [r.matched_sale_id for r in got if r.source == "store_sales" and r.matched_sale_id is not None]
    assert taken and len(taken) == len(set(taken)) < len(want)
    assert refund_matches(pump.limit(0), shop.limit(0)).count() == 0
