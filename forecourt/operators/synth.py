"""Repeatable synthetic history: demand calendar, daily revenue targets, pump
and shop sales, stock and tank snapshots, at any size.

Every random value is a hash of the seed, the row's natural key and the
draw's name (:mod:`forecourt.functions.draws`), so the same seed gives the
same rows whatever the cluster layout.  Volume grows with stations and days:
each station row expands into its days with ``sequence``/``explode``, each
station-day into its sales, after a round-robin repartition so the expansion
is spread over all tasks.  The catalogue and market bases are small fixed
tables, joined by key after a size check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.calendar import HOLIDAYS_2025, demand_factor, is_weekend, ntz
from forecourt.functions.draws import pick, uniform, uniform_between, uniform_int

# Synthetic sales rules: fuel grades with base prices per gallon, payment methods,
# sales per station-day, selling hours and value ranges.
FUEL_BASE_PRICES = {"Regular": 3.29, "Premium": 3.79, "Diesel": 3.59}
PAYMENT_METHODS = ["Cash", "Credit", "Debit"]
FUEL_SALES_PER_DAY = (50, 150)
STORE_SALES_PER_DAY = (100, 300)
FUEL_HOURS = (6, 22)           # first and last selling hour, whole seconds up to hh:59:59
STORE_HOURS = (6, 23)
GALLONS_RANGE = (5.0, 25.0)
PRICE_NOISE = 0.1
AMOUNT_NOISE = (0.7, 1.3)
DAY_NOISE = (0.95, 1.05)
QUANTITY_RANGE = (1, 5)
STOCK_RANGE = (20, 200)
MIN_STOCK_RANGE = (10, 30)
MAX_STOCK_RANGE = (100, 300)
UNIT_COST_RANGE = (0.5, 8.0)
TANK_CAPACITY = 12000
TANK_LEVEL_RANGE = (3000.0, 10000.0)
DELIVERY_DAYS_AGO = (1, 7)
DELIVERY_GALLONS_RANGE = (5000.0, 8000.0)

_EPOCH = dt.date(1970, 1, 1)


def _days_of(start: dt.date, end: dt.date) -> F.Column:
    return F.explode(F.sequence(F.lit(start), F.lit(end)))


def demand_calendar(spark: SparkSession, start: dt.date, end: dt.date,
                    holidays: Iterable[str | dt.date] = HOLIDAYS_2025) -> DataFrame:
    """One row per day from ``start`` to ``end`` (both included) with its
    seasonal demand factor, weekend and holiday flags."""
    hol = [dt.date.fromisoformat(h) if isinstance(h, str) else h for h in holidays]
    days = spark.range(1).select(_days_of(start, end).alias("date"))
    return days.select(
        "date", F.dayofyear("date").alias("day_of_year"), F.weekday("date").alias("weekday"),
        is_weekend("date").alias("is_weekend"),
        (F.col("date").isin(*[F.lit(h) for h in hol]) if hol else F.lit(False)).alias("is_holiday"),
        demand_factor("date", hol).alias("demand_factor"))


def _station_bases(stations: DataFrame, market_bases: DataFrame) -> DataFrame:
    """Each station's shop and fuel bases: its market's row, or else the
    market with the lowest shop base."""
    fallback = (market_bases.orderBy(F.col("shop_base").asc(), F.col("location").asc()).limit(1)
                .select(F.col("shop_base").alias("fb_shop"), F.col("fuel_base").alias("fb_fuel"),
                        F.lit(1).alias("_k")))
    bases = market_bases.select(
        "location", F.col("shop_base").alias("m_shop"), F.col("fuel_base").alias("m_fuel"))
    return (stations.select("station_id", "location", F.lit(1).alias("_k"))
            .join(bases, "location", "left")
            .join(F.broadcast(fallback), "_k", "left")
            .select("station_id",
                    F.coalesce("m_shop", "fb_shop").cast("double").alias("shop_base"),
                    F.coalesce("m_fuel", "fb_fuel").cast("double").alias("fuel_base")))


def station_daily_targets(stations: DataFrame, market_bases: DataFrame, start: dt.date,
                          end: dt.date, holidays: Iterable[str | dt.date] = HOLIDAYS_2025,
                          scale: float = 1.0, seed: int = 42) -> DataFrame:
    """Shop and pump revenue targets per station and day: market base x scale
    x demand factor x one shared uniform draw in [0.95, 1.05]."""
    hol = [dt.date.fromisoformat(h) if isinstance(h, str) else h for h in holidays]
    days = (_station_bases(stations, market_bases)
            .select("station_id", "shop_base", "fuel_base", _days_of(start, end).alias("date")))
    noise = uniform_between(seed, "day_noise", DAY_NOISE[0], DAY_NOISE[1], "station_id", "date")
    level = F.lit(float(scale)) * demand_factor("date", hol) * noise
    return days.select("station_id", "date",
                       (F.col("shop_base") * level).alias("shop_target"),
                       (F.col("fuel_base") * level).alias("fuel_target"))


def _sale_key(seq: str) -> F.Column:
    days = F.datediff("date", F.lit(_EPOCH)).cast("bigint")
    return (F.col("station_id") * F.lit(100000) + days) * F.lit(1000) + F.col(seq)


def _sale_time(first_hour: int, last_hour: int, seed: int, name: str) -> F.Column:
    span = (last_hour - first_hour + 1) * 3600 - 1
    seconds = F.lit(first_hour * 3600) + uniform_int(seed, name, 0, span, "station_id", "date", "seq")
    return (F.col("date").cast("timestamp_ntz")
            + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)")))


def _expand(targets: DataFrame, lo: int, hi: int, seed: int, name: str) -> DataFrame:
    n = uniform_int(seed, name, lo, hi, "station_id", "date")
    spread = targets.repartition("station_id", "date")
    return (spread.withColumn("n", n)
            .withColumn("seq", F.explode(F.sequence(F.lit(1), F.col("n")))))


def _clamp(x: F.Column, lo, hi) -> F.Column:
    return F.greatest(F.lit(lo) if not isinstance(lo, F.Column) else lo,
                      F.least(F.lit(hi) if not isinstance(hi, F.Column) else hi, x))


def generate_fuel_sales(targets: DataFrame, seed: int, now: dt.datetime) -> DataFrame:
    """Synthetic pump sales sized to each station-day's pump revenue target."""
    rows = _expand(targets, *FUEL_SALES_PER_DAY, seed, "fuel_count")
    keys = ("station_id", "date", "seq")
    grade = pick(list(FUEL_BASE_PRICES), seed, "fuel_type", *keys)
    base = F.element_at(F.create_map(*[x for g, p in FUEL_BASE_PRICES.items()
                                       for x in (F.lit(g), F.lit(p))]), grade)
    rows = rows.withColumn("fuel_type", grade).withColumn(
        "price_per_gallon",
        F.round(base + uniform_between(seed, "price", -PRICE_NOISE, PRICE_NOISE, *keys), 3)
        .cast("decimal(6,3)"))
    raw_gallons = (F.col("fuel_target") / F.col("n")
                   * uniform_between(seed, "gallons", AMOUNT_NOISE[0], AMOUNT_NOISE[1], *keys)
                   / F.col("price_per_gallon").cast("double"))
    rows = rows.withColumn("gallons", F.round(_clamp(raw_gallons, *GALLONS_RANGE), 3)
                           .cast("decimal(10,3)"))
    return rows.select(
        _sale_key("seq").alias("sale_id"), "station_id",
        _sale_time(FUEL_HOURS[0], FUEL_HOURS[1], seed, "fuel_second").alias("transaction_date"),
        "fuel_type", "gallons", "price_per_gallon",
        F.round(F.col("gallons") * F.col("price_per_gallon"), 2).cast("decimal(10,2)")
        .alias("total_amount"),
        pick(PAYMENT_METHODS, seed, "fuel_payment", *keys).alias("payment_method"),
        ntz(now).alias("created_at"))


def _catalogue(products: DataFrame) -> tuple[DataFrame, int]:
    """Categories numbered 1..k with their products as an array (the
    catalogue is a few dozen rows)."""
    per_cat = (products.groupBy("category")
               .agg(F.sort_array(F.collect_list(F.struct("product_name", "min_price", "max_price")))
                    .alias("items")))
    numbered = per_cat.withColumn("cat_idx", F.row_number().over(Window.orderBy("category")))
    return numbered, products.select("category").distinct().count()


def generate_store_sales(targets: DataFrame, products: DataFrame, seed: int,
                         now: dt.datetime) -> DataFrame:
    """Synthetic one-product shop sales sized to each station-day's shop
    revenue target; prices stay within the product's catalogue range."""
    catalogue, n_categories = _catalogue(products)
    keys = ("station_id", "date", "seq")
    rows = (_expand(targets, *STORE_SALES_PER_DAY, seed, "store_count")
            .withColumn("cat_idx", uniform_int(seed, "category", 1, n_categories, *keys))
            .join(catalogue, "cat_idx", "inner"))
    pos = F.floor(uniform(seed, "product", *keys) * F.size("items")).cast("int") + 1
    item = F.element_at("items", pos)
    qty = uniform_int(seed, "quantity", QUANTITY_RANGE[0], QUANTITY_RANGE[1], *keys)
    rows = rows.withColumn("item", item).withColumn("quantity", qty)
    raw_price = (F.col("shop_target") / F.col("n")
                 * uniform_between(seed, "unit_price", AMOUNT_NOISE[0], AMOUNT_NOISE[1], *keys)
                 / F.col("quantity"))
    price = F.round(_clamp(raw_price, F.col("item.min_price").cast("double"),
                           F.col("item.max_price").cast("double")), 2).cast("decimal(8,2)")
    rows = rows.withColumn("unit_price", price)
    return rows.select(
        _sale_key("seq").alias("sale_id"), "station_id",
        _sale_time(STORE_HOURS[0], STORE_HOURS[1], seed, "store_second").alias("transaction_date"),
        F.col("category").alias("product_category"),
        F.col("item.product_name").alias("product_name"), "quantity", "unit_price",
        (F.col("unit_price") * F.col("quantity")).cast("decimal(10,2)").alias("total_amount"),
        pick(PAYMENT_METHODS, seed, "store_payment", *keys).alias("payment_method"),
        ntz(now).alias("created_at"))


def generate_inventory(stations: DataFrame, products: DataFrame, seed: int,
                       now: dt.datetime) -> DataFrame:
    """Synthetic stock snapshot: one row per station and catalogue product."""
    width = products.agg((F.max("product_id") + 1).alias("_width"))
    rows = stations.select("station_id").crossJoin(
        products.select("product_id", "product_name", "category").crossJoin(width))
    keys = ("station_id", "product_name")
    ts = ntz(now)
    return rows.select(
        (F.col("station_id") * F.col("_width") + F.col("product_id")).cast("bigint").alias("inventory_id"),
        "station_id", "product_name", "category",
        uniform_int(seed, "stock", *STOCK_RANGE, *keys).alias("current_stock"),
        uniform_int(seed, "min_stock", *MIN_STOCK_RANGE, *keys).alias("min_stock_level"),
        uniform_int(seed, "max_stock", *MAX_STOCK_RANGE, *keys).alias("max_stock_level"),
        F.round(uniform_between(seed, "unit_cost", *UNIT_COST_RANGE, *keys), 2)
        .cast("decimal(8,2)").alias("unit_cost"),
        ts.alias("last_restocked"), ts.alias("created_at"), ts.alias("updated_at"))


def generate_fuel_inventory(stations: DataFrame, seed: int, now: dt.datetime) -> DataFrame:
    """Synthetic tanks: one 12,000-gallon tank per station and fuel grade."""
    grades = list(FUEL_BASE_PRICES)
    rows = stations.select("station_id", F.posexplode(F.array(*[F.lit(g) for g in grades]))
                           .alias("pos", "fuel_type"))
    keys = ("station_id", "fuel_type")
    ts = ntz(now)
    days_ago = uniform_int(seed, "delivery_days", *DELIVERY_DAYS_AGO, *keys)
    return rows.select(
        (F.col("station_id") * F.lit(10) + F.col("pos") + 1).cast("bigint").alias("fuel_inventory_id"),
        "station_id", "fuel_type",
        F.lit(TANK_CAPACITY).cast("decimal(12,2)").alias("tank_capacity"),
        F.round(uniform_between(seed, "level", *TANK_LEVEL_RANGE, *keys), 2)
        .cast("decimal(12,2)").alias("current_level"),
        (ts - F.make_dt_interval(days_ago)).alias("last_delivery_date"),
        F.round(uniform_between(seed, "delivery_gallons", *DELIVERY_GALLONS_RANGE, *keys), 2)
        .cast("decimal(12,2)").alias("last_delivery_gallons"),
        F.lit(None).cast("timestamp_ntz").alias("next_delivery_date"),
        ts.alias("created_at"), ts.alias("updated_at"))
