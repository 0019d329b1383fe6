"""Data-quality checks.  Row-returning checks list offenders, so an empty
result is a pass; counting checks return one row per assertion, also when it
passes.

Scale: NULL and length checks of one table share a single scan with one
conditional count per column.  Uniqueness checks shuffle the key column only.
Reference checks anti-join the child keys against the (size-checked,
broadcast) station ids.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt import schemas
from forecourt.functions.calendar import ntz
from forecourt.operators.staging import distinct_sales

ACCEPTED_FUEL_TYPES = ["REGULAR", "PREMIUM", "DIESEL"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# --- generic checks --------------------------------------------------------------

def check_unique(df: DataFrame, cols: list[str] | str) -> DataFrame:
    """Non-NULL key values occurring more than once, with their row counts."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    return (df.dropna(subset=cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values: list[str]) -> DataFrame:
    """Non-NULL values of ``col`` outside ``values`` (exact match), with counts."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(values))
            .groupBy(col).agg(F.count(F.lit(1)).alias("sales")))


def check_foreign_key(child: DataFrame, parent: DataFrame, key: str,
                      parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL ``key`` has no parent row."""
    parent_ids = (parent.select(F.col(parent_key or key).alias("_parent_key"))
                  .where(F.col("_parent_key").isNotNull()).distinct())
    return (child.where(F.col(key).isNotNull())
            .join(parent_ids, F.col(key) == F.col("_parent_key"), "left_anti"))


# --- published checks ------------------------------------------------------------

def check_unique_keys(stations: DataFrame, fuel: DataFrame, store: DataFrame) -> DataFrame:
    """Keys of the raw station and sales tables that occur more than once, as
    stored (repeated deliveries are reported)."""
    parts = []
    for table, df, key in [("stations", stations, "station_id"),
                           ("fuel_sales", fuel, "sale_id"),
                           ("store_sales", store, "sale_id")]:
        parts.append(check_unique(df.select(key), key).select(
            F.lit(table).alias("table_name"), F.lit(key).alias("column_name"),
            F.col(key).cast("bigint").alias("key_value"), "occurrences"))
    return _union(parts)


def _null_counts(table: str, df: DataFrame, cols: list[str]) -> DataFrame:
    """One scan of ``df``: a (table, column, null_rows) row per column."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {stack}) AS (column_name, null_rows)").select(
        F.lit(table).alias("table_name"), "column_name", "null_rows")


def check_not_null_keys(stations: DataFrame, fuel: DataFrame, store: DataFrame) -> DataFrame:
    """NULL counts of the key and station columns declared non-NULL."""
    return _union([
        _null_counts("stations", stations, ["station_id"]),
        _null_counts("fuel_sales", fuel, ["sale_id", "station_id"]),
        _null_counts("store_sales", store, ["sale_id", "station_id"]),
    ])


def check_accepted_fuel_types(stg_fuel: DataFrame) -> DataFrame:
    """Cleaned fuel types outside the three accepted grades, with sale counts."""
    return check_accepted_values(stg_fuel, "fuel_type", ACCEPTED_FUEL_TYPES)


def check_station_references(stations: DataFrame, fuel: DataFrame, store: DataFrame,
                             inventory: DataFrame, fuel_inventory: DataFrame) -> DataFrame:
    """Rows of sales, stock and tank tables whose non-NULL station id names no
    station, once per row id."""
    children = {"fuel_sales": fuel, "store_sales": store, "inventory": inventory,
                "fuel_inventory": fuel_inventory}
    parts = []
    for table, id_col in schemas.STATION_REFERENCES:
        df = children[table].select(F.lit(table).alias("table_name"),
                                    F.col(id_col).alias("row_id"), "station_id")
        parts.append(df)
    dangling = check_foreign_key(_union(parts), stations, "station_id")
    return dangling.select("table_name", "row_id", "station_id").distinct()


def quality_gate(fuel: DataFrame, stations: DataFrame, now: dt.datetime) -> DataFrame:
    """The nightly gate over whole tables: negative and future-dated pump sales
    (each must be 0) and active stations (informational).  Shop sales are not
    checked.  Pump sales are read once for both counts."""
    now_ts = ntz(now)
    negative = F.col("total_amount") < 0
    future = F.col("transaction_date") > now_ts
    suspects = distinct_sales(fuel.where(negative | future).select(
        "sale_id", "total_amount", "transaction_date"))
    sales = (suspects.agg(F.count_if(negative).alias("neg"), F.count_if(future).alias("fut"))
             .selectExpr("stack(2, 'no_negative_sales', neg, 'no_future_dates', fut) "
                         "AS (check_name, observed)"))
    active = stations.agg(F.count_if(F.col("is_active") == F.lit(True)).alias("act"))
    rows = sales.unionByName(
        active.select(F.lit("active_stations").alias("check_name"), F.col("act").alias("observed")))
    return rows.select("check_name", "observed",
                       F.when(F.col("check_name") == "active_stations", F.lit(True))
                       .otherwise(F.col("observed") == 0).alias("passed"))


ROW_COUNT_MINIMUMS = {"fuel_sales": 10, "store_sales": 10, "fct_daily_sales": 10, "stations": 1}


def check_row_counts(tables: dict[str, DataFrame],
                     minimums: dict[str, int] = ROW_COUNT_MINIMUMS) -> DataFrame:
    """Row count of each named table (as stored) against its minimum."""
    parts = [tables[name].agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count",
                     F.lit(minimum).cast("bigint").alias("minimum"))
             for name, minimum in minimums.items()]
    return _union(parts).withColumn("passed", F.col("row_count") >= F.col("minimum"))


def _rule_rows(table: str, df: DataFrame, key: str | None, not_null: list[str],
               accepted: dict[str, list[str]]) -> list[DataFrame]:
    """Assertion rows of one table.

    With a ``key``, all assertions come from one grouping by the key: each group
    knows its row count, its NULL rows and its values that are not accepted, and
    the groups are then folded into totals.  Staged sales are already partitioned
    on ``sale_id`` by their de-duplication, so that grouping adds no shuffle.
    The totals are turned into rows with one ``stack``, so the table is read
    once for all of them.
    """
    def as_rows(totals: DataFrame, checks: list[tuple[str, str, str]]) -> DataFrame:
        args = ", ".join(f"'{col}', '{rule}', CAST(coalesce(`{total}`, 0) AS BIGINT)"
                         for col, rule, total in checks)
        return totals.selectExpr(
            f"stack({len(checks)}, {args}) AS (column_name, rule, failures)").select(
            F.lit(table).alias("table_name"), "column_name", "rule", "failures")

    def refused(c: str) -> Column:
        return F.when(~F.col(c).isin(accepted[c]), F.struct(F.lit(c).alias("column"), F.col(c).alias("value")))

    nulls = [(c, "not_null", f"_null_{c}") for c in not_null]
    if not key:
        return [as_rows(df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in not_null]), nulls)]
    others = [c for c in not_null if c != key]
    groups = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"),
                                 *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in others],
                                 *[F.collect_set(refused(c)).alias(f"_refused_{c}") for c in accepted])
    # A group comes once for each value it may not have; its counts are taken from the first row.
    first = F.lit(True)
    if accepted:
        groups = groups.select("*", F.posexplode_outer(F.concat(*[f"_refused_{c}" for c in accepted])).alias("_at", "_value"))
        first = F.coalesce("_at", F.lit(0)) == 0
    totals = groups.agg(
        F.count_if(first & F.col(key).isNotNull() & (F.col("_rows") > 1)).alias("_dup_keys"),
        F.sum(F.when(first & F.col(key).isNull(), F.col("_rows"))).alias(f"_null_{key}"),
        *[F.sum(F.when(first, F.col(f"_null_{c}"))).alias(f"_null_{c}") for c in others],
        *[F.count_distinct(F.when(F.col("_value.column") == c, F.col("_value.value"))).alias(f"_refused_{c}")
          for c in accepted])
    return [as_rows(totals, [(key, "unique", "_dup_keys"), *nulls,
                             *[(c, "accepted_values", f"_refused_{c}") for c in accepted]])]


def run_test_suite(stations: DataFrame, fuel: DataFrame, store: DataFrame,
                   stg_fuel: DataFrame, stg_store: DataFrame,
                   performance: DataFrame) -> DataFrame:
    """The sixteen declared column assertions on raw sources, staging outputs
    and the performance mart; one row per assertion with its failure count.

    ``unique`` and ``accepted_values`` count offending distinct values,
    ``not_null`` counts NULL rows.  A table's uniqueness and NULL checks
    share one pass (see :func:`_rule_rows`).
    """
    rows = []
    rows += _rule_rows("stations", stations, "station_id", ["station_id"], {})
    rows += _rule_rows("fuel_sales", fuel, "sale_id", ["sale_id", "station_id"], {})
    rows += _rule_rows("store_sales", store, "sale_id", ["sale_id", "station_id"], {})
    rows += _rule_rows("stg_fuel_sales", stg_fuel, "sale_id", ["sale_id", "fuel_type"],
                       {"fuel_type": ACCEPTED_FUEL_TYPES})
    rows += _rule_rows("stg_store_sales", stg_store, "sale_id", ["sale_id"], {})
    rows += _rule_rows("daily_station_performance", performance, None, ["station_name", "date"], {})
    return _union(rows)


def check_column_limits(tables: dict[str, DataFrame],
                        limits: list[tuple[str, str, int]] = schemas.COLUMN_LIMITS) -> DataFrame:
    """Per declared length limit, the rows whose text has more characters than
    the limit.  One scan per table; NULL never violates."""
    by_table: dict[str, list[tuple[str, int]]] = {}
    for table, column, n in limits:
        by_table.setdefault(table, []).append((column, n))
    parts = []
    for table, cols in by_table.items():
        counts = tables[table].agg(*[F.count_if(F.char_length(c) > n).alias(c) for c, n in cols])
        stack = ", ".join(f"'{c}', {n}, `{c}`" for c, n in cols)
        parts.append(counts.selectExpr(
            f"stack({len(cols)}, {stack}) AS (column_name, max_length, violations)")
            .select(F.lit(table).alias("table_name"), "column_name",
                    F.col("max_length").cast("int").alias("max_length"), "violations"))
    return _union(parts)


def _first_failure(tests: list[tuple[Column, str]]) -> Column:
    expr = None
    for cond, reason in tests:
        expr = F.when(cond, reason) if expr is None else expr.when(cond, reason)
    return expr


def quarantine_rejected_sales(fuel: DataFrame, store: DataFrame) -> DataFrame:
    """Every distinct raw sale that staging drops, with the first failing test
    as its reason, so no sale disappears silently."""
    fuel_reason = _first_failure([
        (F.col("gallons") <= 0, "non_positive_gallons"),
        (F.col("total_amount") <= 0, "non_positive_amount"),
        (F.col("transaction_date").isNull(), "missing_transaction_date"),
    ])
    store_reason = _first_failure([
        (F.col("quantity") <= 0, "non_positive_quantity"),
        (F.col("total_amount") <= 0, "non_positive_amount"),
        (F.col("transaction_date").isNull(), "missing_transaction_date"),
    ])
    f = distinct_sales(fuel.select("sale_id", "gallons", "total_amount", "transaction_date")
                       .where(fuel_reason.isNotNull()))
    s = distinct_sales(store.select("sale_id", "quantity", "total_amount", "transaction_date")
                       .where(store_reason.isNotNull()))
    return (f.select(F.lit("fuel_sales").alias("source"), "sale_id",
                     fuel_reason.alias("reason"), "total_amount")
            .unionByName(s.select(F.lit("store_sales").alias("source"), "sale_id",
                                  store_reason.alias("reason"), "total_amount")))


NIGHTLY_RUN_HOUR = 2


def late_arriving_sales(fuel: DataFrame, store: DataFrame,
                        run_hour: int = NIGHTLY_RUN_HOUR) -> DataFrame:
    """Per source, station and day: sales that reached the data after that
    day's nightly load (``created_at`` at or after the next day's run hour),
    their count, raw amount and last arrival."""
    def late(sales: DataFrame, source: str) -> DataFrame:
        cutoff = (F.to_date("transaction_date").cast("timestamp_ntz")
                  + F.make_dt_interval(F.lit(1), F.lit(run_hour)))
        return (distinct_sales(sales.select("sale_id", "station_id", "transaction_date",
                                            "total_amount", "created_at")
                               .where(F.col("created_at") >= cutoff))
                .groupBy(F.lit(source).alias("source"), "station_id",
                         F.to_date("transaction_date").alias("sale_date"))
                .agg(F.count(F.lit(1)).alias("late_sales"),
                     F.sum("total_amount").alias("late_amount"),
                     F.max("created_at").alias("last_arrival")))
    return late(fuel, "fuel_sales").unionByName(late(store, "store_sales"))


CHECK_UNIQUE_KEYS_SQL = """
SELECT 'stations' AS table_name, 'station_id' AS column_name, station_id AS key_value,
       count(*) AS occurrences FROM stations WHERE station_id IS NOT NULL
GROUP BY station_id HAVING count(*) > 1
UNION ALL
SELECT 'fuel_sales', 'sale_id', sale_id, count(*) FROM fuel_sales WHERE sale_id IS NOT NULL
GROUP BY sale_id HAVING count(*) > 1
UNION ALL
SELECT 'store_sales', 'sale_id', sale_id, count(*) FROM store_sales WHERE sale_id IS NOT NULL
GROUP BY sale_id HAVING count(*) > 1
"""

CHECK_NOT_NULL_KEYS_SQL = """
SELECT 'stations' AS table_name, 'station_id' AS column_name,
       count(*) FILTER (WHERE station_id IS NULL) AS null_rows FROM stations
UNION ALL SELECT 'fuel_sales', 'sale_id', count(*) FILTER (WHERE sale_id IS NULL) FROM fuel_sales
UNION ALL SELECT 'fuel_sales', 'station_id', count(*) FILTER (WHERE station_id IS NULL) FROM fuel_sales
UNION ALL SELECT 'store_sales', 'sale_id', count(*) FILTER (WHERE sale_id IS NULL) FROM store_sales
UNION ALL SELECT 'store_sales', 'station_id', count(*) FILTER (WHERE station_id IS NULL) FROM store_sales
"""

CHECK_STATION_REFERENCES_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'fuel_sales' AS table_name, sale_id AS row_id, station_id FROM fuel_sales
  UNION ALL SELECT 'store_sales', sale_id, station_id FROM store_sales
  UNION ALL SELECT 'inventory', inventory_id, station_id FROM inventory
  UNION ALL SELECT 'fuel_inventory', fuel_inventory_id, station_id FROM fuel_inventory
) c
WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT station_id FROM stations)
"""

CHECK_COLUMN_LIMITS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {n} AS max_length, "
    f"count(*) FILTER (WHERE length({c}) > {n}) AS violations FROM {t}"
    for t, c, n in schemas.COLUMN_LIMITS)

LATE_ARRIVING_SALES_SQL = """
WITH f AS (SELECT DISTINCT * FROM fuel_sales), s AS (SELECT DISTINCT * FROM store_sales),
late AS (
  SELECT 'fuel_sales' AS source, station_id, transaction_date, total_amount, created_at FROM f
  UNION ALL
  SELECT 'store_sales', station_id, transaction_date, total_amount, created_at FROM s)
SELECT source, station_id, CAST(transaction_date AS DATE) AS sale_date,
       count(*) AS late_sales, CAST(sum(total_amount) AS DECIMAL(20,2)) AS late_amount,
       max(created_at) AS last_arrival
FROM late
WHERE created_at >= CAST(CAST(transaction_date AS DATE) AS TIMESTAMP) + INTERVAL 26 HOUR
GROUP BY 1, 2, 3
"""

QUARANTINE_REJECTED_SALES_SQL = """
SELECT DISTINCT 'fuel_sales' AS source, sale_id,
       CASE WHEN gallons <= 0 THEN 'non_positive_gallons' ELSE 'non_positive_amount' END AS reason,
       total_amount
FROM fuel_sales WHERE gallons <= 0 OR total_amount <= 0
UNION ALL
SELECT DISTINCT 'store_sales', sale_id,
       CASE WHEN quantity <= 0 THEN 'non_positive_quantity' ELSE 'non_positive_amount' END,
       total_amount
FROM store_sales WHERE quantity <= 0 OR total_amount <= 0
"""
