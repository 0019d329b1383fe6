"""One runnable function per published query: ``fn(spark, root) -> DataFrame``.

``root`` is a folder of raw Parquet tables (``stations.parquet``,
``fuel_sales.parquet`` ...).  Each function reads the tables it needs with
their declared types, applies the operator with the report parameters below
and returns the result, unevaluated, so callers choose the action.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import schemas
from forecourt.operators import (breaks, forecast, purchasing, quality, refunds,
                                 staging, synth)
from forecourt.config import scratch_path
from forecourt.functions.calendar import ntz
from forecourt.plans import jobs
from forecourt.sources.tables import scan_source as _scan
from forecourt.streaming import arrivals
from forecourt.streaming import daily_sales as stream_daily
from forecourt.streaming import lake_ingest as stream_lake

# Report parameters used by the runnable queries.
REPORT_AS_OF = dt.date(2025, 7, 1)              # nightly run date; reports the day before
REPORT_NOW = dt.datetime(2025, 12, 31, 2, 0, 0)  # clock time of job runs and checks
HISTORY_START = dt.date(2025, 1, 1)             # the sales year
HISTORY_END = dt.date(2025, 12, 31)
SUPPLY_START = dt.date(2025, 12, 1)             # window for recent fuel demand
SUPPLY_END = dt.date(2025, 12, 31)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return _scan(spark, root, name)


# --- staging -----------------------------------------------------------------

def stg_fuel_sales(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_fuel_sales(_t(spark, root, "fuel_sales"))


def stg_store_sales(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_store_sales(_t(spark, root, "store_sales"))


def stg_stations(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_stations(_t(spark, root, "stations"))


# --- marts -------------------------------------------------------------------


def _sold_between(sales: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Raw sales of a range of days.  Repeated deliveries are identical, so this may
    come before they are removed, and reaches the scan."""
    return sales.where((F.col("transaction_date") >= ntz(first))
                       & (F.col("transaction_date") < ntz(last + dt.timedelta(days=1))))


# --- nightly extracts and reports ----------------------------------------------


MIX_START = dt.date(2025, 7, 1)
MIX_END = dt.date(2025, 9, 30)
MIX_CREATED_SINCE = dt.datetime(2025, 7, 1, 0, 0, 0)


STATION_REVENUE_MIX_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM fuel_sales
           WHERE created_at >= TIMESTAMP '{MIX_CREATED_SINCE}'
             AND transaction_date >= TIMESTAMP '{MIX_START} 00:00:00'),
s AS (SELECT DISTINCT * FROM store_sales
      WHERE created_at >= TIMESTAMP '{MIX_CREATED_SINCE}'
        AND transaction_date >= TIMESTAMP '{MIX_START} 00:00:00'),
r AS (
  SELECT st.station_id, st.location,
         coalesce((SELECT sum(total_amount) FROM s WHERE s.station_id = st.station_id), 0) AS shop,
         coalesce((SELECT sum(total_amount) FROM f WHERE f.station_id = st.station_id), 0) AS fuel
  FROM stations st)
SELECT station_id, location, CAST(shop AS DECIMAL(20,2)) AS shop_revenue,
       CAST(fuel AS DECIMAL(20,2)) AS fuel_revenue, CAST(shop + fuel AS DECIMAL(21,2)) AS total_revenue,
       CASE WHEN shop + fuel > 0 THEN CAST(shop AS DOUBLE) / CAST(shop + fuel AS DOUBLE) * 100 ELSE 0 END
         AS shop_pct,
       CASE WHEN shop + fuel > 0 THEN CAST(fuel AS DOUBLE) / CAST(shop + fuel AS DOUBLE) * 100 ELSE 0 END
         AS fuel_pct,
       CAST(shop + fuel AS DOUBLE) / {(MIX_END - MIX_START).days + 1} AS avg_daily_revenue
FROM r
"""

OPS_STATUS_SQL = """
WITH w AS (
  SELECT max(metric_value) FILTER (WHERE metric_name = 'etl_last_run') AS etl_last_run,
         max(metric_value) FILTER (WHERE metric_name = 'etl_fuel_count') AS etl_fuel_count,
         max(metric_value) FILTER (WHERE metric_name = 'etl_store_count') AS etl_store_count,
         max(metric_value) FILTER (WHERE metric_name = 'etl_next_run') AS etl_next_run,
         max(metric_value) FILTER (WHERE metric_name = 'inv_last_run') AS inv_last_run,
         max(metric_value) FILTER (WHERE metric_name = 'inv_fuel_alerts') AS inv_fuel_alerts,
         max(metric_value) FILTER (WHERE metric_name = 'inv_stock_alerts') AS inv_stock_alerts,
         max(metric_value) FILTER (WHERE metric_name = 'dbt_last_run') AS dbt_last_run,
         max(metric_value) FILTER (WHERE metric_name = 'dbt_staging_models') AS dbt_staging_models,
         max(metric_value) FILTER (WHERE metric_name = 'dbt_mart_models') AS dbt_mart_models,
         max(metric_value) FILTER (WHERE metric_name = 'dbt_tests') AS dbt_tests
  FROM dashboard_metrics),
p AS (
  SELECT *, TRY_CAST(regexp_replace(etl_fuel_count, '^\\s+|\\s+$', '', 'g') AS BIGINT) AS efc,
         TRY_CAST(regexp_replace(etl_store_count, '^\\s+|\\s+$', '', 'g') AS BIGINT) AS esc,
         TRY_CAST(regexp_replace(inv_fuel_alerts, '^\\s+|\\s+$', '', 'g') AS BIGINT) AS ifa,
         TRY_CAST(regexp_replace(inv_stock_alerts, '^\\s+|\\s+$', '', 'g') AS BIGINT) AS isa,
         TRY_CAST(regexp_replace(dbt_staging_models, '^\\s+|\\s+$', '', 'g') AS BIGINT) AS dsm,
         TRY_CAST(regexp_replace(dbt_mart_models, '^\\s+|\\s+$', '', 'g') AS BIGINT) AS dmm,
         TRY_CAST(regexp_replace(dbt_tests, '^\\s+|\\s+$', '', 'g') AS BIGINT) AS dt
  FROM w)
SELECT etl_last_run, coalesce(etl_last_run = 'Success', false) AS etl_ok,
       efc AS etl_fuel_count, esc AS etl_store_count,
       CASE WHEN etl_next_run IS NULL OR etl_next_run = '' THEN 'Not Scheduled' ELSE etl_next_run END
         AS etl_next_run,
       inv_last_run, coalesce(inv_last_run = 'Success', false) AS inv_ok,
       ifa AS inv_fuel_alerts, isa AS inv_stock_alerts, ifa + isa AS inv_alerts_total,
       coalesce(ifa + isa = 0, false) AS inv_healthy,
       dbt_last_run, coalesce(dbt_last_run = 'Success', false) AS dbt_ok,
       dsm AS dbt_staging_models, dmm AS dbt_mart_models, dt AS dbt_tests
FROM p
"""


# --- inventory -------------------------------------------------------------------


FUEL_DAYS_OF_SUPPLY_SQL = f"""
WITH stg_fuel_sales AS ({staging.STG_FUEL_SALES_SQL}),
t AS (SELECT station_id, upper(trim(fuel_type, ' ')) AS fuel_grade,
             CAST(sum(current_level) AS DECIMAL(22,2)) AS total_level
      FROM fuel_inventory WHERE station_id IS NOT NULL GROUP BY 1, 2),
d AS (SELECT station_id, fuel_type AS fuel_grade, sum(gallons) AS g FROM stg_fuel_sales
      WHERE transaction_date_key BETWEEN DATE '{SUPPLY_START}' AND DATE '{SUPPLY_END}'
      GROUP BY 1, 2)
SELECT t.station_id, t.fuel_grade, t.total_level,
       CAST(coalesce(d.g, 0) AS DOUBLE) / {(SUPPLY_END - SUPPLY_START).days + 1} AS avg_daily_gallons,
       CASE WHEN coalesce(d.g, 0) > 0
            THEN CAST(t.total_level AS DOUBLE)
                 / (CAST(d.g AS DOUBLE) / {(SUPPLY_END - SUPPLY_START).days + 1}) END AS days_of_supply
FROM t LEFT JOIN d ON t.station_id = d.station_id AND t.fuel_grade = d.fuel_grade
"""


# --- purchasing --------------------------------------------------------------------

def create_replenishment_orders(spark: SparkSession, root: str) -> DataFrame:
    return purchasing.replenishment_orders(_t(spark, root, "fuel_inventory"), _t(spark, root, "inventory"),
                                           _t(spark, root, "stations"))


def _store_sales_of_year(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_store_sales(_sold_between(_t(spark, root, "store_sales"), HISTORY_START, HISTORY_END))


def shop_gross_margin(spark: SparkSession, root: str) -> DataFrame:
    return purchasing.shop_gross_margin(_store_sales_of_year(spark, root), _t(spark, root, "inventory"))


def inventory_turnover(spark: SparkSession, root: str) -> DataFrame:
    return purchasing.inventory_turnover(_t(spark, root, "inventory"), _t(spark, root, "stations"),
                                         _store_sales_of_year(spark, root))


SHOP_GROSS_MARGIN_SQL = purchasing.shop_gross_margin_sql(HISTORY_START.isoformat(), HISTORY_END.isoformat())
INVENTORY_TURNOVER_SQL = purchasing.inventory_turnover_sql(HISTORY_START.isoformat(), HISTORY_END.isoformat())


# --- data quality ------------------------------------------------------------------

def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique_keys(_t(spark, root, "stations"), _t(spark, root, "fuel_sales"),
                                     _t(spark, root, "store_sales"))


def check_not_null_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null_keys(_t(spark, root, "stations"), _t(spark, root, "fuel_sales"),
                                       _t(spark, root, "store_sales"))


def check_accepted_fuel_types(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_accepted_fuel_types(stg_fuel_sales(spark, root))


def check_station_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_station_references(
        _t(spark, root, "stations"), _t(spark, root, "fuel_sales"), _t(spark, root, "store_sales"),
        _t(spark, root, "inventory"), _t(spark, root, "fuel_inventory"))


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_gate(_t(spark, root, "fuel_sales"), _t(spark, root, "stations"),
                                REPORT_NOW)


def check_column_limits(spark: SparkSession, root: str) -> DataFrame:
    names = sorted({t for t, _, _ in schemas.COLUMN_LIMITS})
    return quality.check_column_limits({n: _t(spark, root, n) for n in names})


def late_arriving_sales(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arriving_sales(_t(spark, root, "fuel_sales"), _t(spark, root, "store_sales"))


CHECK_ACCEPTED_FUEL_TYPES_SQL = f"""
WITH stg_fuel_sales AS ({staging.STG_FUEL_SALES_SQL})
SELECT fuel_type, count(*) AS sales FROM stg_fuel_sales
WHERE fuel_type IS NOT NULL AND fuel_type NOT IN ('REGULAR', 'PREMIUM', 'DIESEL')
GROUP BY fuel_type
"""

QUALITY_GATE_SQL = f"""
SELECT 'no_negative_sales' AS check_name, count(DISTINCT sale_id) AS observed,
       count(DISTINCT sale_id) = 0 AS passed FROM fuel_sales WHERE total_amount < 0
UNION ALL
SELECT 'no_future_dates', count(DISTINCT sale_id), count(DISTINCT sale_id) = 0
FROM fuel_sales WHERE transaction_date > TIMESTAMP '{REPORT_NOW}'
UNION ALL
SELECT 'active_stations', count(*) FILTER (WHERE is_active), true FROM stations
"""


# --- analytics -----------------------------------------------------------------------


def feed_outages(spark: SparkSession, root: str) -> DataFrame:
    return breaks.feed_outages(_t(spark, root, "fuel_sales"), _t(spark, root, "store_sales"), HISTORY_START, HISTORY_END)


def refund_matches(spark: SparkSession, root: str) -> DataFrame:
    return refunds.refund_matches(_t(spark, root, "fuel_sales"), _t(spark, root, "store_sales"))


STATION_LAST_SALE_SQL = f"""
WITH f AS (SELECT station_id, max(transaction_date) AS lf FROM fuel_sales
           WHERE transaction_date <= TIMESTAMP '{REPORT_NOW}' GROUP BY 1),
s AS (SELECT station_id, max(transaction_date) AS ls FROM store_sales
      WHERE transaction_date <= TIMESTAMP '{REPORT_NOW}' GROUP BY 1),
j AS (SELECT st.station_id, f.lf, s.ls,
             CAST(DATE '{REPORT_NOW.date()}' - CAST(greatest(f.lf, s.ls) AS DATE) AS INTEGER) AS d
      FROM stations st LEFT JOIN f USING (station_id) LEFT JOIN s USING (station_id))
SELECT station_id, lf AS last_fuel_sale, ls AS last_store_sale, d AS days_silent,
       coalesce(d > 1, true) AS silent FROM j
"""


# --- sources, lake and jobs ------------------------------------------------------------
# Jobs that write tables write them to a fresh folder under the session's shared
# checkpoint folder and return what they wrote, read back.

def scan_source(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "store_sales")


LAKE_DAY_AS_OF = REPORT_AS_OF
BACKFILL_START = dt.date(2025, 6, 25)
BACKFILL_END = dt.date(2025, 7, 5)
LAKE_FIRST_MONTH = "2025-01"
LAKE_LAST_MONTH = "2025-06"


def run_daily_etl(spark: SparkSession, root: str) -> DataFrame:
    """The nightly job over all raw sales.  Sales with refunds or a wrong clock among
    them fail its gate, which raises ``QualityGateFailed``."""
    metrics = scratch_path(spark, "metrics")
    jobs.copy_table(spark, _t(spark, root, "dashboard_metrics"), metrics)
    return jobs.run_daily_etl(spark, _t(spark, root, "stations"), _t(spark, root, "fuel_sales"),
                              _t(spark, root, "store_sales"), metrics, scratch_path(spark, "lake"),
                              scratch_path(spark, "report"), REPORT_AS_OF, REPORT_NOW)


def build_marts(spark: SparkSession, root: str) -> DataFrame:
    return jobs.build_marts(spark, _t(spark, root, "stations"), _t(spark, root, "fuel_sales"),
                            _t(spark, root, "store_sales"), scratch_path(spark, "marts"))


def run_model_build(spark: SparkSession, root: str) -> DataFrame:
    metrics = scratch_path(spark, "metrics")
    jobs.copy_table(spark, _t(spark, root, "dashboard_metrics"), metrics)
    return jobs.run_model_build(spark, _t(spark, root, "stations"), _t(spark, root, "fuel_sales"),
                                _t(spark, root, "store_sales"), metrics, scratch_path(spark, "marts"), REPORT_NOW)


def run_inventory_check(spark: SparkSession, root: str) -> DataFrame:
    metrics = scratch_path(spark, "metrics")
    jobs.copy_table(spark, _t(spark, root, "dashboard_metrics"), metrics)
    return jobs.run_inventory_check(spark, _t(spark, root, "stations"),
                                    _t(spark, root, "fuel_inventory"), _t(spark, root, "inventory"),
                                    metrics, scratch_path(spark, "inventory"), REPORT_NOW)


def seed_dashboard_metrics(spark: SparkSession, root: str) -> DataFrame:
    metrics = scratch_path(spark, "metrics")
    jobs.copy_table(spark, _t(spark, root, "dashboard_metrics"), metrics)
    return jobs.seed_dashboard_metrics(spark, metrics)


INCREMENT_PREVIOUS = dt.datetime(2025, 10, 1, 0, 0, 0)
INCREMENT_UPTO = dt.datetime(2025, 11, 1, 0, 0, 0)


def merge_daily_sales_increment(spark: SparkSession, root: str) -> DataFrame:
    fuel, store = _t(spark, root, "fuel_sales"), _t(spark, root, "store_sales")
    mart = scratch_path(spark, "station-day-mart")
    jobs.build_station_day_mart(spark, fuel, store, mart, INCREMENT_PREVIOUS)
    return jobs.merge_daily_sales_increment(spark, fuel, store, mart, INCREMENT_PREVIOUS,
                                            INCREMENT_UPTO)


def dedupe_redelivered_sales(spark: SparkSession, root: str) -> DataFrame:
    return jobs.dedupe_redelivered_sales(spark, _t(spark, root, "fuel_sales"),
                                         _t(spark, root, "store_sales"), scratch_path(spark, "dedupe"))


def quarantine_rejected_sales(spark: SparkSession, root: str) -> DataFrame:
    return jobs.stage_with_quarantine(spark, _t(spark, root, "fuel_sales"),
                                      _t(spark, root, "store_sales"), scratch_path(spark, "staged"))


_LAKE_ROWS = """
SELECT station_id, transaction_date, fuel_type, gallons, price_per_gallon, total_amount,
       strftime(transaction_date, '%Y-%m') AS txn_month
FROM (SELECT DISTINCT * FROM fuel_sales)
"""

LOAD_SALES_LAKE_SQL = _LAKE_ROWS
LOAD_DAY_TO_LAKE_SQL = _LAKE_ROWS
BACKFILL_LAKE_DAYS_SQL = _LAKE_ROWS

LAKE_MONTHLY_FUEL_SALES_SQL = f"""
SELECT txn_month, station_id, count(*) AS sales, CAST(sum(gallons) AS DECIMAL(20,3)) AS gallons,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
FROM ({_LAKE_ROWS}) WHERE txn_month BETWEEN '{LAKE_FIRST_MONTH}' AND '{LAKE_LAST_MONTH}'
GROUP BY 1, 2
"""


DEDUPE_REDELIVERED_SALES_SQL = """
SELECT 'fuel_sales' AS source, count(*) AS rows_in, count(DISTINCT sale_id) AS rows_out,
       count(*) - count(DISTINCT sale_id) AS copies_dropped FROM fuel_sales
UNION ALL
SELECT 'store_sales', count(*), count(DISTINCT sale_id), count(*) - count(DISTINCT sale_id)
FROM store_sales
"""

QUARANTINE_REJECTED_SALES_SQL = quality.QUARANTINE_REJECTED_SALES_SQL


# --- streaming --------------------------------------------------------------------------
# The sales tables are replayed as arrival-ordered landing folders, then streamed.

STREAM_SLICES = 6
STREAM_FILES = 8        # files in a micro-batch, so that the replay takes several


def _landed(spark: SparkSession, root: str) -> tuple[str, str]:
    """Landing folders of the pump and the shop sales."""
    fuel_landing, store_landing = scratch_path(spark, "landing-fuel"), scratch_path(spark, "landing-store")
    arrivals.replay_arrivals(_t(spark, root, "fuel_sales"), fuel_landing, STREAM_SLICES)
    arrivals.replay_arrivals(_t(spark, root, "store_sales"), store_landing, STREAM_SLICES)
    return fuel_landing, store_landing


def streaming_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return stream_daily.streaming_daily_sales(spark, *_landed(spark, root), scratch_path(spark, "stream-daily"),
                                              name=scratch_path(spark, "q").rsplit("/", 1)[-1], files_per_batch=STREAM_FILES)


def streaming_daily_sales_late_rows(spark: SparkSession, root: str) -> DataFrame:
    return stream_daily.streaming_late_sales(spark, *_landed(spark, root), scratch_path(spark, "stream-late"),
                                             name=scratch_path(spark, "q").rsplit("/", 1)[-1], files_per_batch=STREAM_FILES)


def streaming_lake_ingest(spark: SparkSession, root: str) -> DataFrame:
    landing = scratch_path(spark, "landing-fuel")
    arrivals.replay_arrivals(_t(spark, root, "fuel_sales"), landing, STREAM_SLICES)
    return stream_lake.streaming_lake_ingest(spark, landing, scratch_path(spark, "stream-lake"),
                                             name=scratch_path(spark, "q").rsplit("/", 1)[-1], files_per_batch=STREAM_FILES)


def streaming_quality_monitor(spark: SparkSession, root: str) -> DataFrame:
    landing = scratch_path(spark, "landing-fuel")
    arrivals.replay_arrivals(_t(spark, root, "fuel_sales"), landing, STREAM_SLICES)
    return stream_lake.streaming_quality_monitor(
        spark, landing, scratch_path(spark, "stream-monitor"),
        name=scratch_path(spark, "q").rsplit("/", 1)[-1], files_per_batch=STREAM_FILES)


_STAGED_SALES = """
WITH a AS (
  SELECT DISTINCT 'fuel' AS source, sale_id, station_id, CAST(transaction_date AS DATE) AS sale_date,
         gallons, total_amount, created_at
  FROM fuel_sales WHERE gallons > 0 AND total_amount > 0
  UNION ALL
  SELECT DISTINCT 'store', sale_id, station_id, CAST(transaction_date AS DATE), NULL, total_amount,
         created_at
  FROM store_sales WHERE quantity > 0 AND total_amount > 0)
"""

STREAMING_DAILY_SALES_LATE_ROWS_SQL = f"""
{_STAGED_SALES}
SELECT station_id, sale_date,
       count(*) FILTER (WHERE source = 'fuel') AS late_fuel_sales,
       coalesce(sum(gallons), 0) AS late_gallons,
       coalesce(sum(total_amount) FILTER (WHERE source = 'fuel'), 0) AS late_fuel_revenue,
       count(*) FILTER (WHERE source = 'store') AS late_store_sales,
       coalesce(sum(total_amount) FILTER (WHERE source = 'store'), 0) AS late_store_revenue,
       max(created_at) AS last_arrival
FROM a WHERE created_at >= CAST(sale_date + INTERVAL 3 DAY AS TIMESTAMP)
GROUP BY 1, 2
"""

STREAMING_DAILY_SALES_SQL = f"""
{_STAGED_SALES},
ok AS (SELECT * FROM a WHERE created_at IS NOT NULL
       AND created_at < CAST(sale_date + INTERVAL 3 DAY AS TIMESTAMP))
SELECT station_id, sale_date,
       count(*) FILTER (WHERE source = 'fuel') AS fuel_sales,
       CAST(coalesce(sum(gallons), 0) AS DECIMAL(20,3)) AS total_gallons,
       CAST(coalesce(sum(total_amount) FILTER (WHERE source = 'fuel'), 0) AS DECIMAL(20,2)) AS fuel_revenue,
       count(*) FILTER (WHERE source = 'store') AS store_sales,
       CAST(coalesce(sum(total_amount) FILTER (WHERE source = 'store'), 0) AS DECIMAL(20,2)) AS store_revenue,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(21,2)) AS total_revenue
FROM ok GROUP BY 1, 2
"""

STREAMING_LAKE_INGEST_SQL = """
SELECT sale_id, station_id, transaction_date, fuel_type, gallons, price_per_gallon, total_amount,
       strftime(transaction_date, '%Y-%m') AS txn_month
FROM (SELECT DISTINCT * FROM fuel_sales)
"""

STREAMING_QUALITY_MONITOR_SQL = """
SELECT date_trunc('hour', created_at) AS arrival_hour, count(*) AS arrived,
       count(*) FILTER (WHERE total_amount < 0) AS negative_amount,
       count(*) FILTER (WHERE transaction_date > created_at) AS future_dated,
       count(*) FILTER (WHERE upper(trim(fuel_type, ' ')) NOT IN ('REGULAR', 'PREMIUM', 'DIESEL'))
         AS unknown_grade
FROM (SELECT DISTINCT * FROM fuel_sales) WHERE created_at IS NOT NULL
GROUP BY 1
"""


# --- synthetic history --------------------------------------------------------------------

SYNTH_SEED = 42
SYNTH_NOW = dt.datetime(2025, 12, 31, 23, 0, 0)


def station_daily_targets(spark: SparkSession, root: str) -> DataFrame:
    return synth.station_daily_targets(_t(spark, root, "stations"), _t(spark, root, "market_bases"),
                                       HISTORY_START, HISTORY_END, seed=SYNTH_SEED)


def generate_fuel_sales(spark: SparkSession, root: str) -> DataFrame:
    return synth.generate_fuel_sales(station_daily_targets(spark, root), SYNTH_SEED, SYNTH_NOW)


def generate_store_sales(spark: SparkSession, root: str) -> DataFrame:
    return synth.generate_store_sales(station_daily_targets(spark, root),
                                      _t(spark, root, "products"), SYNTH_SEED, SYNTH_NOW)


def generate_inventory(spark: SparkSession, root: str) -> DataFrame:
    return synth.generate_inventory(_t(spark, root, "stations"), _t(spark, root, "products"),
                                    SYNTH_SEED, SYNTH_NOW)


def generate_fuel_inventory(spark: SparkSession, root: str) -> DataFrame:
    return synth.generate_fuel_inventory(_t(spark, root, "stations"), SYNTH_SEED, SYNTH_NOW)


def generate_sample_history(spark: SparkSession, root: str) -> DataFrame:
    return jobs.generate_sample_history(
        spark, _t(spark, root, "stations"), _t(spark, root, "market_bases"),
        _t(spark, root, "products"), scratch_path(spark, "history"), HISTORY_START, HISTORY_END,
        SYNTH_SEED, SYNTH_NOW)


# --- demand model --------------------------------------------------------------------------


# --- station reports built on the marts ------------------------------------------------------


_SEEDS = ",\n  ".join(f"('{k}', '{v}')" for k, v in jobs.SEED_METRICS.items())

SEED_DASHBOARD_METRICS_SQL = f"""
WITH seeds(metric_name, metric_value) AS (VALUES
  {_SEEDS})
SELECT metric_name, metric_value, updated_at FROM dashboard_metrics
UNION ALL
SELECT metric_name, metric_value, TIMESTAMP '1970-01-01 00:00:00' FROM seeds
WHERE metric_name NOT IN (SELECT metric_name FROM dashboard_metrics)
"""

