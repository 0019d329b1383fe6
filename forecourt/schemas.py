"""Declared schemas of the raw tables, with column length limits and defaults.

Types follow the transactional database the data comes from: money and volumes
are exact decimals, timestamps are wall-clock ``timestamp_ntz``.  Keys are
widened to ``bigint``.  Length limits (``VARCHAR(n)``) are not enforced by
Parquet, so :func:`forecourt.operators.quality.check_column_limits` reports
values that exceed them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType,
)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


TS = TimestampNTZType()

STATIONS = _schema(
    ("station_id", LongType(), False),
    ("station_name", StringType(), False),
    ("location", StringType(), False),
    ("address", StringType(), True),
    ("city", StringType(), True),
    ("state", StringType(), True),
    ("zip_code", StringType(), True),
    ("lat", DecimalType(10, 8), True),
    ("lon", DecimalType(11, 8), True),
    ("opened_date", DateType(), True),
    ("is_active", BooleanType(), True),
    ("created_at", TS, True),
    ("updated_at", TS, True),
)

FUEL_SALES = _schema(
    ("sale_id", LongType(), False),
    ("station_id", LongType(), True),
    ("transaction_date", TS, False),
    ("fuel_type", StringType(), False),
    ("gallons", DecimalType(10, 3), False),
    ("price_per_gallon", DecimalType(6, 3), False),
    ("total_amount", DecimalType(10, 2), False),
    ("payment_method", StringType(), True),
    ("created_at", TS, True),
)

STORE_SALES = _schema(
    ("sale_id", LongType(), False),
    ("station_id", LongType(), True),
    ("transaction_date", TS, False),
    ("product_category", StringType(), True),
    ("product_name", StringType(), True),
    ("quantity", IntegerType(), False),
    ("unit_price", DecimalType(8, 2), False),
    ("total_amount", DecimalType(10, 2), False),
    ("payment_method", StringType(), True),
    ("created_at", TS, True),
)

INVENTORY = _schema(
    ("inventory_id", LongType(), False),
    ("station_id", LongType(), True),
    ("product_name", StringType(), False),
    ("category", StringType(), True),
    ("current_stock", IntegerType(), False),
    ("min_stock_level", IntegerType(), True),
    ("max_stock_level", IntegerType(), True),
    ("unit_cost", DecimalType(8, 2), True),
    ("last_restocked", TS, True),
    ("created_at", TS, True),
    ("updated_at", TS, True),
)

FUEL_INVENTORY = _schema(
    ("fuel_inventory_id", LongType(), False),
    ("station_id", LongType(), True),
    ("fuel_type", StringType(), False),
    ("tank_capacity", DecimalType(12, 2), True),
    ("current_level", DecimalType(12, 2), True),
    ("last_delivery_date", TS, True),
    ("last_delivery_gallons", DecimalType(12, 2), True),
    ("next_delivery_date", TS, True),
    ("created_at", TS, True),
    ("updated_at", TS, True),
)

EMPLOYEES = _schema(
    ("employee_id", LongType(), False),
    ("station_id", LongType(), True),
    ("first_name", StringType(), False),
    ("last_name", StringType(), False),
    ("position", StringType(), True),
    ("hire_date", DateType(), True),
    ("hourly_rate", DecimalType(6, 2), True),
    ("is_active", BooleanType(), True),
    ("created_at", TS, True),
    ("updated_at", TS, True),
)

EMPLOYEE_SHIFTS = _schema(
    ("shift_id", LongType(), False),
    ("employee_id", LongType(), True),
    ("station_id", LongType(), True),
    ("shift_date", DateType(), False),
    ("clock_in", TS, True),
    ("clock_out", TS, True),
    ("hours_worked", DecimalType(5, 2), True),
    ("created_at", TS, True),
)

LOYALTY_CUSTOMERS = _schema(
    ("customer_id", LongType(), False),
    ("email", StringType(), True),
    ("phone", StringType(), True),
    ("first_name", StringType(), True),
    ("last_name", StringType(), True),
    ("signup_date", DateType(), True),
    ("points_balance", IntegerType(), True),
    ("tier", StringType(), True),
    ("created_at", TS, True),
    ("updated_at", TS, True),
)

DASHBOARD_METRICS = _schema(
    ("metric_name", StringType(), False),
    ("metric_value", StringType(), True),
    ("updated_at", TS, True),
)

PRODUCTS = _schema(
    ("product_id", LongType(), False),
    ("product_name", StringType(), False),
    ("category", StringType(), False),
    ("min_price", DecimalType(8, 2), False),
    ("max_price", DecimalType(8, 2), False),
)

MARKET_BASES = _schema(
    ("location", StringType(), False),
    ("shop_base", DecimalType(10, 2), False),
    ("fuel_base", DecimalType(10, 2), False),
)

# The month-partitioned sales lake: the six documented columns plus the month.
LAKE_FUEL_SALES = _schema(
    ("station_id", LongType(), True),
    ("transaction_date", TS, True),
    ("fuel_type", StringType(), True),
    ("gallons", DecimalType(10, 3), True),
    ("price_per_gallon", DecimalType(6, 3), True),
    ("total_amount", DecimalType(10, 2), True),
    ("txn_month", StringType(), True),
)

TABLES: dict[str, StructType] = {
    "stations": STATIONS,
    "fuel_sales": FUEL_SALES,
    "store_sales": STORE_SALES,
    "inventory": INVENTORY,
    "fuel_inventory": FUEL_INVENTORY,
    "employees": EMPLOYEES,
    "employee_shifts": EMPLOYEE_SHIFTS,
    "loyalty_customers": LOYALTY_CUSTOMERS,
    "dashboard_metrics": DASHBOARD_METRICS,
    "products": PRODUCTS,
    "market_bases": MARKET_BASES,
}

# Primary key of each table.
KEYS: dict[str, str] = {
    "stations": "station_id",
    "fuel_sales": "sale_id",
    "store_sales": "sale_id",
    "inventory": "inventory_id",
    "fuel_inventory": "fuel_inventory_id",
    "employees": "employee_id",
    "employee_shifts": "shift_id",
    "loyalty_customers": "customer_id",
    "dashboard_metrics": "metric_name",
    "products": "product_id",
    "market_bases": "location",
}

# Declared VARCHAR lengths of the source schema: (table, column, max characters).
COLUMN_LIMITS: list[tuple[str, str, int]] = [
    ("stations", "station_name", 100),
    ("stations", "location", 50),
    ("stations", "city", 50),
    ("stations", "state", 2),
    ("stations", "zip_code", 10),
    ("fuel_sales", "fuel_type", 20),
    ("fuel_sales", "payment_method", 20),
    ("store_sales", "product_category", 50),
    ("store_sales", "product_name", 100),
    ("store_sales", "payment_method", 20),
    ("inventory", "product_name", 100),
    ("inventory", "category", 50),
    ("fuel_inventory", "fuel_type", 20),
    ("dashboard_metrics", "metric_name", 100),
    ("dashboard_metrics", "metric_value", 255),
]

PEOPLE_LIMITS: list[tuple[str, str, int]] = [
    ("employees", "first_name", 50),
    ("employees", "last_name", 50),
    ("employees", "position", 50),
    ("loyalty_customers", "email", 100),
    ("loyalty_customers", "phone", 20),
    ("loyalty_customers", "first_name", 50),
    ("loyalty_customers", "last_name", 50),
    ("loyalty_customers", "tier", 20),
]

# Column defaults applied when an insert omits the column.  ``"now"`` means the
# load time passed in by the caller; every other omitted column is NULL.
DEFAULTS: dict[str, dict[str, object]] = {
    "stations": {"state": "TX", "is_active": True, "created_at": "now", "updated_at": "now"},
    "fuel_sales": {"created_at": "now"},
    "store_sales": {"created_at": "now"},
    "inventory": {"created_at": "now", "updated_at": "now"},
    "fuel_inventory": {"created_at": "now", "updated_at": "now"},
    "dashboard_metrics": {"updated_at": "now"},
    "employees": {"is_active": True, "created_at": "now", "updated_at": "now"},
    "employee_shifts": {"created_at": "now"},
    "loyalty_customers": {"points_balance": 0, "tier": "Bronze", "created_at": "now", "updated_at": "now"},
}

# Foreign keys to the station dimension: (table, key column, row id column).
STATION_REFERENCES: list[tuple[str, str]] = [
    ("fuel_sales", "sale_id"),
    ("store_sales", "sale_id"),
    ("inventory", "inventory_id"),
    ("fuel_inventory", "fuel_inventory_id"),
]
