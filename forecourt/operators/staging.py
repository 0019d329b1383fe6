"""Staging: cleaned sales and the station dimension.

Staging keeps each sale once (tills sometimes deliver a sale twice, as
identical rows), drops sales with a non-positive volume or amount, and
normalises the code-like text columns.  It adds calendar parts of the sale
time for the marts.

Scale: the only shuffle is the de-duplication on ``sale_id``.  Sale ids are
spread evenly, so no station or day can make one task hot, and the filter on
volume and amount is pushed into the Parquet scan before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.calendar import date_parts
from forecourt.functions.text import clean_code, strip_spaces


def distinct_sales(sales: DataFrame) -> DataFrame:
    """One row per ``sale_id``.  Repeated deliveries are identical in every
    column, so keeping any one copy keeps the sale unchanged."""
    return sales.dropDuplicates(["sale_id"])


def stg_fuel_sales(fuel: DataFrame) -> DataFrame:
    """Cleaned pump sales, one row per sale with positive gallons and amount.

    ``fuel_type`` and ``payment_method`` are stripped of spaces and
    upper-cased; unknown grades, unknown or NULL stations and future dates
    stay.  Adds the sale's date, year, month, day and hour.
    """
    kept = fuel.where((F.col("gallons") > 0) & (F.col("total_amount") > 0)
                      & F.col("transaction_date").isNotNull())
    return distinct_sales(kept).select(
        "sale_id", "station_id", "transaction_date",
        clean_code("fuel_type").alias("fuel_type"),
        F.round("gallons", 3).cast("decimal(10,3)").alias("gallons"),
        F.round("price_per_gallon", 3).cast("decimal(6,3)").alias("price_per_gallon"),
        F.round("total_amount", 2).cast("decimal(10,2)").alias("total_amount"),
        clean_code("payment_method").alias("payment_method"),
        "created_at",
        *date_parts("transaction_date", with_hour=True),
    )


def stg_store_sales(store: DataFrame) -> DataFrame:
    """Cleaned shop sales, one row per sale with positive quantity and amount.

    ``product_category`` and ``payment_method`` are stripped of spaces and
    upper-cased; ``product_name`` is only stripped.  Adds the sale's date,
    year, month and day (no hour).
    """
    kept = store.where((F.col("quantity") > 0) & (F.col("total_amount") > 0)
                       & F.col("transaction_date").isNotNull())
    return distinct_sales(kept).select(
        "sale_id", "station_id", "transaction_date",
        clean_code("product_category").alias("product_category"),
        strip_spaces("product_name").alias("product_name"),
        "quantity",
        F.round("unit_price", 2).cast("decimal(8,2)").alias("unit_price"),
        F.round("total_amount", 2).cast("decimal(10,2)").alias("total_amount"),
        clean_code("payment_method").alias("payment_method"),
        "created_at",
        *date_parts("transaction_date", with_hour=False),
    )


def stg_stations(stations: DataFrame) -> DataFrame:
    """The station dimension as the marts see it: all columns, unchanged,
    inactive stations included."""
    return stations.select(
        "station_id", "station_name", "location", "address", "city", "state",
        "zip_code", "lat", "lon", "opened_date", "is_active", "created_at", "updated_at",
    )


# DuckDB formulations of the staging views, used to test the DataFrame code.
STG_FUEL_SALES_SQL = """
SELECT DISTINCT sale_id, station_id, transaction_date,
       upper(trim(fuel_type, ' ')) AS fuel_type,
       CAST(round(gallons, 3) AS DECIMAL(10,3)) AS gallons,
       CAST(round(price_per_gallon, 3) AS DECIMAL(6,3)) AS price_per_gallon,
       CAST(round(total_amount, 2) AS DECIMAL(10,2)) AS total_amount,
       upper(trim(payment_method, ' ')) AS payment_method,
       created_at,
       CAST(transaction_date AS DATE) AS transaction_date_key,
       CAST(year(transaction_date) AS INTEGER) AS transaction_year,
       CAST(month(transaction_date) AS INTEGER) AS transaction_month,
       CAST(day(transaction_date) AS INTEGER) AS transaction_day,
       CAST(hour(transaction_date) AS INTEGER) AS transaction_hour
FROM fuel_sales
WHERE gallons > 0 AND total_amount > 0 AND transaction_date IS NOT NULL
"""

STG_STORE_SALES_SQL = """
SELECT DISTINCT sale_id, station_id, transaction_date,
       upper(trim(product_category, ' ')) AS product_category,
       trim(product_name, ' ') AS product_name,
       quantity,
       CAST(round(unit_price, 2) AS DECIMAL(8,2)) AS unit_price,
       CAST(round(total_amount, 2) AS DECIMAL(10,2)) AS total_amount,
       upper(trim(payment_method, ' ')) AS payment_method,
       created_at,
       CAST(transaction_date AS DATE) AS transaction_date_key,
       CAST(year(transaction_date) AS INTEGER) AS transaction_year,
       CAST(month(transaction_date) AS INTEGER) AS transaction_month,
       CAST(day(transaction_date) AS INTEGER) AS transaction_day
FROM store_sales
WHERE quantity > 0 AND total_amount > 0 AND transaction_date IS NOT NULL
"""

STG_STATIONS_SQL = """
SELECT station_id, station_name, location, address, city, state, zip_code, lat, lon,
       opened_date, is_active, created_at, updated_at
FROM stations
"""
