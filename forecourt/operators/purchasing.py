"""Purchasing: order lines for low tanks and shelves, what products earn, and how
often a market turns its stock over.

A product's stock is counted now and then; only the latest count is current.

Scale: sales are added up per station and product before they meet the stock
table, which grows with the number of stations only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import clean_code, strip_spaces
from forecourt.operators.inventory import low_tanks
from forecourt.operators.staging import STG_STORE_SALES_SQL

STOCK_VALUES = ["current_stock", "min_stock_level", "max_stock_level", "unit_cost"]
PRODUCT = ["station_id", "product_name"]


def current_stock(inventory: DataFrame) -> DataFrame:
    """The latest stock row of each station and product (name without outer spaces):
    greatest ``updated_at``, NULL lowest, then greatest ``inventory_id``."""
    latest = F.max_by(F.struct(*STOCK_VALUES), F.struct("updated_at", "inventory_id"))
    return (inventory.groupBy("station_id", strip_spaces("product_name").alias("product_name"))
            .agg(latest.alias("latest")).select(*PRODUCT, "latest.*"))


def replenishment_orders(fuel_inventory: DataFrame, inventory: DataFrame, stations: DataFrame) -> DataFrame:
    """One order line per station and grade with low tanks (gallons to fill them), and
    per station and product below its minimum (units up to its maximum, and their cost).

    The quantity is NULL where the maximum is unknown or not above the stock.
    """
    fuel = (low_tanks(fuel_inventory, stations)
            .groupBy("station_id", clean_code("fuel_type").alias("item"))
            .agg(F.sum(F.col("tank_capacity") - F.col("current_level")).alias("quantity"))
            .select(F.lit("fuel").alias("kind"), "station_id", "item",
                    F.col("quantity").cast("decimal(22,2)").alias("quantity"),
                    F.lit(None).cast("decimal(22,2)").alias("est_cost")))
    lacking = F.col("max_stock_level") - F.col("current_stock")
    shop = (current_stock(inventory).where(F.col("current_stock") < F.col("min_stock_level"))
            .join(stations.select("station_id"), "station_id", "left_semi")
            .withColumn("quantity", F.when(lacking > 0, lacking))
            .select(F.lit("shop").alias("kind"), "station_id", F.col("product_name").alias("item"),
                    F.col("quantity").cast("decimal(22,2)").alias("quantity"),
                    (F.col("quantity") * F.col("unit_cost")).cast("decimal(22,2)").alias("est_cost")))
    return fuel.unionByName(shop)


def shop_gross_margin(stg_store: DataFrame, inventory: DataFrame) -> DataFrame:
    """Units, revenue, purchase cost and margin of each station's products, from staged
    shop sales.  Cost and margin are NULL for a product without a known unit cost."""
    sold = (stg_store.dropna(subset=PRODUCT).groupBy(*PRODUCT)
            .agg(F.sum("quantity").alias("units"), F.sum("total_amount").cast("decimal(20,2)").alias("revenue")))
    cost = (F.col("units") * F.col("unit_cost")).cast("decimal(30,2)")
    margin = (F.col("revenue") - F.col("cost")).cast("decimal(31,2)")
    return (sold.join(current_stock(inventory).select(*PRODUCT, "unit_cost"), PRODUCT, "left")
            .withColumn("cost", cost).withColumn("margin", margin)
            .select(*PRODUCT, "units", "revenue", "cost", "margin",
                    (F.col("margin").cast("double") / F.col("revenue").cast("double") * 100).alias("margin_pct")))


def inventory_turnover(inventory: DataFrame, stations: DataFrame, stg_store: DataFrame) -> DataFrame:
    """Per market: value of the stock on hand, purchase cost of the staged shop sales of
    the same products, and their ratio.  Products without a unit cost don't count."""
    stock = (current_stock(inventory).where(F.col("unit_cost").isNotNull())
             .join(stations.select("station_id", "location"), "station_id"))
    sold = stg_store.dropna(subset=PRODUCT).groupBy(*PRODUCT).agg(F.sum("quantity").alias("units"))
    value = F.sum(F.col("current_stock") * F.col("unit_cost")).cast("decimal(30,2)")
    cost = F.sum(F.coalesce("units", F.lit(0)) * F.col("unit_cost")).cast("decimal(30,2)")
    return (stock.join(sold, PRODUCT, "left").groupBy("location")
            .agg(value.alias("stock_value"), cost.alias("goods_sold_cost"))
            .withColumn("turnover", F.when(F.col("stock_value") != 0, F.col("goods_sold_cost").cast("double")
                                           / F.col("stock_value").cast("double"))))


# DuckDB formulations, used to test the code above.
_STOCK = """
stock AS (
  SELECT station_id, trim(product_name, ' ') AS product_name, current_stock, min_stock_level,
         max_stock_level, unit_cost
  FROM inventory
  QUALIFY row_number() OVER (PARTITION BY station_id, trim(product_name, ' ')
                             ORDER BY updated_at DESC NULLS LAST, inventory_id DESC) = 1)
"""

REPLENISHMENT_ORDERS_SQL = f"""
WITH {_STOCK}
SELECT 'fuel' AS kind, station_id, upper(trim(fuel_type, ' ')) AS item,
       CAST(sum(tank_capacity - current_level) AS DECIMAL(22,2)) AS quantity,
       CAST(NULL AS DECIMAL(22,2)) AS est_cost
FROM fuel_inventory
WHERE station_id IN (SELECT station_id FROM stations) AND 4 * current_level < tank_capacity
GROUP BY ALL
UNION ALL
SELECT 'shop', station_id, product_name,
       CASE WHEN max_stock_level > current_stock THEN max_stock_level - current_stock END,
       CASE WHEN max_stock_level > current_stock THEN (max_stock_level - current_stock) * unit_cost END
FROM stock
WHERE station_id IN (SELECT station_id FROM stations) AND current_stock < min_stock_level
"""


def shop_gross_margin_sql(start: str, end: str) -> str:
    return f"""
WITH {_STOCK},
sold AS (SELECT station_id, product_name, sum(quantity) AS units, sum(total_amount) AS revenue
         FROM ({STG_STORE_SALES_SQL}) WHERE transaction_date_key BETWEEN DATE '{start}' AND DATE '{end}'
           AND station_id IS NOT NULL AND product_name IS NOT NULL GROUP BY ALL)
SELECT station_id, product_name, CAST(units AS BIGINT) AS units, revenue, units * unit_cost AS cost,
       revenue - units * unit_cost AS margin,
       CAST(revenue - units * unit_cost AS DOUBLE) / CAST(revenue AS DOUBLE) * 100 AS margin_pct
FROM sold LEFT JOIN stock USING (station_id, product_name)
"""


def inventory_turnover_sql(start: str, end: str) -> str:
    return f"""
WITH {_STOCK},
sold AS (SELECT station_id, product_name, sum(quantity) AS units
         FROM ({STG_STORE_SALES_SQL}) WHERE transaction_date_key BETWEEN DATE '{start}' AND DATE '{end}'
         GROUP BY ALL),
m AS (SELECT location, sum(current_stock * unit_cost) AS stock_value,
             sum(coalesce(units, 0) * unit_cost) AS goods_sold_cost
      FROM stock JOIN stations USING (station_id) LEFT JOIN sold USING (station_id, product_name)
      WHERE unit_cost IS NOT NULL GROUP BY location)
SELECT location, stock_value, goods_sold_cost,
       CASE WHEN stock_value <> 0 THEN CAST(goods_sold_cost AS DOUBLE) / CAST(stock_value AS DOUBLE) END AS turnover
FROM m
"""
