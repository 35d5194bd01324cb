"""Shared inputs of the analyses: the unified orders, their flattened lines and
the catalogue ids, plus the SQL that states the same row sets for DuckDB."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.orders import order_lines, unify_orders
from ..sources.tables import read_feeds, read_portfolio


def orders_of(spark: SparkSession, folder: str, extra=()) -> DataFrame:
    """The three landed feeds of ``folder`` as unified order rows."""
    return unify_orders(read_feeds(spark, folder), extra=extra)


def lines_of(spark: SparkSession, folder: str, keys=("OrderLine", "ProductID", "Units", "Revenue")) -> DataFrame:
    """Flattened order lines of ``folder``, parsing only ``keys``."""
    return order_lines(orders_of(spark, folder), keys=keys)


def catalog_ids(portfolio: DataFrame) -> DataFrame:
    """Distinct non-null product ids of the catalogue."""
    return portfolio.where(F.col("product_id").isNotNull()).select("product_id").distinct()


def catalog_ids_of(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_ids(read_portfolio(spark, folder))


#: DuckDB: the unified orders of the three landed feeds.
ORDERS_CTE = """orders AS (
  SELECT 'csv' AS source, order_date, zip, country, order_id, order_lines FROM product_sales_csv
  UNION ALL SELECT 'json', order_date, zip, 'United States', order_id, order_lines FROM product_sales_json
  UNION ALL SELECT 'avro', order_date, zip, 'United States', order_id, order_lines FROM product_sales_avro
)"""

#: DuckDB: one row per element of every order's line array, fields read by
#: JSON path as text and then cast.
LINES_CTE = ORDERS_CTE + """,
line_positions AS (
  SELECT o.*, unnest(range(CAST(json_array_length(o.order_lines) AS BIGINT))) AS pos FROM orders o
),
lines AS (
  SELECT source, order_date, zip, country, order_id,
         CAST(year(order_date) AS INTEGER) AS year,
         CAST(month(order_date) AS INTEGER) AS month,
         CAST(pos AS INTEGER) AS line_pos,
         CAST(json_extract_string(order_lines, '$[' || pos || '].OrderLine') AS INTEGER) AS order_line,
         CAST(json_extract_string(order_lines, '$[' || pos || '].ProductID') AS INTEGER) AS product_id,
         CAST(json_extract_string(order_lines, '$[' || pos || '].Units') AS INTEGER) AS units,
         CAST(json_extract_string(order_lines, '$[' || pos || '].Revenue') AS DECIMAL(18,4)) AS revenue
  FROM line_positions
)"""

#: DuckDB: distinct non-null catalogue ids.
CATALOG_CTE = """catalog AS (
  SELECT DISTINCT product_id FROM product_portfolio WHERE product_id IS NOT NULL
)"""
