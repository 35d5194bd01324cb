"""Which products belong together: bought in one order, or selling alike over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.baskets import bought_together
from ..operators.calendar import month_index, monthly_sums
from ..operators.joins import materialized
from ..operators.similarity import most_similar
from .common import ORDERS_CTE, lines_of, orders_of


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """For every two products that share an order, how often they do and how much
    more often than by chance (``lift``)."""
    return bought_together(orders_of(spark, folder))


def sales_curves(lines: DataFrame) -> DataFrame:
    """Per product with revenue, ``curve``: its revenue in every calendar month of
    the data, 0 where it has none."""
    monthly = monthly_sums(lines.where(F.col("product_id").isNotNull()), ["product_id"]).where("revenue <> 0")
    monthly = materialized(monthly.select("product_id", month_index(F.col("year"), F.col("month")).alias("m"),
                                          F.col("revenue").cast("double").alias("revenue")))
    first, last = monthly.agg(F.min("m"), F.max("m")).first()
    by_month = F.map_from_entries(F.collect_list(F.struct("m", "revenue")))
    months = F.sequence(F.lit(first or 0), F.lit(last or 0))
    return monthly.groupBy("product_id").agg(by_month.alias("by_month")).select(
        "product_id", F.transform(months, lambda m: F.coalesce(F.try_element_at("by_month", m), F.lit(0.0))).alias("curve"))


def similar_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """For every product the ten others whose monthly revenue rises and falls most
    alike, by the cosine of their curves."""
    curves = materialized(sales_curves(lines_of(spark, folder, keys=("ProductID", "Revenue"))))
    return most_similar(curves, "product_id", "curve", count=10)


#: DuckDB: pairs of products within orders, each order row told apart by a number.
PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH {ORDERS_CTE},
numbered AS (SELECT row_number() OVER () AS order_row, order_lines FROM orders),
items AS (SELECT order_row, unnest(CAST(json_extract_string(order_lines, '$[*].ProductID') AS INTEGER[])) AS product_id
          FROM numbered),
sold AS (SELECT DISTINCT order_row, product_id FROM items WHERE product_id IS NOT NULL),
single AS (SELECT product_id, count(*) AS n FROM sold GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both
          FROM sold a JOIN sold b ON a.order_row = b.order_row AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_both, a.n AS orders_a, b.n AS orders_b,
       CAST(orders_both AS DOUBLE) * (SELECT count(DISTINCT order_row) FROM sold) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN single a ON a.product_id = product_a JOIN single b ON b.product_id = product_b"""
