"""Product questions: revenue by product and period, shares, rankings, gaps
between sales, and matching against the product catalogue.

The catalogue is small and fixed in size; joins with it are left to adaptive
execution, which broadcasts it after measuring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.metrics import (
    catalog_match_counts, event_gaps, flag_in, frequent_keys_only, rank_desc, ratio, revenue_sum,
    share_of_total, top_per_group,
)
from ..operators.calendar import month_index
from ..operators.joins import checked_small_side
from ..operators.orders import LINE_COLUMNS
from ..sources.files import read_portfolio_files
from ..sources.tables import PORTFOLIO_TABLE, read_portfolio, table_path
from .common import CATALOG_CTE, LINES_CTE, catalog_ids_of, lines_of, orders_of


def _sold(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("product_id").isNotNull())


def scan_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """The product catalogue as delivered: ``product_id, product_name``."""
    return read_portfolio_files(spark, table_path(folder, PORTFOLIO_TABLE), "parquet")


def portfolio_products(spark: SparkSession, folder: str) -> DataFrame:
    """The set of product ids that exist in the catalogue."""
    return catalog_ids_of(spark, folder)


def product_share_of_country_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's percentage of its country's revenue per year."""
    lines = _sold(lines_of(spark, folder, keys=("ProductID", "Revenue"))).where(F.col("country").isNotNull())
    return share_of_total(lines, ["country", "year"], ["product_id"]).select(
        "country", "year", "product_id", "revenue", "share_pct")


def monthly_top_product_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Per country and month, the products with the highest revenue (ties kept)."""
    lines = lines_of(spark, folder, keys=("ProductID", "Revenue")).where(
        F.col("country").isNotNull() & F.col("product_id").isNotNull() & F.col("revenue").isNotNull())
    sums = lines.groupBy("year", "month", "country", "product_id").agg(revenue_sum().alias("revenue"))
    return top_per_group(sums, ["year", "month", "country"], "revenue")


def monthly_catalog_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, distinct products sold that are and are not in the catalogue."""
    return catalog_match_counts(lines_of(spark, folder, keys=("ProductID",)), catalog_ids_of(spark, folder),
                                ["year", "month"])


def monthly_country_portfolio_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per country and month, the share of distinct products sold that exist in
    the catalogue."""
    lines = lines_of(spark, folder, keys=("ProductID",)).where(F.col("country").isNotNull())
    counts = catalog_match_counts(lines, catalog_ids_of(spark, folder), ["year", "month", "country"])
    sold = F.col("known_sold") + F.col("unknown_sold")
    return counts.select("year", "month", "country", sold.alias("sold"), F.col("known_sold").alias("known"),
                         ratio(F.col("known_sold"), sold).alias("known_share"))


def frequent_product_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of products that are on more than two lines in all the data."""
    return frequent_keys_only(lines_of(spark, folder), "product_id", more_than=2).select(*LINE_COLUMNS)


def product_sale_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """For every sale of a product after its first, the days since the
    product's previous sale."""
    lines = lines_of(spark, folder, keys=("ProductID",))
    return event_gaps(lines, "product_id", "order_date").select(
        "product_id", "order_date", "previous_date", F.col("gap_days").cast("int").alias("gap_days"))


def product_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units and lines for every product in every month."""
    lines = _sold(lines_of(spark, folder, keys=("ProductID", "Units", "Revenue")))
    return lines.groupBy("year", "month", "product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("units").cast("bigint").alias("units"),
        revenue_sum().alias("revenue"))


def yearly_product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    lines = _sold(lines_of(spark, folder, keys=("ProductID", "Revenue"))).where(F.col("revenue").isNotNull())
    return lines.groupBy("year", "product_id").agg(revenue_sum().alias("revenue"))


def top_products_per_year(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the most revenue in each year, boundary ties kept."""
    ranked = yearly_product_revenue(spark, folder).withColumn(
        "rank", rank_desc(["year"], "revenue"))
    return ranked.where(F.col("rank") <= k).select("year", "product_id", "revenue", "rank")


def product_cumulative_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Products ranked by yearly revenue with the cumulative share of the
    year's revenue down to each rank (equal revenues share one value)."""
    yearly = yearly_product_revenue(spark, folder)
    down_to = (Window.partitionBy("year").orderBy(F.col("revenue").desc())
               .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("revenue").over(Window.partitionBy("year"))
    return yearly.select(
        "year", "product_id", "revenue", rank_desc(["year"], "revenue").alias("rank"),
        ratio(F.sum("revenue").over(down_to), total, 100.0).alias("cumulative_share_pct"))


def product_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime sales per product and whether the catalogue lists it.

    Lines are summed per (product, country) first; the product totals and
    the number of countries then come from those few rows, so counting
    distinct countries needs no expansion of the lines.
    """
    lines = _sold(lines_of(spark, folder, keys=("ProductID", "Units", "Revenue")))
    per_country = lines.groupBy("product_id", "country").agg(
        F.min("order_date").alias("first_sale"), F.max("order_date").alias("last_sale"),
        F.count(F.lit(1)).alias("lines"), F.sum("units").alias("units"), revenue_sum().alias("revenue"))
    summary = per_country.groupBy("product_id").agg(
        F.min("first_sale").alias("first_sale"), F.max("last_sale").alias("last_sale"),
        F.sum("lines").cast("bigint").alias("lines"), F.sum("units").cast("bigint").alias("units"),
        revenue_sum().alias("revenue"), F.count("country").alias("countries"))
    flagged = flag_in(summary, catalog_ids_of(spark, folder), "product_id", "in_portfolio")
    return flagged.select("product_id", "first_sale", "last_sale", "lines", "units", "revenue", "countries",
                          "in_portfolio")


def product_days_since_last_sale(spark: SparkSession, folder: str) -> DataFrame:
    """For every catalogue product, days from its last sale to the end of the data."""
    orders = orders_of(spark, folder)
    as_of = orders.agg(F.max("order_date")).scalar()
    last = _sold(lines_of(spark, folder, keys=("ProductID",))).groupBy("product_id").agg(
        F.max("order_date").alias("last_sale"))
    ids = catalog_ids_of(spark, folder)
    return ids.join(last, "product_id", "left").select(
        "product_id", "last_sale", as_of.alias("as_of"),
        F.datediff(as_of, F.col("last_sale")).alias("days_since"))


def monthly_distinct_products(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct products sold per month, per country and over all countries ('ALL').

    Both levels come from one grouping-sets aggregate over the distinct
    (month, country, product) rows.
    """
    pairs = _sold(lines_of(spark, folder, keys=("ProductID",))).select(
        "year", "month", "country", "product_id").distinct()
    counts = pairs.groupingSets([["year", "month", "country"], ["year", "month"]], "year", "month", "country").agg(
        F.count_distinct("product_id").alias("products"), F.grouping("country").alias("_all"))
    return counts.select("year", "month",
                         F.when(F.col("_all") == 1, F.lit("ALL")).otherwise(F.col("country")).alias("country"),
                         "products")


def unknown_products_sold(spark: SparkSession, folder: str) -> DataFrame:
    """Products sold that the catalogue does not list, per month."""
    lines = _sold(lines_of(spark, folder, keys=("ProductID", "Revenue")))
    unknown = lines.join(checked_small_side(catalog_ids_of(spark, folder)), "product_id", "left_anti")
    return unknown.groupBy("year", "month", "product_id").agg(
        F.count(F.lit(1)).alias("lines"), revenue_sum().alias("revenue"))


def portfolio_products_never_sold(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue products on no order line, with their smallest listed name."""
    portfolio = read_portfolio(spark, folder).where(F.col("product_id").isNotNull())
    names = portfolio.groupBy("product_id").agg(F.min("product_name").alias("product_name"))
    sold = _sold(lines_of(spark, folder, keys=("ProductID",))).select("product_id").distinct()
    return names.join(sold, "product_id", "left_anti")


def monthly_new_products(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, products sold for the first time and their revenue that month."""
    lines = _sold(lines_of(spark, folder, keys=("ProductID", "Revenue")))
    monthly = lines.groupBy("product_id", "year", "month").agg(revenue_sum().alias("revenue"))
    first = F.min(month_index(F.col("year"), F.col("month"))).over(Window.partitionBy("product_id"))
    firsts = monthly.withColumn("_first", first).where(
        month_index(F.col("year"), F.col("month")) == F.col("_first"))
    return firsts.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("new_products"), revenue_sum().alias("new_revenue"))


SCAN_PORTFOLIO_SQL = "SELECT product_id, product_name FROM product_portfolio"

PORTFOLIO_PRODUCTS_SQL = f"WITH {CATALOG_CTE} SELECT product_id FROM catalog"

PRODUCT_SHARE_OF_COUNTRY_REVENUE_SQL = f"""WITH {LINES_CTE},
p AS (SELECT country, year, product_id, sum(revenue) AS revenue FROM lines
      WHERE country IS NOT NULL AND product_id IS NOT NULL GROUP BY country, year, product_id),
t AS (SELECT country, year, sum(revenue) AS total FROM p GROUP BY country, year)
SELECT p.country, p.year, p.product_id, p.revenue,
       CASE WHEN t.total <> 0 THEN 100 * CAST(p.revenue AS DOUBLE) / CAST(t.total AS DOUBLE) END AS share_pct
FROM p JOIN t ON p.country = t.country AND p.year = t.year"""

MONTHLY_TOP_PRODUCT_PER_COUNTRY_SQL = f"""WITH {LINES_CTE},
p AS (SELECT year, month, country, product_id, sum(revenue) AS revenue FROM lines
      WHERE country IS NOT NULL AND product_id IS NOT NULL AND revenue IS NOT NULL
      GROUP BY year, month, country, product_id)
SELECT * FROM p WHERE revenue = (SELECT max(revenue) FROM p p2
  WHERE p2.year = p.year AND p2.month = p.month AND p2.country = p.country)"""

MONTHLY_CATALOG_MATCH_COUNTS_SQL = f"""WITH {LINES_CTE}, {CATALOG_CTE},
s AS (SELECT DISTINCT year, month, product_id FROM lines WHERE product_id IS NOT NULL)
SELECT year, month, count(c.product_id) AS known_sold, count(*) - count(c.product_id) AS unknown_sold
FROM s LEFT JOIN catalog c USING (product_id) GROUP BY year, month"""

MONTHLY_COUNTRY_PORTFOLIO_SHARE_SQL = f"""WITH {LINES_CTE}, {CATALOG_CTE},
s AS (SELECT DISTINCT year, month, country, product_id FROM lines
      WHERE product_id IS NOT NULL AND country IS NOT NULL)
SELECT year, month, country, count(*) AS sold, count(c.product_id) AS known,
       CAST(count(c.product_id) AS DOUBLE) / count(*) AS known_share
FROM s LEFT JOIN catalog c USING (product_id) GROUP BY year, month, country"""

FREQUENT_PRODUCT_LINES_SQL = f"""WITH {LINES_CTE}
SELECT * FROM lines WHERE product_id IN
  (SELECT product_id FROM lines WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 2)"""

PRODUCT_SALE_GAPS_SQL = f"""WITH {LINES_CTE},
g AS (SELECT product_id, order_date,
             lag(order_date) OVER (PARTITION BY product_id ORDER BY order_date) AS previous_date
      FROM lines WHERE product_id IS NOT NULL)
SELECT product_id, order_date, previous_date, CAST(order_date - previous_date AS INTEGER) AS gap_days
FROM g WHERE previous_date IS NOT NULL"""

PRODUCT_MONTHLY_REVENUE_SQL = f"""WITH {LINES_CTE}
SELECT year, month, product_id, count(*) AS lines, sum(units) AS units, sum(revenue) AS revenue
FROM lines WHERE product_id IS NOT NULL GROUP BY year, month, product_id"""

TOP_PRODUCTS_PER_YEAR_SQL = f"""WITH {LINES_CTE},
p AS (SELECT year, product_id, sum(revenue) AS revenue FROM lines
      WHERE product_id IS NOT NULL AND revenue IS NOT NULL GROUP BY year, product_id),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY revenue DESC) AS INTEGER) AS rank FROM p)
SELECT year, product_id, revenue, rank FROM r WHERE rank <= 10"""

PRODUCT_CUMULATIVE_REVENUE_SHARE_SQL = f"""WITH {LINES_CTE},
p AS (SELECT year, product_id, sum(revenue) AS revenue FROM lines
      WHERE product_id IS NOT NULL AND revenue IS NOT NULL GROUP BY year, product_id)
SELECT a.year, a.product_id, a.revenue,
       CAST(1 + (SELECT count(*) FROM p b WHERE b.year = a.year AND b.revenue > a.revenue) AS INTEGER) AS rank,
       100 * CAST((SELECT sum(revenue) FROM p b WHERE b.year = a.year AND b.revenue >= a.revenue) AS DOUBLE)
           / CAST((SELECT sum(revenue) FROM p b WHERE b.year = a.year) AS DOUBLE) AS cumulative_share_pct
FROM p a"""

PRODUCT_SALES_SUMMARY_SQL = f"""WITH {LINES_CTE}, {CATALOG_CTE}
SELECT l.product_id, min(order_date) AS first_sale, max(order_date) AS last_sale, count(*) AS lines,
       sum(units) AS units, sum(revenue) AS revenue, count(DISTINCT country) AS countries,
       l.product_id IN (SELECT product_id FROM catalog) AS in_portfolio
FROM lines l WHERE l.product_id IS NOT NULL GROUP BY l.product_id"""

PRODUCT_DAYS_SINCE_LAST_SALE_SQL = f"""WITH {LINES_CTE}, {CATALOG_CTE},
last AS (SELECT product_id, max(order_date) AS last_sale FROM lines GROUP BY product_id)
SELECT c.product_id, l.last_sale, (SELECT max(order_date) FROM orders) AS as_of,
       CAST((SELECT max(order_date) FROM orders) - l.last_sale AS INTEGER) AS days_since
FROM catalog c LEFT JOIN last l USING (product_id)"""

MONTHLY_DISTINCT_PRODUCTS_SQL = f"""WITH {LINES_CTE}
SELECT year, month, country, count(DISTINCT product_id) AS products FROM lines
WHERE product_id IS NOT NULL GROUP BY year, month, country
UNION ALL
SELECT year, month, 'ALL', count(DISTINCT product_id) FROM lines
WHERE product_id IS NOT NULL GROUP BY year, month"""

UNKNOWN_PRODUCTS_SOLD_SQL = f"""WITH {LINES_CTE}, {CATALOG_CTE}
SELECT year, month, product_id, count(*) AS lines, sum(revenue) AS revenue FROM lines
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM catalog)
GROUP BY year, month, product_id"""

PORTFOLIO_PRODUCTS_NEVER_SOLD_SQL = f"""WITH {LINES_CTE}
SELECT product_id, min(product_name) AS product_name FROM product_portfolio
WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM lines WHERE product_id IS NOT NULL)
GROUP BY product_id"""

MONTHLY_NEW_PRODUCTS_SQL = f"""WITH {LINES_CTE},
f AS (SELECT product_id, min(year * 12 + month - 1) AS m FROM lines WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT CAST(f.m // 12 AS INTEGER) AS year, CAST(f.m % 12 + 1 AS INTEGER) AS month,
       count(DISTINCT f.product_id) AS new_products, sum(l.revenue) AS new_revenue
FROM f JOIN lines l ON l.product_id = f.product_id AND l.year * 12 + l.month - 1 = f.m
GROUP BY f.m"""
