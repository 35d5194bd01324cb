"""The five core sales questions (best zip per order, market share, top country
and product, portfolio share, longest sales gap), each in the form the question
asks for and, where the legacy SQL reports compute something else, in that
legacy form as a ``*_reference`` job so existing reports can be reproduced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.metrics import (
    catalog_match_counts, flag_in, longest_gap, ratio, revenue_sum, share_of_total, top_per_group,
)
from ..operators.joins import materialized
from ..operators.orders import latest_month, latest_month_per_source, order_lines
from .common import CATALOG_CTE, LINES_CTE, catalog_ids_of, lines_of, orders_of


def best_zip_per_order(lines: DataFrame, per: str = "order") -> DataFrame:
    """The zip with the highest revenue per order row (``per="order"``) or per
    line (``per="line"``); ties go to the smallest zip, null last."""
    denominator = F.count_if(F.col("line_pos") == 0) if per == "order" else F.count(F.lit(1))
    by_zip = lines.groupBy("zip").agg(revenue_sum().alias("_rev"), denominator.alias("_n"))
    scored = by_zip.select("zip", ratio(F.col("_rev"), F.col("_n")).alias("sales_per_order"))
    return scored.orderBy(F.col("sales_per_order").desc_nulls_last(), F.col("zip").asc_nulls_last()).limit(1)


def top_zip_sales_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Zip with the highest revenue per order in the latest month of all feeds.

    The month is fixed before flattening, so only that month's orders are
    parsed; revenue is divided by order rows that have lines.
    """
    recent = latest_month(orders_of(spark, folder))
    return best_zip_per_order(order_lines(recent, keys=("Revenue",)), per="order")


def top_zip_sales_per_order_reference(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy reading: each feed's own 'latest month' (greatest month and
    greatest year taken separately), revenue divided by lines."""
    recent = latest_month_per_source(orders_of(spark, folder))
    return best_zip_per_order(order_lines(recent, keys=("Revenue",)), per="line")


def market_share(lines: DataFrame) -> DataFrame:
    shares = share_of_total(lines, ["year"], ["country"], share_col="market_share")
    return shares.select("year", "country", "market_share").orderBy("year", "country")


def country_market_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's percentage of each year's revenue, sorted by year and country."""
    return market_share(lines_of(spark, folder, keys=("Revenue",)))


def top_country_product(lines: DataFrame, summed: bool = False) -> DataFrame:
    """Per month, the top-revenue countries and each one's top products (ties kept).

    One aggregate at product level; country totals are a window sum over it,
    so the lines are shuffled once. ``summed`` lines are that aggregate already.
    """
    products = lines.where(F.col("country").isNotNull() & F.col("product_id").isNotNull() & F.col("revenue").isNotNull())
    if not summed:
        products = products.groupBy("year", "month", "country", "product_id").agg(revenue_sum().alias("revenue"))
    products = products.withColumn(
        "country_revenue", F.sum("revenue").over(Window.partitionBy("year", "month", "country")))
    winners = top_per_group(products, ["year", "month"], "country_revenue")
    best = top_per_group(winners, ["year", "month", "country"], "revenue")
    return best.select("year", "month", "country", "product_id")


def monthly_top_country_product(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's country with the highest revenue, and its best-selling product."""
    return top_country_product(lines_of(spark, folder, keys=("ProductID", "Revenue")))


def monthly_top_country_product_reference(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy reading: a winning country's products count as top products
    when their revenue equals the month's best product revenue of any country
    that ever won a month, once for each country that has this best revenue."""
    month = ["year", "month"]
    # Months x countries x products bounds this aggregate; it is computed once.
    sales = materialized(lines_of(spark, folder, keys=("ProductID", "Revenue"))
                         .groupBy(*month, "country", "product_id").agg(revenue_sum().alias("revenue")))
    place = F.rank().over(Window.partitionBy(*month).orderBy(F.desc_nulls_last("total")))
    leaders = (sales.groupBy(*month, "country").agg(F.sum("revenue").alias("total")).withColumn("place", place)
               .where("place = 1 and total is not null"))
    best = (sales.join(leaders.select("country").distinct(), "country", "left_semi")
            .groupBy(*month, "country").agg(F.max("revenue").alias("revenue")))
    sharing = best.groupBy(*month, "revenue").agg(F.count("*").alias("countries"))
    return (sales.join(leaders, [*month, "country"], "left_semi").join(sharing, [*month, "revenue"])
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "countries")))
            .select(*month, "country", "product_id"))


def portfolio_share(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """Per month: known products over products sold, and known products over
    the catalogue size."""
    counts = catalog_match_counts(lines, ids, ["year", "month"])
    size = ids.agg(F.count(F.lit(1))).scalar()
    return counts.select(
        "year", "month",
        ratio(F.col("known_sold"), F.col("known_sold") + F.col("unknown_sold")).alias("known_share"),
        ratio(F.col("known_sold"), size).alias("portfolio_share"),
    ).orderBy("year", "month")


def monthly_portfolio_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's share of distinct products sold that are in the catalogue,
    and the share of the catalogue that sold."""
    return portfolio_share(lines_of(spark, folder, keys=("ProductID",)), catalog_ids_of(spark, folder))


def monthly_portfolio_share_reference(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy integer division: 1.0 when every product sold (a null id
    counting as one unknown product) is in the catalogue, else 0.0."""
    lines = lines_of(spark, folder, keys=("ProductID",))
    sold = lines.select("year", "month", "product_id").distinct()
    counts = (flag_in(sold, catalog_ids_of(spark, folder), "product_id")
              .groupBy("year", "month")
              .agg(F.count_if(F.col("known")).alias("k"), F.count_if(~F.col("known")).alias("u")))
    return counts.select(
        "year", "month", (F.expr("k div (k + u)")).cast("double").alias("known_share"),
    ).orderBy("year", "month")


def product_longest_sales_gap(spark: SparkSession, folder: str) -> DataFrame:
    """For products on more than two lines, the longest days between
    consecutive sales. Lines are first reduced to one row per product and
    day, so a best-selling product never lands whole in one task."""
    lines = lines_of(spark, folder, keys=("ProductID",))
    return longest_gap(lines, "product_id", "order_date", more_than=2)


TOP_ZIP_SALES_PER_ORDER_SQL = f"""WITH {LINES_CTE},
start AS (SELECT date_trunc('month', max(order_date)) AS s FROM orders)
SELECT zip, CAST(sum(revenue) AS DOUBLE) / count(*) FILTER (WHERE line_pos = 0) AS sales_per_order
FROM lines WHERE order_date >= (SELECT s FROM start)
GROUP BY zip ORDER BY sales_per_order DESC NULLS LAST, zip ASC NULLS LAST LIMIT 1"""

TOP_ZIP_SALES_PER_ORDER_REFERENCE_SQL = f"""WITH {LINES_CTE},
bounds AS (SELECT source, max(month(order_date)) AS m, max(year(order_date)) AS y FROM orders GROUP BY source)
SELECT zip, CAST(sum(revenue) AS DOUBLE) / count(*) AS sales_per_order
FROM lines l JOIN bounds b ON l.source = b.source AND l.month = b.m AND l.year = b.y
GROUP BY zip ORDER BY sales_per_order DESC NULLS LAST, zip ASC NULLS LAST LIMIT 1"""

COUNTRY_MARKET_SHARE_SQL = f"""WITH {LINES_CTE},
c AS (SELECT year, country, sum(revenue) AS r FROM lines GROUP BY year, country),
t AS (SELECT year, sum(r) AS total FROM c GROUP BY year)
SELECT c.year, c.country,
       CASE WHEN t.total <> 0 THEN 100 * CAST(c.r AS DOUBLE) / CAST(t.total AS DOUBLE) END AS market_share
FROM c JOIN t USING (year) ORDER BY c.year, c.country NULLS FIRST"""

MONTHLY_TOP_COUNTRY_PRODUCT_SQL = f"""WITH {LINES_CTE},
f AS (SELECT * FROM lines WHERE country IS NOT NULL AND product_id IS NOT NULL AND revenue IS NOT NULL),
c AS (SELECT year, month, country, sum(revenue) AS s FROM f GROUP BY year, month, country),
w AS (SELECT * FROM c WHERE s = (SELECT max(s) FROM c c2 WHERE c2.year = c.year AND c2.month = c.month)),
p AS (SELECT year, month, country, product_id, sum(revenue) AS s FROM f GROUP BY year, month, country, product_id),
b AS (SELECT * FROM p WHERE s = (SELECT max(s) FROM p p2
      WHERE p2.year = p.year AND p2.month = p.month AND p2.country = p.country))
SELECT DISTINCT b.year, b.month, b.country, b.product_id FROM b JOIN w USING (year, month, country)"""

MONTHLY_PORTFOLIO_SHARE_SQL = f"""WITH {LINES_CTE}, {CATALOG_CTE},
sold AS (SELECT DISTINCT year, month, product_id FROM lines WHERE product_id IS NOT NULL),
k AS (SELECT s.year, s.month, count(*) AS sold, count(c.product_id) AS known
      FROM sold s LEFT JOIN catalog c ON s.product_id = c.product_id GROUP BY s.year, s.month)
SELECT year, month, CAST(known AS DOUBLE) / sold AS known_share,
       CASE WHEN (SELECT count(*) FROM catalog) > 0
            THEN CAST(known AS DOUBLE) / (SELECT count(*) FROM catalog) END AS portfolio_share
FROM k ORDER BY year, month"""

MONTHLY_PORTFOLIO_SHARE_REFERENCE_SQL = f"""WITH {LINES_CTE}, {CATALOG_CTE},
sold AS (SELECT DISTINCT year, month, product_id FROM lines),
k AS (SELECT s.year, s.month, count(c.product_id) AS known, count(*) - count(c.product_id) AS unknown
      FROM sold s LEFT JOIN catalog c ON s.product_id = c.product_id GROUP BY s.year, s.month)
SELECT year, month, CAST(known // (known + unknown) AS DOUBLE) AS known_share FROM k ORDER BY year, month"""

PRODUCT_LONGEST_SALES_GAP_SQL = f"""WITH {LINES_CTE},
f AS (SELECT product_id, order_date FROM lines WHERE product_id IS NOT NULL),
q AS (SELECT product_id FROM f GROUP BY product_id HAVING count(*) > 2),
g AS (SELECT product_id, order_date - lag(order_date) OVER (PARTITION BY product_id ORDER BY order_date) AS gap
      FROM f WHERE product_id IN (SELECT product_id FROM q))
SELECT product_id, CAST(max(gap) AS INTEGER) AS longest_gap_days FROM g GROUP BY product_id"""
