"""Approximate answers that cost one pass and a small, fixed-size state per
group: HLL distinct-count sketches, quantile sketches and heavy hitters.

Each states the error it guarantees; the group sets are always exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.lines import REVENUE_SUM_TYPE
from .common import lines_of, orders_of
from .feeds import _order_facts

#: log2 of the HLL sketch size. 2^14 buckets give a relative standard error
#: of about 0.8%, so estimates stay well inside a 5% bound; small groups are
#: counted exactly, since the sketch keeps distinct coupons until it fills.
HLL_LG_K = 14


def approx_distinct(col: str):
    """Estimated number of distinct non-null values of ``col``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K)).cast("double")

#: Quantile sketch accuracy: the rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_monthly_distinct_products(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct products sold per month and country."""
    lines = lines_of(spark, folder, keys=("ProductID",)).where(F.col("product_id").isNotNull())
    return lines.groupBy("year", "month", "country").agg(
        approx_distinct("product_id").alias("products_est"))


def approx_distinct_zips_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct zips ordering per country and year."""
    orders = orders_of(spark, folder).where(F.col("zip").isNotNull())
    return orders.groupBy("country", F.year("order_date").alias("year")).agg(
        approx_distinct("zip").alias("zips_est"))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile order value per feed and year."""
    facts = _order_facts(orders_of(spark, folder), "source", "order_date")
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = facts.groupBy("source", F.year("order_date").alias("year")).agg(
        F.count("value").alias("orders"), q.alias("_q")).where(F.col("orders") > 0)
    return out.select("source", "year", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def approx_top_products(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Products with at least ``min_share`` of their year's revenue.

    The (year, product) key space is bounded by the catalogue, so the
    per-product sums are combined map-side and the shuffle carries at most
    one partial row per key and task; the yearly totals are a window over
    those few rows. The sums are exact, which meets any error bound.
    """
    lines = lines_of(spark, folder, keys=("ProductID", "Revenue")).where(
        F.col("product_id").isNotNull() & F.col("revenue").isNotNull())
    sums = lines.groupBy("year", "product_id").agg(F.sum("revenue").cast(REVENUE_SUM_TYPE).alias("_r"))
    total = F.sum("_r").over(Window.partitionBy("year"))
    return (sums.withColumn("_t", total)
                .where(F.col("_r") >= F.col("_t") * F.lit(min_share))
                .select("year", "product_id", F.col("_r").cast("double").alias("revenue_est")))
