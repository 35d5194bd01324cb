"""One run from newly delivered files to the answers of all business questions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.calendar import monthly_sums
from ..operators.joins import materialized
from ..operators.metrics import longest_gap
from ..operators.orders import latest_month, order_lines
from ..session import storage_root
from ..sources.tables import read_feeds
from .common import catalog_ids_of
from .growth import calendar_of, growth_leaders, growth_rows
from .landing import land_order_files
from .questions import best_zip_per_order, market_share, portfolio_share, top_country_product
from .storage import cleaned_orders, materialize_lines, stored_table, write_table

#: The columns of the answers, each null where a question's answer has none.
ANSWER_COLUMNS = {
    "question": "string", "year": "int", "month": "int", "zip": "string", "country": "string", "product_id": "int",
    "sales_per_order": "double", "market_share": "double", "known_share": "double", "portfolio_share": "double",
    "longest_gap_days": "int", "ytd_growth": "double"}


def answer_all(orders: DataFrame, lines: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """The answers to the six business questions, from orders and their lines.

    Four of them need no more than each product's monthly revenue per country. That is
    summed once from the lines, and they read the sums.
    """
    sales = materialized(monthly_sums(lines, ["country", "product_id"]))
    monthly = materialized(monthly_sums(sales, ["country"]))
    return {
        "top_zip_sales_per_order": best_zip_per_order(order_lines(latest_month(orders), keys=("Revenue",))),
        "country_market_share": market_share(sales),
        "monthly_top_country_product": top_country_product(sales, summed=True),
        "monthly_portfolio_share": portfolio_share(sales, catalog),
        "product_longest_sales_gap": longest_gap(lines, "product_id", "order_date"),
        "monthly_ytd_growth_leader": growth_leaders(growth_rows(calendar_of(monthly))),
    }


def refresh_all_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Land the delivered files, clean the orders and answer all six questions from
    them. Every step replaces what an earlier run stored."""
    root = f"{storage_root(spark, folder)}/refreshed"
    landed = land_order_files(spark, folder)
    feeds = read_feeds(spark, folder) | {
        "csv": landed.where("source = 'csv'"), "json": landed.where("source = 'json'").drop("country")}
    orders = cleaned_orders(spark, feeds, f"{root}/orders")
    lines = materialize_lines(order_lines(orders), f"{root}/lines")
    answers = [found.select(F.lit(name).alias("question"), "*") for name, found in answer_all(orders, lines, catalog_ids_of(spark, folder)).items()]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), answers)
    write_table(rows.select(*(F.col(name).cast(kind).alias(name) for name, kind in ANSWER_COLUMNS.items())), f"{root}/answers")
    return stored_table(spark, f"{root}/answers")
