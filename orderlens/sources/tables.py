"""Readers for the landed feed tables and the product catalogue.

A landed feed is a table with one row per order record as it was delivered:
``order_date, zip, [country,] order_id, order_lines, source_file, loaded_at``.
The non-US feed carries a country column; the two US feeds do not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Feed name -> table name of the landed feed.
FEED_TABLES = {
    "csv": "product_sales_csv",
    "json": "product_sales_json",
    "avro": "product_sales_avro",
}

#: Table name of the product catalogue.
PORTFOLIO_TABLE = "product_portfolio"

#: Table name of the landing zone (raw delivered files).
FEED_FILES_TABLE = "feed_files"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_feeds(spark: SparkSession, folder: str, feeds=tuple(FEED_TABLES)) -> dict[str, DataFrame]:
    """The landed feed tables of ``folder``, keyed by feed name."""
    return {feed: read_table(spark, folder, FEED_TABLES[feed]) for feed in feeds}


def read_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """The product catalogue as stored (``product_id``, ``product_name``)."""
    return read_table(spark, folder, PORTFOLIO_TABLE)


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The landing zone: one row per delivered file with its full text."""
    return read_table(spark, folder, FEED_FILES_TABLE)
