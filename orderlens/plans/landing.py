"""Landing jobs over a folder of tables: the landing zone plus the csv and
json order tables landed so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import storage_root
from ..sources.corrections import corrected_deliveries
from ..sources.history import order_history as follow_orders
from ..sources.landing import land_order_files as land
from ..sources.tables import read_feed_files, read_feeds
from .storage import stored_table


def land_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Land every delivery of the landing zone into the csv and json order
    tables of ``folder``; bad deliveries go to a quarantine table."""
    root = f"{storage_root(spark, folder)}/landing"
    return land(spark, read_feed_files(spark, folder), read_feeds(spark, folder, feeds=("csv", "json")), root)


def corrected_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """What each repeated delivery of the landing zone removed, changed or added,
    compared with the version of the file before it."""
    return corrected_deliveries(read_feed_files(spark, folder), read_feeds(spark, folder, feeds=("csv", "json")))


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each delivered order with the time it was valid, stored as
    a table; ``sources.history.orders_as_of`` reads the orders of any moment from it."""
    path = f"{storage_root(spark, folder)}/order_history"
    rows = follow_orders(read_feed_files(spark, folder), read_feeds(spark, folder, feeds=("csv", "json")))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return stored_table(spark, path)
