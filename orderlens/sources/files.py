"""Readers for folders of delivered order files: non-US CSV files, US JSON
files and the second US feed in Avro.

Deliveries are validated per file: a file whose records do not all parse
(a date that is not yyyy-MM-dd, an order id that is not an integer, a broken
record, or text cut off inside a quoted field) contributes no rows, and the
other files of the folder are still read. Every field is first read as text
so that zips keep their leading zeros and spaces exactly as written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .deliveries import parse_csv_deliveries, parse_json_deliveries

#: Spark's built-in Avro file format. The short name ``avro`` resolves only
#: when the spark-avro package is registered, so the class name is used.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


#: Most tasks per core that read a folder. So many keep all cores busy to the end even
#: where some tasks hold far larger files than others.
TASKS_PER_CORE = 32


def _most_tasks(spark: SparkSession) -> int:
    """The most tasks that read a folder. Spark counts a small file as several megabytes
    and would start a task for every few of them."""
    return max(TASKS_PER_CORE * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _valid_records(spark: SparkSession, path: str, parse: Callable[..., DataFrame]) -> DataFrame:
    """One row ``r`` per record of every file below ``path`` that parses whole."""
    texts = (spark.read.text(path, wholetext=True, recursiveFileLookup=True)
             .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("content"))
             .coalesce(_most_tasks(spark)))
    # A filter on the reason, or a plain explode, would parse every text again for its condition.
    records = F.when(F.col("reason").isNull(), F.col("records"))
    return parse(texts, check_lines=False).select("file_name", F.explode_outer(records).alias("r")).where("r is not null")


def read_orders_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of CSV deliveries (header Date,Zip,Country,OrderID,OrderLines,
    quotes escaped by doubling, optional byte-order mark, CRLF or LF).

    Returns ``file_name, order_date, zip, country, order_id, order_lines``, with
    empty fields as null.
    """
    def text(name: str) -> Column:
        return F.nullif(F.col("r")[name], F.lit(""))

    return _valid_records(spark, path, parse_csv_deliveries).select(
        "file_name", F.to_date("r.Date", "yyyy-MM-dd").alias("order_date"), text("Zip").alias("zip"),
        text("Country").alias("country"), F.col("r.OrderID").cast("bigint").alias("order_id"),
        text("OrderLines").alias("order_lines"))


def read_orders_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of JSON deliveries, each one array of order objects with
    ``OrderLines`` held as a JSON string.

    Returns ``file_name, order_date, zip, order_id, order_lines``.
    """
    return _valid_records(spark, path, parse_json_deliveries).select(
        "file_name", F.to_date("r.Date", "yyyy-MM-dd").alias("order_date"), F.col("r.Zip").alias("zip"),
        F.col("r.OrderID").cast("bigint").alias("order_id"), F.col("r.OrderLines").alias("order_lines"))


def read_orders_avro(spark: SparkSession, path: str) -> DataFrame:
    """Read Avro files of the second US feed.

    ``order_date`` may be stored as an Avro date or as yyyy-MM-dd text; both
    read as a date. Returns ``order_date, zip, order_id, order_lines,
    source_file, loaded_at``.
    """
    raw = spark.read.format(AVRO_FORMAT).option("recursiveFileLookup", True).load(path)
    date_type = raw.schema["order_date"].dataType.simpleString()
    order_date = F.col("order_date") if date_type == "date" else F.to_date("order_date", "yyyy-MM-dd")
    return raw.select(order_date.alias("order_date"), "zip", F.col("order_id").cast("bigint").alias("order_id"),
                      "order_lines", "source_file", "loaded_at")


def write_orders_avro(df: DataFrame, path: str) -> None:
    """Write order rows as Avro files (replacing ``path``)."""
    df.write.mode("overwrite").format(AVRO_FORMAT).save(path)


def read_portfolio_files(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a product catalogue delivered in any Spark file format (``parquet``,
    ``csv`` with a header, ``json``, ...) as ``product_id int, product_name string``."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).schema("product_id string, product_name string")
    raw = reader.load(path)
    return raw.select(F.col("product_id").cast("int").alias("product_id"),
                      F.col("product_name").cast("string").alias("product_name"))
