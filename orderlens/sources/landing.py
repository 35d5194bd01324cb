"""Landing delivered feed files into the order tables.

A delivery is one row of the landing zone: ``file_name, feed, arrived_at,
content``. Each delivery is parsed and validated in place (one row per
delivery, checked with higher-order functions over its records), so bad
files are found without shuffling their records. A valid delivery replaces
all landed rows of its file name; an invalid one changes nothing and is
written to a quarantine table with the reason.

The landed tables are partitioned by order month. A run rewrites only the
months that gain or lose rows, so landing a few files does not rewrite the
history, and rerunning a run (for example after a failure) writes the same
partitions with the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import checked_small_side, materialized
from ..operators.orders import STORED_COLUMNS
from .deliveries import parse_csv_deliveries, parse_json_deliveries

#: Landed columns of the order tables, with the feed name first.
LANDED_COLUMNS = ("source", *STORED_COLUMNS)

#: Schema of a landed order table as stored, partition column last.
LANDED_SCHEMA = (
    "source string, order_date date, zip string, country string, order_id bigint, order_lines string, "
    "source_file string, loaded_at timestamp, month_start date")


def counted_deliveries(feed_files: DataFrame) -> DataFrame:
    """The delivery that counts per file name: the latest ``arrived_at``;
    identical repeated delivery rows count once."""
    distinct = feed_files.dropDuplicates(["file_name", "arrived_at"])
    w = Window.partitionBy("file_name").orderBy(F.col("arrived_at").desc())
    return distinct.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def checked_deliveries(feed_files: DataFrame) -> DataFrame:
    """Every distinct delivery parsed and validated, with ``records`` and ``reason``."""
    distinct = feed_files.dropDuplicates(["file_name", "arrived_at"])
    csv = parse_csv_deliveries(distinct.where(F.col("feed") == "csv"))
    js = parse_json_deliveries(distinct.where(F.col("feed") == "json"))
    cols = ["file_name", "feed", "arrived_at", "records", "reason"]
    csv = csv.select("file_name", "feed", "arrived_at",
                     F.transform("records", lambda r: F.struct(
                         r["Date"].alias("Date"), r["Zip"].alias("Zip"), r["Country"].alias("Country"),
                         r["OrderID"].alias("OrderID"), r["OrderLines"].alias("OrderLines"))).alias("records"),
                     "reason")
    js = js.select("file_name", "feed", "arrived_at",
                   F.transform("records", lambda r: F.struct(
                       r["Date"].alias("Date"), r["Zip"].alias("Zip"), F.lit(None).cast("string").alias("Country"),
                       r["OrderID"].alias("OrderID"), r["OrderLines"].alias("OrderLines"))).alias("records"),
                   "reason")
    return csv.select(*cols).unionByName(js.select(*cols))


def delivered_rows(deliveries: DataFrame, *kept: str) -> DataFrame:
    """Landed rows of valid deliveries: one per record, text kept exactly,
    an empty CSV field or JSON null as null. The columns ``kept`` of the
    deliveries follow."""
    rows = deliveries.where(F.col("reason").isNull()).select(
        "feed", "file_name", "arrived_at", *kept, F.explode("records").alias("r"))
    r = F.col("r")

    def text(name: str) -> Column:
        return F.when((r[name] != "") | (F.col("feed") != "csv"), r[name])

    return rows.select(
        F.col("feed").alias("source"), F.to_date(r["Date"], "yyyy-MM-dd").alias("order_date"),
        text("Zip").alias("zip"), text("Country").alias("country"),
        r["OrderID"].cast("bigint").alias("order_id"), text("OrderLines").alias("order_lines"),
        F.col("file_name").alias("source_file"), F.col("arrived_at").alias("loaded_at"), *kept)


def month_starts(df: DataFrame, col: str = "month_start") -> list:
    """The distinct month starts of ``df`` (at most one per calendar month)."""
    return sorted(r[0] for r in df.select(col).distinct().collect() if r[0] is not None)


def in_months(date_col: str, months: list) -> Column:
    """``date_col`` falls in one of ``months``, as date ranges Parquet can use
    to skip row groups."""
    cond = F.lit(False)
    for start in months:
        after = dt.date(start.year + (start.month == 12), start.month % 12 + 1, 1)
        cond = cond | ((F.col(date_col) >= F.lit(start)) & (F.col(date_col) < F.lit(after)))
    return cond


def with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn("month_start", F.trunc("order_date", "month"))


def differing_months(wanted: DataFrame, stored: DataFrame) -> list:
    """The months in which two sets of landed rows hold different deliveries."""
    keys = ["month_start", "source_file", "loaded_at"]
    rows = wanted.select(*keys, F.lit(1).alias("n")).unionByName(stored.select(*keys, F.lit(-1).alias("n")))
    return month_starts(rows.groupBy(*keys).agg(F.sum("n").alias("n")).where("n <> 0"))


def replace_months(rows: DataFrame, path: str, months: list, by_month: bool = False) -> None:
    """Put ``rows`` in the place of all rows that the table at ``path`` has in
    ``months``. A month without rows is overwritten with an empty file, since
    a partition overwrite touches only partitions that it has rows for. Rows that are
    stored ``by_month`` already are not shuffled again."""
    if not months:
        return
    (rows if by_month else rows.hint("rebalance", "month_start")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("month_start").parquet(path)
    for month in sorted(set(months) - set(month_starts(rows))):
        (rows.drop("month_start").where(F.lit(False)).write.mode("overwrite")
             .option("partitionOverwriteMode", "static").parquet(f"{path}/month_start={month}"))


def land_order_files(spark: SparkSession, feed_files: DataFrame, landed: dict[str, DataFrame], root: str) -> DataFrame:
    """Land the deliveries of ``feed_files`` on top of the ``landed`` feed
    tables (keyed by feed, ``csv`` and ``json``), writing ``<root>/orders_<feed>``
    and ``<root>/quarantine``. Returns the landed rows of all feeds.

    The result depends on the inputs alone, whatever an earlier run left. When the
    tables were written completely before, stored and wanted rows are compared
    by file, month and landing time, without reading the order lines, and only
    months that differ are read whole and rewritten.
    """
    # Parsed and checked once; the quarantine and both feeds read this copy.
    checked = materialized(checked_deliveries(feed_files))
    quarantine = checked.where(F.col("reason").isNotNull()).select("file_name", "feed", "arrived_at", "reason")
    quarantine.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{root}/quarantine")
    valid = materialized(counted_deliveries(checked).where(F.col("reason").isNull()))
    out = []
    for feed, base in landed.items():
        country = F.col("country") if "country" in base.columns else F.lit(None).cast("string")
        base_rows = base.select(F.lit(feed).alias("source"), "order_date", "zip", country.alias("country"),
                                "order_id", "order_lines", "source_file", "loaded_at")
        mine = valid.where(F.col("feed") == feed)
        replaced = checked_small_side(mine.select(F.col("file_name").alias("source_file")))
        new_rows = materialized(delivered_rows(mine).select(*LANDED_COLUMNS))
        path = f"{root}/orders_{feed}"
        wanted = with_month(base_rows.join(replaced, "source_file", "left_anti").unionByName(new_rows))
        if path_exists(spark, f"{path}/_SUCCESS"):
            months = differing_months(wanted, spark.read.schema(LANDED_SCHEMA).parquet(path))
            kept = base_rows.where(in_months("order_date", months)).join(replaced, "source_file", "left_anti")
            changed = kept.unionByName(new_rows.where(in_months("order_date", months)))
            replace_months(with_month(changed), path, months)
        else:
            (wanted.hint("rebalance", "month_start").write.mode("overwrite")
                   .option("partitionOverwriteMode", "static").partitionBy("month_start").parquet(path))
        out.append(spark.read.schema(LANDED_SCHEMA).parquet(path).select(*LANDED_COLUMNS))
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
