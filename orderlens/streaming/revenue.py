"""Monthly revenue per country kept current from streams of landed order rows.

The running totals live in Spark's state store under the query checkpoint;
state holds one row per (year, month, country), bounded by the calendar, so
no watermark is needed and rows that land long after their month still
update it. Each micro-batch emits the groups it changed with their new totals.
The months they are in are rebuilt from the table's other groups plus these
totals, staged below the checkpoint and then swapped in by partition. A job
may stop during the swap, with a month removed and not yet replaced; the
replayed batch then puts its complete staged copy in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.lines import REVENUE_SUM_TYPE
from ..operators.orders import order_lines, unify_orders
from ..sources.landing import path_exists


def feed_streams(spark: SparkSession, sources: dict[str, str], schemas: dict) -> dict[str, DataFrame]:
    """One streaming DataFrame per feed over a folder of Parquet files."""
    return {feed: spark.readStream.schema(schemas[feed]).option("recursiveFileLookup", True).parquet(path)
            for feed, path in sources.items()}


RESULT_SCHEMA = "country string, lines bigint, revenue decimal(28,4), year int, month int"


def merge_changes(spark: SparkSession, changes: DataFrame, table: str, staged: str) -> None:
    """Merge one batch's changed groups into ``table`` by way of ``staged``."""
    if not path_exists(spark, f"{staged}/_SUCCESS"):
        stage_changes(spark, changes, table, staged)
    (spark.read.schema(RESULT_SCHEMA).parquet(staged)
          .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
          .partitionBy("year", "month").parquet(table))


def stage_changes(spark: SparkSession, changes: DataFrame, table: str, staged: str) -> None:
    """Write the new content of all months with changes to ``staged``."""
    months = [(r["year"], r["month"]) for r in changes.select("year", "month").distinct().collect()]
    rows = changes.select("year", "month", "country", "lines", "revenue")
    # The table is only ever written by partition swaps, which leave no
    # success marker at its root, so its folder is what tells it exists.
    if path_exists(spark, table):
        in_months = F.lit(False)
        for year, month in months:
            in_months = in_months | ((F.col("year") == year) & (F.col("month") == month))
        current = spark.read.schema(RESULT_SCHEMA).parquet(table).where(in_months)
        keys = rows.select(F.col("year").alias("_y"), F.col("month").alias("_m"), F.col("country").alias("_c"))
        kept = current.join(keys, (current.year == keys._y) & (current.month == keys._m)
                            & current.country.eqNullSafe(keys._c), "left_anti")
        rows = kept.select("year", "month", "country", "lines", "revenue").unionByName(rows)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("year", "month").parquet(staged)


def start_monthly_country_revenue(feeds: dict[str, DataFrame], root: str, checkpoint: str,
                                  trigger: dict | None = None) -> StreamingQuery:
    """Start the query that keeps ``<root>/table`` current."""
    spark = next(iter(feeds.values())).sparkSession
    lines = order_lines(unify_orders(feeds), keys=("Revenue",))
    totals = lines.groupBy("year", "month", "country").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("revenue").cast(REVENUE_SUM_TYPE).alias("revenue"))

    def write_changes(changed: DataFrame, batch_id: int) -> None:
        # Written on every attempt, since this is what computes the batch's state.
        path = f"{checkpoint}/changes/{batch_id}"
        changed.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
        merge_changes(spark, spark.read.schema(changed.schema).parquet(path), f"{root}/table", f"{checkpoint}/staged/{batch_id}")

    writer = (totals.writeStream.outputMode("update").foreachBatch(write_changes)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_monthly_country_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The current result table."""
    return spark.read.schema(RESULT_SCHEMA).parquet(f"{root}/table").select(
        "year", "month", "country", "lines", "revenue")
