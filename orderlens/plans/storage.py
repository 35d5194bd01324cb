"""Jobs that write tables for repeated analysis: the flattened order lines,
the landed feeds by name, the de-duplicated orders, and a monthly revenue
table kept current by merging in only the months touched by new rows.

Every write replaces what a previous run of the same job wrote, so a rerun
or a retry after a failure leaves the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lines import REVENUE_SUM_TYPE
from ..operators.cleaning import clean_orders as clean
from ..operators.joins import checked_small_side
from ..operators.orders import LINE_COLUMNS, STORED_COLUMNS, count_copies, order_lines, stored_rows, unify_orders
from ..session import source_tag, storage_root
from ..sources.landing import in_months, month_starts, path_exists
from ..sources.tables import read_feeds
from ..streaming.revenue import merge_changes
from .common import LINES_CTE
from .feeds import STORED_CTE


#: Stored schema of the lines table (partition columns last).
LINES_SCHEMA = (
    "source string, order_date date, zip string, country string, order_id bigint, line_pos int, "
    "order_line int, product_id int, units int, revenue decimal(18,4), year int, month int")

#: Stored schema of the monthly country revenue table.
REVENUE_SCHEMA = (
    "country string, lines bigint, revenue decimal(28,4), year int, month int")


def write_table(df: DataFrame, path: str, partition_by=(), name: str | None = None) -> None:
    """Replace the table at ``path`` with ``df``; register it as ``name``.

    A partitioned table is first rebalanced on its partition columns:
    adaptive execution then cuts each partition value (a hot month included)
    into tasks of the advisory size, so every folder gets a few well-sized
    files instead of one small file per input task.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer.option("path", path).saveAsTable(name)
    else:
        writer.save(path)


def stored_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The table just written at ``path``.

    All results of a session that read it share one view, and so one list of its
    files, which is renewed here. A result returned before the table was replaced
    then reads the new rows instead of looking for files that are gone.
    """
    view = f"stored_{source_tag(path)}"
    if spark.catalog.tableExists(view):
        spark.catalog.refreshTable(view)
    else:
        (spark.read.schema(schema) if schema else spark.read).parquet(path).createTempView(view)
    return spark.table(view)


def materialize_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write typed lines partitioned by year and month; return the table.

    Later queries filtering on year and month read only those folders.
    """
    write_table(lines.select(*LINE_COLUMNS), path, ("year", "month"))
    return stored_table(lines.sparkSession, path, LINES_SCHEMA).select(*LINE_COLUMNS)


def materialize_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the feeds of ``folder`` once into a month-partitioned lines table."""
    lines = order_lines(unify_orders(read_feeds(spark, folder)))
    return materialize_lines(lines, f"{storage_root(spark, folder)}/order_lines")


def land_feeds(feeds: dict[str, DataFrame], root: str, prefix: str = "landed_") -> DataFrame:
    """Store each feed as table ``<prefix><feed>`` partitioned by order month
    and scan them back by name."""
    spark = next(iter(feeds.values())).sparkSession
    parts = []
    for source, df in feeds.items():
        name = f"{prefix}{source}"
        rows = stored_rows({source: df}).withColumn("month_start", F.trunc("order_date", "month"))
        write_table(rows, f"{root}/{name}", ("month_start",), name=name)
        parts.append(spark.table(name).select("source", *STORED_COLUMNS, "month_start"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def landed_name(folder: str, feed: str = "") -> str:
    """The table name of a feed landed from ``folder``; every folder has its own."""
    return f"landed_{source_tag(folder)}_{feed}".lower()


def land_feed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed feed as a named, month-partitioned table (``landed_name``), read
    back by name."""
    return land_feeds(read_feeds(spark, folder), storage_root(spark, folder), landed_name(folder))


def orders_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct stored row of each feed with its number of copies,
    written as one table per feed."""
    root = storage_root(spark, folder)
    parts = []
    for source, df in read_feeds(spark, folder).items():
        rows = count_copies(stored_rows({source: df}), ["source", *STORED_COLUMNS])
        path = f"{root}/deduplicated_{source}"
        write_table(rows, path)
        parts.append(stored_table(spark, path))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def cleaned_orders(spark: SparkSession, feeds: dict[str, DataFrame], path: str) -> DataFrame:
    """Replace the table at ``path`` with the cleaned orders of the feeds."""
    rows = clean(unify_orders(feeds, extra=("source_file", "loaded_at")))
    write_table(rows.withColumn("month_start", F.trunc("order_date", "month")), path, ("month_start",))
    return stored_table(spark, path).select(rows.columns)


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One table of all orders with one spelling per country, repaired zip codes
    and no repeated rows."""
    return cleaned_orders(spark, read_feeds(spark, folder), f"{storage_root(spark, folder)}/clean_orders")


# ---------------------------------------------------------------------------
# Monthly country revenue, refreshed incrementally by loaded_at
# ---------------------------------------------------------------------------

def monthly_country_revenue(lines: DataFrame) -> DataFrame:
    """Lines and revenue per (year, month, country)."""
    return lines.groupBy("year", "month", "country").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("revenue").cast(REVENUE_SUM_TYPE).alias("revenue"))


def read_high_water_marks(spark: SparkSession, state_path: str) -> list:
    """The greatest loaded_at that each successful run has merged, in order."""
    if not path_exists(spark, state_path):
        return []
    return sorted(row[0] for row in spark.read.schema("loaded_at timestamp").parquet(state_path).collect())


def refresh_monthly_country_revenue(spark: SparkSession, feeds: dict[str, DataFrame], table_path: str,
                                    state_path: str, until=None) -> DataFrame:
    """Merge the rows landed since the last run into the stored table.

    Rows with ``loaded_at`` from the last high-water mark on (and not after
    ``until``, when given) tell which groups of year, month and country they
    touch. Those are recomputed from all lines (late rows update their old
    month); the others keep their rows.

    The months with touched groups are staged whole before they replace the stored
    ones, and the mark is added last. A run that finds the staged months of one
    that stopped in between puts them in place first.
    """
    orders = unify_orders(feeds, extra=("loaded_at",))
    if until is not None:
        orders = orders.where(F.col("loaded_at") <= F.lit(until))
    marks = read_high_water_marks(spark, state_path)
    staged = f"{state_path}_staged/{len(marks)}"
    if path_exists(spark, f"{staged}/rows/_SUCCESS"):
        merge_changes(spark, None, table_path, f"{staged}/rows")
        spark.read.schema("loaded_at timestamp").parquet(f"{staged}/mark").write.mode("append").parquet(state_path)
        return refresh_monthly_country_revenue(spark, feeds, table_path, state_path, until)
    # Rows at the mark itself are taken again: a file landed in the same
    # instant as the last run's newest row is not missed, and recomputing a
    # group twice gives the same totals.
    new = orders.where(F.col("loaded_at") >= F.lit(marks[-1])) if marks else orders
    month = F.trunc("order_date", "month")
    # At most one row per calendar month and country.
    touched = checked_small_side(new.select(month.alias("month_start"), F.col("country").alias("touched")).distinct())
    months = month_starts(touched)
    mark = orders.agg(F.max("loaded_at").alias("loaded_at")).where("loaded_at is not null")
    if months:
        mine = orders.where(in_months("order_date", months)).join(
            touched, (month == F.col("month_start")) & F.col("country").eqNullSafe(F.col("touched")), "left_semi")
        mark.write.mode("overwrite").parquet(f"{staged}/mark")
        merge_changes(spark, monthly_country_revenue(order_lines(mine, keys=("Revenue",))), table_path, f"{staged}/rows")
        spark.read.schema("loaded_at timestamp").parquet(f"{staged}/mark").write.mode("append").parquet(state_path)
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], REVENUE_SCHEMA).select("year", "month", "country", "lines", "revenue")
    return stored_table(spark, table_path, REVENUE_SCHEMA).select("year", "month", "country", "lines", "revenue")


def incremental_monthly_country_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the stored monthly revenue table of ``folder`` up to date and return it."""
    root = storage_root(spark, folder)
    return refresh_monthly_country_revenue(
        spark, read_feeds(spark, folder), f"{root}/monthly_country_revenue",
        f"{root}/monthly_country_revenue_state")


#: DuckDB: what the lines table holds once written.
MATERIALIZE_ORDER_LINES_SQL = f"WITH {LINES_CTE} SELECT * FROM lines"

#: DuckDB: the landed feeds with their order month.
LAND_FEED_TABLES_SQL = f"""WITH {STORED_CTE}
SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month_start FROM stored"""

#: DuckDB: distinct stored rows with their copies.
ORDERS_DEDUPLICATED_SQL = f"""WITH {STORED_CTE}
SELECT *, count(*) AS copies FROM stored
GROUP BY source, order_date, zip, country, order_id, order_lines, source_file, loaded_at"""

#: DuckDB: the stored table after refreshing over every loaded row.
INCREMENTAL_MONTHLY_COUNTRY_REVENUE_SQL = f"""WITH {LINES_CTE}
SELECT year, month, country, count(*) AS lines, sum(revenue) AS revenue FROM lines GROUP BY year, month, country"""

#: DuckDB: distinct stored rows.
STREAM_ORDER_DEDUP_SQL = f"WITH {STORED_CTE} SELECT DISTINCT * FROM stored"
