"""What changed between the versions of a file that was delivered again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import checked_small_side, materialized
from .landing import checked_deliveries, delivered_rows


def corrected_deliveries(feed_files: DataFrame, landed: dict[str, DataFrame]) -> DataFrame:
    """One row per valid delivery that has an earlier version: the ids of orders
    removed, changed and added since then, and ``corrected_lines``, the number of
    its order lines marked as corrected.

    The versions of a file are its rows in the ``landed`` tables, then its valid
    deliveries in order of arrival. They are compared as sets of rows, so the
    order and number of equal rows do not matter. Rows without an order id are
    compared with nothing, and deliveries without a file name are left out.
    """
    arrival = Window.partitionBy("file_name").orderBy("arrived_at")
    valid = materialized(checked_deliveries(feed_files).where("reason is null and file_name is not null")
                         .withColumn("version", F.row_number().over(arrival)))
    names = checked_small_side(valid.select(F.col("file_name").alias("source_file")).distinct())
    marked = F.filter(F.from_json("order_lines", "array<struct<Corrected: boolean>>"), lambda line: line["Corrected"])
    rows = delivered_rows(valid, "version").withColumn("corrected", F.coalesce(F.array_size(marked), F.lit(0)))
    for table in landed.values():
        if "country" not in table.columns:
            table = table.withColumn("country", F.lit(None).cast("string"))
        before = table.join(names, "source_file", "left_semi").withColumns({"version": F.lit(0), "corrected": F.lit(0)})
        rows = rows.unionByName(before, allowMissingColumns=True)

    # Each row counts for its own version and as what the next one is compared with.
    content = F.sha2(F.to_json(F.struct("order_date", "zip", "country", "order_lines")), 256)
    sides = F.explode(F.array(F.struct("version", F.lit(True).alias("now")),
                              F.struct((F.col("version") + 1).alias("version"), F.lit(False).alias("now"))))
    orders = (rows.select("source_file", "order_id", "corrected", content.alias("content"), sides.alias("side"))
              .select("source_file", "order_id", "corrected", "content", "side.*")
              .groupBy("source_file", "version", "order_id")
              .agg(F.sort_array(F.collect_set(F.when(F.col("now"), F.col("content")))).alias("after"),
                   F.sort_array(F.collect_set(F.when(~F.col("now"), F.col("content")))).alias("before"),
                   F.sum(F.when(F.col("now"), F.col("corrected")).otherwise(0)).alias("corrected")))

    def ids(condition: str, name: str):
        return F.sort_array(F.collect_set(F.when(F.expr(condition), F.col("order_id")))).alias(name)

    changes = orders.groupBy(F.col("source_file").alias("file_name"), "version").agg(
        ids("size(after) = 0", "removed_orders"),
        ids("size(after) > 0 and size(before) > 0 and after <> before", "changed_orders"),
        ids("size(before) = 0", "added_orders"),
        F.sum("corrected").alias("corrected_lines"), F.max(F.size("before") > 0).alias("compared"))
    none = F.array().cast("array<bigint>")
    return (valid.select("feed", "file_name", "arrived_at", "version").join(changes, ["file_name", "version"], "left")
            .where("version > 1 or compared")
            .select("feed", "file_name", "arrived_at",
                    *(F.coalesce(name, none).alias(name) for name in ("removed_orders", "changed_orders", "added_orders")),
                    F.coalesce("corrected_lines", F.lit(0)).cast("bigint").alias("corrected_lines")))
