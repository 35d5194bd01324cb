"""Land feed files continuously as deliveries arrive.

Each micro-batch of deliveries is validated like the batch landing. For
every file name, the latest valid delivery of the batch replaces that file's
rows in the landed tables (a delivery older than one that was applied before is
ignored); invalid deliveries go to the quarantine table under
the batch id. A small manifest (file name -> order months, landing time),
bucketed by file name, tells which months a re-delivered file touches without
scanning the landed tables. Only the order months that gain or lose rows are
rewritten.

A partition overwrite removes the old content before the new one is in place,
so a job may stop in between. Everything a batch changes is therefore staged
below the checkpoint first. A batch that is replayed after a restart and finds
its staged copy complete puts that in place, and reads no table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.joins import checked_small_side, materialized
from ..sources.landing import (
    LANDED_COLUMNS, LANDED_SCHEMA, checked_deliveries, delivered_rows, month_starts, path_exists,
    replace_months, with_month,
)


#: Buckets of the file manifest: a batch reads and rewrites only the buckets
#: of the file names it delivers.
MANIFEST_BUCKETS = 256

#: One row per landed file and order month, with the arrival of the delivery that was
#: applied (null for rows that the tables started with).
MANIFEST_SCHEMA = "source_file string, month_start date, loaded_at timestamp, bucket int"

#: The months that a batch changes per feed; a null month stands for the feed itself.
CHANGED_SCHEMA = "feed string, month_start date"


def _bucket(col: Column) -> Column:
    return F.pmod(F.xxhash64(col), F.lit(MANIFEST_BUCKETS)).cast("int")


def file_months(rows: DataFrame) -> DataFrame:
    """Manifest rows of landed ``rows``: per file and order month, the latest
    landing time and the file's bucket."""
    return (rows.groupBy("source_file", F.trunc("order_date", "month").alias("month_start"))
                .agg(F.max("loaded_at").alias("loaded_at"))
                .withColumn("bucket", _bucket(F.col("source_file"))))


def _write(rows: DataFrame, path: str, by: str, mode: str = "static") -> None:
    """Overwrite the table at ``path``, or with ``dynamic`` the partitions in ``rows``."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(by).parquet(path)


def initialize_landed(landed: dict[str, DataFrame], root: str) -> None:
    """Write the starting tables and their file manifests once. A marker that is
    written last tells that a feed's table is complete."""
    for feed, base in landed.items():
        spark, marker = base.sparkSession, f"{root}/started_{feed}"
        if path_exists(spark, f"{marker}/_SUCCESS"):
            continue
        country = F.col("country") if "country" in base.columns else F.lit(None).cast("string")
        rows = base.select(F.lit(feed).alias("source"), "order_date", "zip", country.alias("country"),
                           "order_id", "order_lines", "source_file", "loaded_at")
        # Any delivery replaces the rows that were there before, whenever these were loaded.
        known = file_months(rows).withColumn("loaded_at", F.lit(None).cast("timestamp"))
        _write(known.hint("rebalance", "bucket"), f"{root}/files_{feed}", "bucket")
        _write(with_month(rows).hint("rebalance", "month_start"), f"{root}/orders_{feed}", "month_start")
        spark.range(1).write.mode("overwrite").parquet(marker)


def apply_deliveries(spark: SparkSession, deliveries: DataFrame, root: str, staged: str, batch_id: int) -> None:
    """Apply one batch of deliveries to the landed tables under ``root``, by way
    of complete copies of all that changes under ``staged``."""
    if not path_exists(spark, f"{staged}/changed/_SUCCESS"):
        stage_deliveries(spark, deliveries, root, staged, batch_id)
    changed: dict[str, list] = {}
    for row in spark.read.schema(CHANGED_SCHEMA).parquet(f"{staged}/changed").collect():
        changed.setdefault(row.feed, []).extend([row.month_start] if row.month_start else [])
    for feed, months in changed.items():
        replace_months(spark.read.schema(LANDED_SCHEMA).parquet(f"{staged}/orders_{feed}"), f"{root}/orders_{feed}", months,
                       by_month=True)
        entries = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{staged}/files_{feed}")
        _write(entries, f"{root}/files_{feed}", "bucket", "dynamic")


def stage_deliveries(spark: SparkSession, deliveries: DataFrame, root: str, staged: str, batch_id: int) -> None:
    """Write the new content of all months and manifest buckets that a batch
    changes and, last, the list of these months.

    The months and landing times of the delivered files come from the file
    manifest, reading only the buckets of those file names, and only the months
    that gain or lose rows are read, by partition value. The rows that stay lie by
    month, so the tasks that read them write them; only delivered rows are shuffled.
    """
    checked = materialized(checked_deliveries(deliveries))
    (checked.where(F.col("reason").isNotNull())
            .select("file_name", "feed", "arrived_at", "reason", F.lit(batch_id).alias("batch_id"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(f"{root}/quarantine"))
    # Which deliveries are applied is settled on their names; their records are read once.
    w = Window.partitionBy("file_name").orderBy(F.col("arrived_at").desc())
    valid = materialized(checked.where(F.col("reason").isNull()).select("file_name", "feed", "arrived_at")
                         .withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r"))
    changed = []
    for feed in ("csv", "json"):
        batch = valid.where(F.col("feed") == feed)
        # At most one value per bucket: bounded by MANIFEST_BUCKETS.
        buckets = sorted(r[0] for r in batch.select(_bucket(F.col("file_name"))).distinct().collect())
        if not buckets:
            continue
        manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root}/files_{feed}").where(F.col("bucket").isin(buckets))
        batch_files = checked_small_side(batch.select(F.col("file_name").alias("source_file")))
        landed_files = materialized(manifest.join(batch_files, "source_file", "left_semi"))
        landed_at = landed_files.groupBy(F.col("source_file").alias("file_name")).agg(
            F.max("loaded_at").alias("_landed"))
        mine = checked_small_side(
            batch.join(landed_at, "file_name", "left")
                 .where(F.col("_landed").isNull() | (F.col("arrived_at") >= F.col("_landed")))
                 .select(F.col("file_name").alias("source_file"), F.col("arrived_at").alias("applied_at")))
        replaced = mine.select("source_file")
        applied = checked.where(F.col("feed") == feed).join(
            mine, F.col("file_name").eqNullSafe(F.col("source_file")) & F.col("arrived_at").eqNullSafe(F.col("applied_at")),
            "left_semi")
        new_rows = materialized(with_month(delivered_rows(applied).select(*LANDED_COLUMNS)))
        months = month_starts(landed_files.join(replaced, "source_file", "left_semi").select("month_start")
                              .unionByName(new_rows.select("month_start")))
        table = spark.read.schema(LANDED_SCHEMA).parquet(f"{root}/orders_{feed}")
        kept = table.where(F.col("month_start").isin(months)).join(replaced, "source_file", "left_anti")
        _write(kept.select(*LANDED_COLUMNS, "month_start").unionByName(new_rows.hint("rebalance", "month_start")),
               f"{staged}/orders_{feed}", "month_start")
        entries = manifest.join(replaced, "source_file", "left_anti").unionByName(file_months(new_rows))
        _write(entries.hint("rebalance", "bucket"), f"{staged}/files_{feed}", "bucket")
        changed += [(feed, None), *((feed, month) for month in months)]
    spark.createDataFrame(changed, CHANGED_SCHEMA).write.mode("overwrite").parquet(f"{staged}/changed")


def start_land_order_files(feed_files: DataFrame, landed: dict[str, DataFrame], root: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Start landing the ``feed_files`` stream on top of the ``landed`` tables."""
    initialize_landed(landed, root)
    spark = feed_files.sparkSession

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        apply_deliveries(spark, batch, root, f"{checkpoint}/staged/{batch_id}", batch_id)

    writer = (feed_files.writeStream.foreachBatch(land_batch).option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    return writer.start()


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """The landed rows of both feeds."""
    csv = spark.read.schema(LANDED_SCHEMA).parquet(f"{root}/orders_csv").select(*LANDED_COLUMNS)
    js = spark.read.schema(LANDED_SCHEMA).parquet(f"{root}/orders_json").select(*LANDED_COLUMNS)
    return csv.unionByName(js)
