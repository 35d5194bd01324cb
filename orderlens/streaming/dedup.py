"""Pass landed order rows on as a stream, dropping exact repeats.

A feed can land weeks behind the others, so no row is ever too late: every row is
remembered for good, as a digest below the checkpoint. Equal rows were landed at
the same time, so a batch reads only the digests of the times it has rows from.
Each batch writes a folder of its own, which a replay after a restart replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.joins import checked_small_side
from ..operators.orders import STORED_COLUMNS, stored_rows

ROW_COLUMNS = ("source", *STORED_COLUMNS)
#: Digests are stored by the 90 days in which their rows were landed.
PERIOD_MICROS = 90 * 86_400_000_000
SEEN_SCHEMA = "hash bigint, digest binary, period int, batch bigint"


def with_digest(rows: DataFrame) -> DataFrame:
    """The time of landing counts to the microsecond, which JSON text alone would cut off."""
    parts = [F.unix_micros(c).alias(c) if c == "loaded_at" else F.col(c) for c in ROW_COLUMNS]
    return rows.withColumn("digest", F.unhex(F.sha2(F.to_json(F.struct(*parts)), 256)))


def write_new_rows(batch: DataFrame, batch_id: int, output_path: str, checkpoint: str) -> None:
    """Write the distinct rows of a batch that no earlier batch had. Only rows whose
    hash occurs more than once are compared by digest."""
    spark, seen = batch.sparkSession, f"{checkpoint}/seen"
    hashed = batch.withColumn("hash", F.xxhash64(*ROW_COLUMNS))
    period = F.coalesce(F.floor(F.unix_micros("loaded_at") / PERIOD_MICROS), F.lit(-1)).cast("int")
    (with_digest(hashed).select("hash", "digest", period.alias("period"), F.lit(batch_id).cast("long").alias("batch"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period", "batch").parquet(seen))
    known = spark.read.schema(SEEN_SCHEMA).parquet(seen).where(F.col("batch") <= batch_id)
    periods = [row.period for row in known.where(F.col("batch") == batch_id).select("period").distinct().collect()]
    known = known.where(F.col("period").isin(periods))
    repeated = checked_small_side(known.groupBy("hash").agg(F.count("*").alias("n"), F.max("batch").alias("last"))
                                  .where((F.col("n") > 1) & (F.col("last") == batch_id)).select("hash"))
    earlier = known.where(F.col("batch") < batch_id).join(repeated, "hash", "left_semi").select("digest")
    again = with_digest(hashed.join(repeated, "hash", "left_semi")).dropDuplicates(["digest"]).join(earlier, "digest", "left_anti")
    new = hashed.join(repeated, "hash", "left_anti").select(*ROW_COLUMNS).unionByName(again.select(*ROW_COLUMNS))
    new.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{output_path}/batch={batch_id}")


def start_order_dedup(feeds: dict[str, DataFrame], output_path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Start the query adding distinct rows to ``output_path``, by ``batch``."""
    writer = stored_rows(feeds).writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: write_new_rows(batch, batch_id, output_path, checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()
