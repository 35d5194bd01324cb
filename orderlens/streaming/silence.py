"""Alerts about feeds that fall silent, raised while order rows are landed.

The clock is the latest landing time seen in any feed, never the time of day.
After each batch the clock and every feed's last landing time are stored under
the checkpoint, a few rows per batch. A batch reads what the one before it
stored and replaces its own alerts, so a replay after a restart neither repeats
nor loses one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.joins import materialized

#: Seconds without a landing after which a feed counts as silent.
SILENT_SECONDS = 31 * 86400

STATE_SCHEMA = "source string, last_loaded_at timestamp, alerted boolean"
ALERT_SCHEMA = "source string, last_loaded_at timestamp, alert_at timestamp, batch_id long"


def after(seconds: int):
    return F.timestamp_micros(F.unix_micros("last_loaded_at") + F.lit(seconds * 1_000_000))


def watch_batch(rows: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The alerts of one batch of landed rows (``source``, ``loaded_at``), and the
    state after it.

    The rows are reduced to the first and last landing of each feed and day, which
    is enough to see any silence of more than a day. Rows landed no later than
    what the state knows of their feed add nothing.
    """
    daily = rows.groupBy("source", F.floor(F.unix_seconds("loaded_at") / 86400).alias("day")).agg(
        F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last_loaded_at"))
    known = state.select("source", F.col("last_loaded_at").alias("known"))
    newer = (daily.join(F.broadcast(known), "source", "left").where("known is null or last_loaded_at > known")  # one row per feed
             .select("source", F.greatest("first", "known").alias("first"), "last_loaded_at", F.lit(False).alias("alerted")))
    spans = materialized(newer.unionByName(state.withColumn("first", F.col("last_loaded_at"))))
    order = Window.partitionBy("source").orderBy("last_loaded_at")
    clock = spans.agg(F.max("last_loaded_at")).scalar()
    spans = spans.withColumn("next", F.lead("first").over(order))
    silent = F.coalesce("next", clock) > after(SILENT_SECONDS)
    spans = spans.withColumn("silent", silent)
    alerts = spans.where("silent and not alerted").select("source", "last_loaded_at", after(SILENT_SECONDS).alias("alert_at"))
    return alerts, spans.where("next is null").select("source", "last_loaded_at", (F.col("alerted") | F.col("silent")).alias("alerted"))


def start_silent_feed_alerts(feeds: dict[str, DataFrame], alerts: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Watch the streams of landed rows and keep their alerts in the table ``alerts``."""
    spark = next(iter(feeds.values())).sparkSession
    rows = None
    for source, feed in feeds.items():
        part = feed.select(F.lit(source).alias("source"), "loaded_at")
        rows = part if rows is None else rows.unionByName(part)

    def watch(batch: DataFrame, batch_id: int) -> None:
        before = f"{checkpoint}/feeds/{batch_id - 1}"
        state = spark.read.schema(STATE_SCHEMA).parquet(before) if batch_id else spark.createDataFrame([], STATE_SCHEMA)
        found, left = watch_batch(batch, state)
        found.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{alerts}/batch_id={batch_id}")
        left.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{checkpoint}/feeds/{batch_id}")

    return rows.writeStream.foreachBatch(watch).option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def read_silent_feed_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """All alerts so far: ``source``, ``last_loaded_at`` and ``alert_at``."""
    return spark.read.schema(ALERT_SCHEMA).parquet(alerts).select("source", "last_loaded_at", "alert_at")
