"""Every version of each delivered order, with the time it was valid.

A file's content changes whenever a valid delivery replaces it. Each order record
is followed through these changes as a sum of steps: copies that appear at one
moment and vanish at another. Steps that cancel out leave no trace, so a record
that a new delivery repeats unchanged keeps one unbroken row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import checked_small_side, materialized
from ..operators.orders import split_repeats, stored_rows
from .landing import checked_deliveries, delivered_rows

#: What tells order records apart.
RECORD = ("source", "source_file", "order_date", "zip", "country", "order_id", "order_lines")


def order_history(feed_files: DataFrame, landed: Mapping[str, DataFrame]) -> DataFrame:
    """One row per record and unbroken time in which its file holds it equally
    often: the record, ``copies``, ``valid_from`` and ``valid_to`` (null while valid).

    A file holds the rows of its latest valid delivery; before the first one, its
    rows in the ``landed`` tables, each from its own landing on. Invalid
    deliveries change nothing.
    """
    versions = Window.partitionBy("file_name").orderBy("arrived_at")
    valid = materialized(checked_deliveries(feed_files).where("reason is null").withColumns({
        "until": F.lead("arrived_at").over(versions), "first": F.min("arrived_at").over(versions)}))
    replaced = checked_small_side(valid.select(F.col("file_name").alias("source_file"), F.col("first").alias("until")).distinct())
    rows = stored_rows(landed).join(replaced, "source_file", "left").where("until is null or loaded_at < until")
    rows = rows.select(*RECORD, "loaded_at", "until").unionByName(delivered_rows(valid, "until").select(*RECORD, "loaded_at", "until"))
    # A record that is delivered once has one row, from its landing until it is replaced.
    once, again = split_repeats(rows, RECORD)
    single = once.where("loaded_at is not null and (until is null or loaded_at < until)").select(
        *RECORD, F.lit(1).cast("long").alias("copies"), F.col("loaded_at").alias("valid_from"), F.col("until").alias("valid_to"))
    steps = F.explode(F.array(F.struct(F.col("loaded_at").alias("valid_from"), F.lit(1).alias("step")),
                              F.struct(F.col("until").alias("valid_from"), F.lit(-1).alias("step")))).alias("change")
    # Copies are counted before the shuffle, so a record repeated very often is one row per task.
    changes = (again.select(*RECORD, steps).select(*RECORD, "change.*").where("valid_from is not null")
               .groupBy(*RECORD, "valid_from").agg(F.sum("step").alias("step")).where("step <> 0"))
    record = Window.partitionBy(*RECORD).orderBy("valid_from")
    several = changes.withColumns({"copies": F.sum("step").over(record), "valid_to": F.lead("valid_from").over(record)})
    return single.unionByName(several.where("copies > 0").select(*RECORD, "copies", "valid_from", "valid_to"))


def orders_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The order tables as they were at ``moment``, repeated rows included."""
    then = history.where((F.col("valid_from") <= F.lit(moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment))))
    return then.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(*RECORD)
