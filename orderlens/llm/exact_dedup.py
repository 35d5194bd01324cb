"""Exact de-duplication by merging sorted runs of text digests in a tree.

Each input partition reduces its texts to a run: one row per digest with the
smallest id and the number of copies. Runs then merge in rounds, ``fan_in``
neighbours at a time, until one run is left. A run is spread over many tasks
by digest, and copies are already counted together within each run, so a text
with a third of all rows sends one row per run, not one per copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import checked_small_side, materialized
from ..sources.tables import read_table
from .groups import join_group_facts

#: Runs merged into one in each round.
FAN_IN = 8


def collapsed(text: Column) -> Column:
    """The text (null: empty) with each run of ASCII white space as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sorted_runs(runs: DataFrame) -> DataFrame:
    """Store the runs of one round in digest order, so that a lost executor
    costs at most the round it was working on."""
    return materialized(runs.sortWithinPartitions("run", "digest"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     fan_in: int = FAN_IN) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (the smallest id among
    equal texts), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they agree after collapsing white space; their SHA-256
    digest, their length and an independent 64-bit hash all have to agree.
    Null texts count as empty. A null id never becomes ``keep_id`` unless every
    id of the group is null. Rows that repeat an id and its text are all kept
    or all dropped. An empty table gives an empty result.
    """
    text = collapsed(F.col(text_col))
    digests = materialized(docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).select(
        "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), F.octet_length("text").alias("bytes"),
        F.xxhash64("text").alias("check"), F.spark_partition_id().alias("run")))
    keys = ["digest", "bytes", "check"]
    merged = sorted_runs(digests.groupBy("run", *keys)
                         .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    runs = (digests.agg(F.max("run")).first()[0] or 0) + 1
    while runs > 1:
        merged = sorted_runs(merged.withColumn("run", F.expr(f"run div {fan_in}")).groupBy("run", *keys)
                             .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
        runs = -(-runs // fan_in)
    return join_group_facts(digests.drop("run"), merged.drop("run"), keys, "group_size").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text a row with a smaller id has too. Of
    equal texts that all lack an id, one is left. Rows are dropped by id and
    text, so another text with the same id stays."""
    key, named = "_text_sha256", F.col(id_col).isNotNull()
    # Checked for its size, so that the texts themselves are shuffled only if need be.
    dropped = checked_small_side(duplicate_groups(docs, id_col, text_col).where("not kept").select(
        F.col("doc_id").alias(id_col), F.unhex("text_sha256").alias(key)).distinct())
    rows = docs.withColumn(key, F.unhex(F.sha2(collapsed(F.col(text_col)), 256)))
    left = rows.where(named).join(dropped, [id_col, key], "left_anti")
    unnamed = rows.where(~named).dropDuplicates([key]).join(dropped.where(~named), key, "left_anti")
    return left.select(docs.columns).union(unnamed.select(docs.columns))


def document_duplicates(spark, folder: str) -> DataFrame:
    """Exact duplicates among all documents of a folder of tables."""
    return duplicate_groups(read_table(spark, folder, "documents"))
