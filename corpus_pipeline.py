"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the documents that the step
before it kept and returns what it keeps itself; the last one returns the
pieces of packed sequences. ``run`` stores the result of every step in the
cluster's shared folder, so a failure never repeats more than one step, and
removes what the step needed on the way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import decontaminate, exact_dedup, near_dedup, packing, quality
from orderlens.llm.encoding import default_vocabulary
from orderlens.operators.joins import materialized, temporary_results
from orderlens.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model fitted on the labelled ones does not reject."""
    return quality.drop_low_quality(docs, quality.fit_on_labels(docs, read_table(spark, folder, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with nearly the same text."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not repeat benchmark passages."""
    return decontaminate.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in training sequences of a fixed length."""
    return packing.pack_documents(docs, default_vocabulary())


STAGES = [
    ("quality", keep_good_quality),
    ("exact duplicates", drop_copies),
    ("near-duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_copies),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents of a folder of tables."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        with temporary_results(spark):
            docs = materialized(stage(spark, docs, folder), lasting=True)
    return docs
