"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of the links ``a`` - ``b``: one row per node
    with ``component``, the smallest node it can reach.

    Links are rewritten in rounds until each node points at its component's
    smallest one: first the larger neighbours of a node, then the smaller ones
    are pointed at the smallest neighbour. The number of rounds grows with the
    logarithm of the longest path. Each round is stored, so losing an executor
    never costs more than one.
    """
    links = materialized(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.groupBy("a").agg(F.min("b").alias("component")).select(F.col("a").alias("node"), "component") \
                .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        links = materialized(small.select("e.*").where("a <> b").distinct())
