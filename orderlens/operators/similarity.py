"""The most similar curves of a table, found exactly and block by block.

Curves are dealt into blocks of bounded size. Each two blocks meet in one task,
which multiplies them as matrices and keeps only the best few partners of each
curve, so neither the pairs nor a whole block's similarities are ever stored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Curves in one block, and how many of them are compared with another block at once.
BLOCK_CURVES, SLICE_CURVES = 4096, 512


def directions(curves: pa.ChunkedArray) -> np.ndarray:
    """The curves as rows of length one."""
    rows = np.array(curves.to_pylist(), dtype=float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of extreme values stay in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def best_partners(ids: np.ndarray, rows: np.ndarray, other_ids: np.ndarray, others: np.ndarray, count: int):
    """For each of ``rows`` its ``count`` most similar ``others``, itself excluded."""
    count = min(count, len(other_ids))
    for at in range(0, len(ids), SLICE_CURVES):
        own, alike = ids[at:at + SLICE_CURVES], rows[at:at + SLICE_CURVES] @ others.T
        alike[own[:, None] == other_ids] = -1
        best = np.argpartition(-alike, count - 1, axis=1)[:, :count]
        values = np.take_along_axis(alike, best, axis=1)
        found = values > 0
        yield np.repeat(own, found.sum(axis=1)), other_ids[best[found]], values[found]


def most_similar(curves: DataFrame, key: str, curve: str, count: int = 10, block: int = BLOCK_CURVES) -> DataFrame:
    """For each ``key`` the ``count`` other keys with the greatest cosine above 0
    between their ``curve`` arrays: ``key``, ``similar_id``, ``similarity``.

    Arrays have the same length and some value other than 0; keys are distinct.
    ``curves`` should be a stored table, since its rows are counted first.
    """
    blocks = max(1, -(-curves.count() // block))
    rows = curves.select(F.col(key).alias("id"), F.col(curve).alias("curve"), F.pmod(F.xxhash64(key), F.lit(blocks)).alias("own"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def compare(table: pa.Table) -> pa.Table:
        own, ids, data = table["own"].to_numpy(), table["id"].to_numpy(), directions(table["curve"])
        first = own == own.min()
        sides = [(first, first)] if first.all() else [(first, ~first), (~first, first)]
        if table["own"][0].as_py() != table["other"][0].as_py() and first.all():
            sides = []  # the other block is empty
        parts = [part for a, b in sides for part in best_partners(ids[a], data[a], ids[b], data[b], count)]
        columns = [np.concatenate(column) for column in zip(*parts)] or [ids[:0], ids[:0], np.empty(0)]
        return pa.table(dict(zip(("id", "similar_id", "similarity"), columns)))

    kind = curves.schema[key].dataType.simpleString()
    found = (rows.groupBy(F.least("own", "other"), F.greatest("own", "other"))
             .applyInArrow(compare, f"id {kind}, similar_id {kind}, similarity double"))
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("similarity"), "similar_id"))
    return found.withColumn("place", place).where(F.col("place") <= count).select(F.col("id").alias(key), "similar_id", "similarity")
