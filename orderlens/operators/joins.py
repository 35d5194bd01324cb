"""Joins with a side that is usually small, broadcast only after its size is
checked.

Adaptive execution can turn a shuffle join into a broadcast once it has
measured the small side, but by then the large side has already been
shuffled. Here the small side is written to the shared folder first; its
row count comes from the Parquet footers, and only a side within the limit is
broadcast. A larger side falls back to an ordinary shuffle join.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir

#: Largest number of rows broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000

#: The folder of the run that is going on, if its intermediate results are to be removed.
_run_folder: ContextVar[str | None] = ContextVar("run_folder", default=None)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediate results made within, once what needs them is stored."""
    folder = f"{shared_dir(spark)}/orderlens/intermediate/run-{uuid.uuid4().hex}"
    token = _run_folder.set(folder)
    try:
        yield
    finally:
        _run_folder.reset(token)
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialized(df: DataFrame, lasting: bool = False) -> DataFrame:
    """``df`` computed once, written to the shared folder and read back.

    Used for an intermediate result that several branches of a plan read:
    it is computed a single time, and the lineage is cut at a copy that
    survives the loss of any executor. A ``lasting`` one outlives the
    ``temporary_results`` it is made in.
    """
    spark = df.sparkSession
    run = None if lasting else _run_folder.get()
    path = f"{run or shared_dir(spark) + '/orderlens/intermediate'}/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checked_small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` materialized, marked for broadcast when it holds at most
    ``max_rows`` rows (counted from the Parquet footers)."""
    small = materialized(df)
    return F.broadcast(small) if small.count() <= max_rows else small
