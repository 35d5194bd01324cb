"""Spark session helpers shared by the jobs."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession

#: Session settings the jobs rely on: UTC dates, adaptive execution with
#: skew-join splitting, and ANSI casts so malformed numbers raise instead of
#: silently turning into nulls.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "orderlens", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for state, checkpoints and written tables.

    This is ``spark.checkpoint.dir`` when the cluster names one, otherwise the
    session's warehouse folder (``spark.sql.warehouse.dir``). Both are
    settings of the session, so a job never picks a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir")
    return path.rstrip("/")


def source_tag(source: str) -> str:
    """A name for the input ``source`` (a folder of landed tables): a hash of the path
    tells folders apart whose names differ only in signs."""
    path = source.rstrip("/")
    return re.sub(r"[^A-Za-z0-9]+", "_", path).strip("_") + "_" + hashlib.sha256(path.encode()).hexdigest()[:12]


def storage_root(spark: SparkSession, source: str) -> str:
    """Folder for the tables and state a job derives from the input ``source``, kept
    apart per input."""
    return f"{shared_dir(spark)}/orderlens/{source_tag(source)}"
