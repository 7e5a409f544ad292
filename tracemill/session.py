"""Spark session settings and the shared work folder."""

from __future__ import annotations

import tempfile
from typing import Mapping, Optional

from pyspark.sql import SparkSession

# Settings the jobs are written for: UTC session time, adaptive execution
# (coalescing small shuffles and splitting skewed join partitions), and the
# RocksDB state store, which keeps large streaming join and commit state on
# local disk instead of executor memory.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: Optional[str] = None, app_name: str = "tracemill", conf: Optional[Mapping[str, str]] = None) -> SparkSession:
    """A session with the recommended settings, plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without one gets a fresh private folder, which is then also set as its
    checkpoint folder.
    """
    sc = spark.sparkContext
    # The setting comes first: Spark adds a folder of its own for each session
    # to the checkpoint folder in use, and tables must outlast the session.
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tracemill-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")
