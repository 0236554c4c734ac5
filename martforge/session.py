"""Session settings and the shared folders a job writes to."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are designed for. AQE coalesces small shuffle partitions,
# splits skewed join partitions (one seller or one person can hold a large
# share of rows) and turns a join into a broadcast when a side turns out small
# at run time. The session time zone is pinned so that NTZ arithmetic never
# depends on the machine.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    # Streaming state (one row per review key) can outgrow memory; RocksDB
    # keeps it on local disk with checkpointed changelogs.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app: str = "martforge", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings, plus any overrides."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session (``local[...]`` master, as in tests) may run without
    the setting; it then gets a fresh temporary folder. On a cluster a
    machine-local folder would not survive the loss of an executor, so the
    setting is required there.
    """
    global _LOCAL_FALLBACK
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        if _LOCAL_FALLBACK is None:
            _LOCAL_FALLBACK = tempfile.mkdtemp(prefix="martforge-ckpt-")
        current = _LOCAL_FALLBACK
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current


_LOCAL_FALLBACK: str | None = None


def warehouse_dir(spark: SparkSession) -> str:
    """Folder under which managed tables of the session are stored."""
    return spark.conf.get("spark.sql.warehouse.dir")
