"""Session settings and the shared work area where jobs write their tables.

Jobs write tables, ledgers and stream checkpoints under one root folder.  On a
cluster that root must be shared storage, so it is taken from the session's
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: UTC for all time arithmetic, ANSI SQL
# (bad casts raise unless try_ functions are used) and adaptive execution, which
# coalesces small shuffle partitions, splits skewed join partitions and switches
# to broadcast joins only after measuring the real size of a join side.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str | None = None, app_name: str = "sluice",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    A local session also gets a larger driver heap (local mode runs every
    task inside the driver) and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config("spark.driver.memory", "8g").config("spark.ui.enabled", "false")
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  A local session without
    it gets a new temporary folder, which is then recorded in the session so
    that every job of the run shares it.  A cluster session without it is an
    error: a machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)
    if not root:
        sc_dir = spark.sparkContext.getCheckpointDir()
        if sc_dir:
            root = os.path.dirname(sc_dir.rstrip("/"))
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder for their tables")
        root = tempfile.mkdtemp(prefix="sluice-work-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job, so runs never share files."""
    return f"{work_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"
