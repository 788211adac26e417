"""Spark session settings the library relies on.

Timestamps without a zone are parsed and compared as wall-clock values, so the
session zone is pinned to UTC.  Adaptive execution stays on so shuffle
partition counts, join strategies and skewed partitions are re-planned from
runtime statistics.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tillroll",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that save stage tables, streaming checkpoints or lineage cuts write
    below this folder, so on a cluster it must be on shared storage.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value.rstrip("/")
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return str(jdir.get()).rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # a single-machine session: its own temporary folder is shared by all tasks
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-checkpoints-"))
        return str(spark.sparkContext._jsc.sc().getCheckpointDir().get()).rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder "
        "(for example an HDFS or object-store path) before running jobs "
        "that save tables")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make the context checkpoint into the shared ``spark.checkpoint.dir``."""
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return str(jdir.get())
    root = checkpoint_root(spark)
    spark.sparkContext.setCheckpointDir(root)
    return root


def cut_lineage(df):
    """Materialize ``df`` reliably in the checkpoint folder and cut its lineage.

    Later jobs read the saved copy, so a lost executor costs a re-read rather
    than a recomputation of everything upstream.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
