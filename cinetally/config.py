"""Where jobs write, and the session settings they rely on.

Jobs never create a session; they take one. Result tables go under an output
root that defaults to the session's warehouse folder, and lineage cuts and
streaming progress go under the session's checkpoint folder. Both are shared
folders on a cluster; the checkpoint folder is only set here when the
session has none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_ROOT_KEY = "spark.cinetally.output.dir"


def output_root(spark: SparkSession) -> str:
    """Root folder for result tables: ``spark.cinetally.output.dir`` or the warehouse."""
    root = spark.conf.get(OUTPUT_ROOT_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/cinetally"
    return root.rstrip("/")


def table_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    return f"{(out_dir or output_root(spark)).rstrip('/')}/{name}"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set below the output root only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = output_root(spark) + "/_checkpoints"
        sc.setCheckpointDir(current)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir().rstrip("/")


def fresh_checkpoint_path(spark: SparkSession, label: str) -> str:
    """A new folder below the checkpoint root, for one streaming query run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def build_session(app_name: str = "cinetally", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Sessions of one member are merged within each task before they are shuffled.
        "spark.sql.sessionWindow.merge.sessions.in.local.partition": "true",
        # Pages can be large; smaller Arrow batches bound a Python worker's memory.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
