"""Spark session settings and the shared work folder of a run.

Jobs never pick their own scratch location: streams keep checkpoints, and snapshots that
cut lineage are written, under the folder the cluster names in ``spark.checkpoint.dir``.
Only a local session with that setting unset gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every roadops session wants: adaptive execution re-plans joins and partition
# counts at run time, skewed partitions are split, and the session zone is fixed so that
# instants print the same everywhere.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "roadops",
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written snapshots.

    Read from ``spark.checkpoint.dir``; only a local session without it gets a fresh
    temporary folder, which is then recorded in the session so that later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if root:
            # The context appends its own sub-folder; use its parent as the root.
            root = os.path.dirname(root.rstrip("/"))
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="roadops-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique path under the checkpoint root, for one run of one job step."""
    root = checkpoint_root(spark).rstrip("/")
    return "/".join([root, *parts, uuid.uuid4().hex])
