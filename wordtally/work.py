"""Where jobs keep intermediate and output tables.

Jobs that checkpoint or write tables use the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster is a shared location every
executor can reach.  Only a local-mode session without one gets a fresh
temporary folder; a cluster session without one is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, or None when none is configured."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    conf = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    return conf or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating a temporary one in local mode only."""
    sc = spark.sparkContext
    found = checkpoint_dir(spark)
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return sc.getCheckpointDir() or found
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    local = tempfile.mkdtemp(prefix="wordtally-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def job_dir(spark: SparkSession, name: str, run: str | None = None) -> str:
    """A folder for one job's tables under the checkpoint folder.

    ``run`` names a run so a restart finds its own tables again; without it
    every call gets a new, unique folder.
    """
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/wordtally/{name}/{run or uuid.uuid4().hex}"


def work_partitions(spark: SparkSession) -> int:
    """Tasks for a CPU-heavy stage after a shuffle: the shuffle partition setting,
    at least the cluster's default parallelism."""
    parallelism = spark.sparkContext.defaultParallelism
    try:
        configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        configured = 0
    return max(configured, parallelism)
