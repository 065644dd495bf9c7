"""Where a job may write: a run folder under the cluster's checkpoint directory.

On a cluster the shared checkpoint directory (``spark.checkpoint.dir``) is the
one place every executor can read and write, so jobs that must cut lineage or
persist intermediate tables put them there. The setting is read from the
session; it is only filled in for local sessions that lack it (tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory named by the session.

    Local sessions without one get a fresh private folder; a cluster session
    without one is an error, since a machine-local folder would not be seen
    by the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ...) that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="shiftwise-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, never-before-used folder for one run of ``job``."""
    return f"{checkpoint_root(spark)}/shiftwise/{job}/{uuid.uuid4().hex}"
