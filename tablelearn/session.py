"""Session helpers: where jobs put the files they make.

Jobs that write models, exported files or stream checkpoints put them under
the session's checkpoint directory (``spark.checkpoint.dir``), which on a
cluster names a shared, fault-tolerant file system. Only a local-mode session
without that setting gets a fresh temporary folder, so tests and laptops work
without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output of this session.

    Reads ``spark.checkpoint.dir`` (or a directory set earlier with
    ``SparkContext.setCheckpointDir``). When neither is set and the master is
    local, a new temporary folder is made and registered; on a cluster an
    unset directory is an error, since a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(for example on HDFS or an object store) before running jobs"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablelearn-"))
    return sc.getCheckpointDir()


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint root for one run's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"
