"""Where jobs keep their outputs and lineage cuts.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``,
which must be shared by all executors.  A session without that setting gets a
fresh local folder only when it runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up if missing in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="skytally-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint folder."""
    root = checkpoint_root(spark)
    return f"{root}/skytally-runs/{job}-{uuid.uuid4().hex[:12]}"
