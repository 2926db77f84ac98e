"""Where jobs keep intermediate tables, stream checkpoints and state.

Jobs that must cut lineage, keep stream checkpoints or store a merged table
write below the shared folder the cluster names in ``spark.checkpoint.dir``.
A machine-local temporary folder would vanish with the executor that wrote it,
so on a cluster the setting is required rather than guessed; only a local
master, where one machine runs every task, gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured on the session."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        root = sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        # One machine runs every task, so a folder of its own is shared by all of them.
        root = tempfile.mkdtemp(prefix="staylytics-checkpoints-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
