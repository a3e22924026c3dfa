"""Where jobs keep intermediate outputs and checkpoints.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``,
which every executor can reach. Only a local session without that setting
gets a fresh folder of its own, made here and registered as its checkpoint
folder, as test sessions do.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_SUBFOLDER = "feedframe-work"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set for a local session when missing."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="run-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder path under the shared root."""
    return f"{shared_root(spark)}/{_SUBFOLDER}/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised in the shared checkpoint folder, its lineage cut.

    Reliable checkpoints survive the loss of the executors that computed them.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
