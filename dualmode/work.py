"""Where jobs keep their own output folders, stream checkpoints and lineage cuts.

Everything lives under the session's checkpoint directory
(``spark.checkpoint.dir``), which on a cluster names shared storage that
every executor and a restarted driver can reach. Only a local-mode session
without that setting gets a fresh private folder, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up when a local session lacks one."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder on shared storage; "
                "jobs keep their checkpoints and outputs there"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dualmode-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_path(spark: SparkSession, label: str) -> str:
    """A folder path that no run has used yet, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/dualmode/{label}-{uuid.uuid4().hex[:12]}"
