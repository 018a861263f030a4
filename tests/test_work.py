"""Work folders live under the session's checkpoint folder."""

from __future__ import annotations

from dualmode.work import checkpoint_root, new_work_path


def test_work_paths_are_new_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == configured.rstrip("/")
    a, b = new_work_path(spark, "x"), new_work_path(spark, "x")
    assert a != b and a.startswith(root + "/") and b.startswith(root + "/")
    assert checkpoint_root(spark) == root
