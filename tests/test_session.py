"""Outputs without an explicit folder go below the session's shared checkpoint folder."""

from cartlens.session import scratch_dir, shared_root


def test_scratch_folders_live_under_the_checkpoint_dir(spark):
    root = shared_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = scratch_dir(spark, "job"), scratch_dir(spark, "job")
    assert a.startswith(root + "/cartlens/job-") and b.startswith(root + "/cartlens/job-")
    assert a != b
