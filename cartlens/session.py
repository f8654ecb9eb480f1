"""Session helpers: building a session for command-line use and locating shared storage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "cartlens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    Adaptive query execution re-plans joins and coalesces or splits skewed shuffle
    partitions at run time; times are kept in UTC so load days are stable.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs that must persist intermediate tables, streaming checkpoints or outputs
    without an explicit location put them below this folder, never on a
    machine-local disk.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root and spark.sparkContext.master.startswith("local"):
        # A local-mode session runs every task in this one process, so a folder on
        # this machine is shared by all of them; only then may the root be made here.
        root = tempfile.mkdtemp(prefix="cartlens-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach "
            "or pass explicit output locations")
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/cartlens/{name}-{uuid.uuid4().hex[:12]}"


def partitions_for(spark: SparkSession, n_rows: int, rows: int = 1_000_000) -> int:
    """Into how many partitions to shuffle ``n_rows``, for about ``rows`` in each.

    Sorts and aggregations then need the same memory per task however large a table is.
    There are at least as many as the session runs tasks.
    """
    return max(spark.sparkContext.defaultParallelism, -(-n_rows // rows))
