"""Session settings and shared work folders.

Jobs that write (copies, merges, streams) put their output under the
cluster's shared checkpoint folder, read from ``spark.checkpoint.dir``, so
every executor sees the same files and a lost executor loses nothing that
was committed.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# SQL settings the operators are planned for.  Adaptive execution coalesces
# small shuffle partitions and splits skewed ones; the co-partitioning switch
# lets joins on (row_key, family, salt, ...) reuse one hash partitioning on
# (row_key, family, salt) instead of shuffling again for every join.
RECOMMENDED_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.session.timeZone": "UTC",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_SQL_CONF` to a session and return it."""
    for key, value in RECOMMENDED_SQL_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``).

    When neither is set, a single-machine session (``local`` master) gets a
    fresh folder of its own; on a cluster the setting is required, since
    writing jobs need a folder every executor sees.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
        root = tempfile.mkdtemp(prefix="widecell-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/widecell/{name}-{uuid.uuid4().hex[:12]}"
