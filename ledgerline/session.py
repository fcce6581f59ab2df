"""Session settings and the shared work folder.

Jobs that must cut lineage or land intermediate tables write them under the
folder that the cluster names in ``spark.checkpoint.dir``.  That folder is read
from the session.  Only a local session without the setting (unit tests, a
laptop) gets a private folder of its own; a cluster session without it is an
error, because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings that suit the jobs at scale: adaptive execution with skew-join
#: splitting, partition coalescing and skew splitting of rebalanced writes;
#: session windows merged inside each task before the shuffle; the RocksDB
#: state store for streaming state that outgrows the heap, committing only
#: each micro-batch's changes; and UTC as the session time zone.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster session needs a shared folder for "
            "checkpoints and intermediate tables"
        )
    local = tempfile.mkdtemp(prefix="ledgerline-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root, "ledgerline-runs", f"{job}-{uuid.uuid4().hex[:12]}")
