"""Session helpers: scratch folders and recommended settings.

Jobs that write intermediate tables, stream checkpoints or exports need a
folder every executor can reach.  They take it from the session setting
``spark.checkpoint.dir`` (the same folder ``DataFrame.checkpoint`` uses) and
never fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings for a large cluster (hundreds of executors, tens of TB per job).
# They are suggestions for whoever builds the session; the library never
# changes a running session.
RECOMMENDED_CONF = {
    # Re-plan at run time: merge small shuffle partitions, split skewed ones
    # (a product with a tenth of all events, a hub airport), and size
    # rebalanced writes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Start high and let adaptive execution coalesce: a shuffle partition of
    # the six-report aggregation then stays far below executor memory.
    "spark.sql.shuffle.partitions": "4000",
    # Scan splits; the JSON payload expands several times when decoded.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Broadcast only sides measured below this size.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Large running state (word counts never evict) lives in RocksDB, not the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
}


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a job must not guess a local path.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder all executors share"
        )
    return str(root).rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path below the shared root for one run of a job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
