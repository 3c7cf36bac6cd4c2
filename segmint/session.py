"""Where the library keeps its own intermediate data: under the session's ``spark.checkpoint.dir``.

On a cluster that setting must name a shared folder (HDFS, an object store), so that checkpoints
and stream state survive the loss of any executor. Only a local session without the setting gets
a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; the SparkContext checkpoints under it too."""
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_SETTING} to a shared folder before running on a cluster")
        root = tempfile.mkdtemp(prefix="segmint-checkpoints-")
        spark.conf.set(CHECKPOINT_SETTING, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of ``name``."""
    return os.path.join(checkpoint_root(spark), "segmint", f"{name}-{uuid.uuid4().hex[:12]}")


def recommended_settings(executors: int, cores_per_executor: int, input_bytes: int) -> dict[str, str]:
    """Session settings for a cluster run over ``input_bytes`` of input.

    Shuffle partitions start at one per GiB of input (never fewer than two waves of tasks): pruned
    columns and map-side combining make shuffled data far smaller than the input, and adaptive
    execution then coalesces partitions towards 128 MiB, splits skewed join partitions and turns
    joins with a side proven small at run time into broadcasts. File splits stay at 128 MiB.
    """
    slots = executors * cores_per_executor
    partitions = max(2 * slots, input_bytes // (1 << 30))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(128 << 20),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.codegen.maxFields": "1000",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
