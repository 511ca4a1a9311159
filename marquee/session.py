"""Spark settings for running the jobs on a cluster.

``cluster_conf`` sizes shuffles and file splits from the input size so each task handles
a few hundred megabytes, turns on adaptive execution with skew splitting, which the
joins on hot movies and accounts rely on when a side is too large to broadcast, and
keeps streaming state in RocksDB with changelog checkpoints, so per-pair state can
outgrow executor memory and each micro-batch persists only what it changed. Spark
removes reliable checkpoints once nothing references them.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 256 * 1024 * 1024
BROADCAST_BYTES = 64 * 1024 * 1024


def cluster_conf(input_bytes: int, cores: int) -> dict[str, str]:
    """Settings for a job reading about ``input_bytes`` on ``cores`` executor cores."""
    partitions = max(cores * 2, math.ceil(input_bytes / TARGET_PARTITION_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.autoBroadcastJoinThreshold": str(BROADCAST_BYTES),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }


def get_session(app: str, input_bytes: int, cores: int) -> SparkSession:
    """A session configured by ``cluster_conf`` (existing settings of a running session
    are left to the cluster manager)."""
    builder = SparkSession.builder.appName(app)
    for key, value in cluster_conf(input_bytes, cores).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
