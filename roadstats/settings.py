"""Session settings suited to the reports at scale.

The library never creates or reconfigures a session; callers pass these to
their session builder (or cluster defaults).  The reports' shuffles carry
partially aggregated rows (one per crash and key), so they are much smaller
than the input; adaptive execution sizes the reduce side from what was
actually written, starting from an upper bound derived from the input size.
"""

from __future__ import annotations

import math

MB = 1024 * 1024

# Target bytes per shuffle partition after adaptive coalescing, and per scan split.
ADVISORY_PARTITION_BYTES = 256 * MB
SCAN_SPLIT_BYTES = 256 * MB


def shuffle_partitions(input_bytes: int, total_cores: int) -> int:
    """Initial reduce partitions: enough for every core and one partition per advisory size of input."""
    by_size = math.ceil(max(input_bytes, 0) / ADVISORY_PARTITION_BYTES)
    return max(3 * max(total_cores, 1), by_size)


def cluster_settings(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Spark settings for running the reports over ``input_bytes`` of input on ``total_cores`` cores.

    * Adaptive execution coalesces small reduce partitions, splits skewed
      join partitions at run time (a second line of defence behind the
      explicit salting of hot crashes), and turns joins against small
      aggregated tables into broadcasts only when their measured size is
      under the threshold.
    * Scan splits of 256 MB keep per-task memory flat as the input grows.
    * The RocksDB state store keeps streaming state (one row per crash for
      the live hit-and-run count) off the JVM heap.
    """
    partitions = shuffle_partitions(input_bytes, total_cores)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(SCAN_SPLIT_BYTES),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
