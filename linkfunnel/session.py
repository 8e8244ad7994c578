"""A SparkSession configured the way the library's jobs expect.

Jobs run in any session; this builder only sets what they benefit from: UTC session time,
adaptive execution with partition coalescing and skew-join splitting, Arrow for pandas.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def cluster_conf(input_bytes: int, cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Shuffle and scan sizing for a job reading ``input_bytes`` on ``cores`` executor cores.

    The initial shuffle partition count is large enough for ~``target_partition_bytes`` per
    partition and at least a few waves of tasks; adaptive execution then coalesces small
    partitions and splits skewed ones, so the number only has to be an upper bound.
    """
    partitions = max(cores * 3, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 << 20),
    }


def build_session(master: str | None = None, app: str = "linkfunnel", **conf: str) -> SparkSession:
    """A session with the library defaults; keyword arguments override or add settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
