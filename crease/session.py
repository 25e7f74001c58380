"""Session settings the jobs are designed for on a large cluster.

``apply_cluster_settings`` sets each value only where the session has none,
so settings chosen by the cluster's operators always win.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings for large inputs: adaptive execution re-plans joins from measured
# sizes, merges small shuffle partitions and splits skewed ones; input splits
# and shuffle partitions are sized so a task's data fits in executor memory.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def apply_cluster_settings(spark: SparkSession) -> dict[str, str]:
    """Set the cluster settings that the session leaves unset; returns what was set."""
    applied = {}
    chosen = _session_overrides(spark)
    for key, value in CLUSTER_SETTINGS.items():
        if not (spark.sparkContext.getConf().contains(key) or key in chosen):
            try:
                spark.conf.set(key, value)
                applied[key] = value
            except Exception:
                # some settings can only be given when the session starts
                continue
    return applied


def _session_overrides(spark: SparkSession) -> set[str]:
    """Names of the settings given to this session explicitly."""
    try:
        rows = spark.sql("SET").collect()
    except Exception:
        return set()
    return {r[0] for r in rows}
