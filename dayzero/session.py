"""Build a SparkSession with the recommended configuration for this library."""

import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Size estimates from compressed files can be off by 30x, so rely more on runtime statistics.
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "4m",
    # Use a shuffled hash join to avoid sorting when every partition of one side is small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The analyses have many stages in common, so reuse compiled code through the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # AQE regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    # A Python worker holds several copies of each Arrow batch, outside the JVM heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Single-machine inputs are too small to use all cores with Spark's default partition sizes.
LOCAL_MODE_CONF = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.leafNodeDefaultParallelism": "1",
    "spark.buffer.pageSize": "2m",
}
# Without its native library, Hadoop spawns a `chmod` process for every local file and directory.
VFORK_LAUNCH_CONF = {
    "spark.driver.defaultJavaOptions": "-Djdk.lang.Process.launchMechanism=VFORK"
}


def build_session(
    cores: int | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `extra_conf` overrides any setting.

    If `cores` is set, the session runs in local mode. Otherwise, the master and the number of
    shuffle partitions are left to `spark-submit`.
    """
    conf = dict(RECOMMENDED_CONF)
    if cores is not None:
        conf |= LOCAL_MODE_CONF | {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.files.minPartitionNum": str(cores),
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        }
        conf |= VFORK_LAUNCH_CONF if sys.platform == "linux" else {}
    conf.update(extra_conf or {})
    spark = SparkSession.builder.appName("dayzero").config(map=conf).getOrCreate()
    if cores is not None:
        # Disable checksum files, which would double the per-file `chmod` overhead.
        fs_class = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem")
        fs_class.getLocal(spark._jsc.hadoopConfiguration()).setWriteChecksum(False)
    return spark
