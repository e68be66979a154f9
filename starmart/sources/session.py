"""Session settings for large inputs: adaptive execution, partition sizes and broadcast limits.

The jobs leave join strategies and partition counts to Spark; these settings
give it room to choose well on a cluster.  ``apply_scale_settings`` sets each
one only where the session was not started with a value of its own, and sizes
the shuffle partitions from the bytes of the landed tables so that each
shuffle partition holds about ``target_partition_bytes`` before adaptive
execution coalesces small ones or splits skewed ones.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MIB = 1 << 20

# Settings applied when the session does not set them: adaptive execution with
# skew splitting, 256 MiB scan splits and shuffle partitions, and a 64 MiB cap
# on the tables the planner may broadcast on its own.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * MIB),
    "spark.sql.files.maxPartitionBytes": str(256 * MIB),
    "spark.sql.autoBroadcastJoinThreshold": str(64 * MIB),
}


METHOD_SIZE_CONF = "spark.sql.codegen.hugeMethodLimit"
COMPILED_METHOD_BYTES = 8000


def use_wide_rows(spark: SparkSession) -> None:
    """Lets Spark split its code for rows of many columns, unless the session has its own limit.

    The JVM never compiles a method of more than 8000 bytes.  By default Spark
    still makes such methods for rows of fifty columns, and they run interpreted.
    """
    if spark.conf.get(METHOD_SIZE_CONF) == "65535":
        spark.conf.set(METHOD_SIZE_CONF, str(COMPILED_METHOD_BYTES))


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes under ``path``, read from the file system's metadata (no data is read)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hadoop_path).getLength())


def shuffle_partitions_for(
    total_bytes: int, target_partition_bytes: int = 256 * MIB, minimum: int = 8, maximum: int = 65536
) -> int:
    """Shuffle partitions so that ``total_bytes`` split into about ``target_partition_bytes`` each.

    The count is capped at ``maximum``: map outputs grow with maps times
    partitions, and adaptive execution coalesces partitions that turn out
    small, while the aggregating jobs shuffle far less than they scan.
    """
    return min(maximum, max(minimum, -(-total_bytes // target_partition_bytes)))


def apply_scale_settings(
    spark: SparkSession, data_dir: str | None = None, target_partition_bytes: int = 256 * MIB
) -> dict[str, str]:
    """Applies ``SCALE_SETTINGS`` and, given ``data_dir``, a shuffle partition count sized from it.

    A setting the session was started with is kept.  Returns the settings
    that were applied.
    """
    started_with = spark.sparkContext.getConf()
    wanted = dict(SCALE_SETTINGS)
    if data_dir is not None:
        partitions = shuffle_partitions_for(input_bytes(spark, data_dir), target_partition_bytes)
        wanted["spark.sql.shuffle.partitions"] = str(partitions)
    applied = {}
    for key, value in wanted.items():
        if not started_with.contains(key):
            spark.conf.set(key, value)
            applied[key] = value
    return applied
