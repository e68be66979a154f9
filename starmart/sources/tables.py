"""Reading the landed tables and storing the model's own tables.

Input tables are Parquet files named ``<name>.parquet`` inside a data folder
supplied by the caller.  The model's tables (landing, star, marts, logs) live
in a *warehouse* folder: the session setting ``starmart.warehouse.dir`` when
given, else a folder inside the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.session import use_wide_rows

WAREHOUSE_CONF = "starmart.warehouse.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads input table ``name`` from ``data_dir``."""
    use_wide_rows(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, from the session.

    Only a local session without one gets a fresh folder of its own; a
    cluster session must name shared storage in ``spark.checkpoint.dir``.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder on shared storage")
    path = tempfile.mkdtemp(prefix="starmart-checkpoints-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of the model's stored tables for this session."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured
    root = f"{checkpoint_dir(spark).rstrip('/')}/starmart-warehouse-{uuid.uuid4().hex[:12]}"
    spark.conf.set(WAREHOUSE_CONF, root)
    return root


class Warehouse:
    """A folder of Parquet tables, one sub-folder per table.

    ``save`` replaces a table's content; ``append`` adds to it.  Writes go
    through Spark's file commit protocol, so a lost executor's task is simply
    retried and no partial file becomes visible.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_dir(spark)).rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, data_dir: str) -> "Warehouse":
        """The warehouse of the model built from the landed tables in ``data_dir``.

        Models of different data folders live side by side under the session's
        warehouse root, so building one never overwrites another.
        """
        return cls(spark, f"{warehouse_dir(spark).rstrip('/')}/{source_tag(data_dir)}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def child(self, name: str) -> "Warehouse":
        """A warehouse in a sub-folder, for a pipeline that keeps tables of its own."""
        return Warehouse(self.spark, self.path(name))

    def exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(self.path(name) + "/_SUCCESS")))

    def folders(self, name: str) -> list[str]:
        """Names of the files and folders directly inside table ``name``."""
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]

    def save(
        self,
        df: DataFrame,
        name: str,
        *,
        sort_keys: Sequence[str] | None = None,
        partition_by: Sequence[str] | None = None,
        mode: str = "overwrite",
    ) -> None:
        """Stores ``df`` as table ``name``.

        With ``sort_keys`` the rows are range-partitioned and sorted by them, so
        each file covers a key range and Parquet min/max statistics let readers
        skip row groups.  With ``partition_by`` only the partitions present in
        ``df`` are replaced (dynamic partition overwrite).
        """
        if sort_keys:
            df = df.repartitionByRange(*[F.col(k).asc_nulls_last() for k in sort_keys]).sortWithinPartitions(
                *sort_keys
            )
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path(name))

    def append(self, df: DataFrame, name: str) -> None:
        self.save(df, name, mode="append")

    def load(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def scratch(spark: SparkSession, name: str) -> Warehouse:
    """A new folder of tables in the shared checkpoint folder."""
    return Warehouse(spark, f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str = "step") -> DataFrame:
    """``df`` written once and read back, so that later steps neither repeat nor depend on the work behind it.

    The shuffle files of that work are deleted as soon as the table is written.
    """
    spark = df.sparkSession
    folder = scratch(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        folder.save(df, "rows")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
    return folder.load("rows")


BATCH_COLUMN = "load_batch"


class BatchedTable:
    """An append-only table whose appends become visible only once committed.

    Each append writes its rows into partition ``load_batch=<batch>``; readers
    name the committed batches, which the owning pipeline records in a log
    after the append succeeded.  A run stopped part-way leaves an uncommitted
    partition that no reader sees, and its rerun appends under a new batch, so
    no row is ever visible twice.  The batch filter is a partition filter, so
    skipped batches are never listed or read.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self.name = name

    def exists(self) -> bool:
        return self.warehouse.exists(self.name)

    def append(self, df: DataFrame, batch: str) -> None:
        rows = df.withColumn(BATCH_COLUMN, F.lit(batch))
        rows.write.mode("append").partitionBy(BATCH_COLUMN).parquet(self.warehouse.path(self.name))

    def read(self, batches: Sequence[str]) -> DataFrame:
        """Rows of the given batches, without the batch column."""
        stored = self.warehouse.load(self.name)
        return stored.where(F.col(BATCH_COLUMN).isin(list(batches))).drop(BATCH_COLUMN)


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"starmart-{purpose}-{uuid.uuid4().hex[:12]}")


def source_tag(data_dir: str) -> str:
    """A short, stable, identifier-safe name for a data folder."""
    base = re.sub(r"[^0-9a-zA-Z]+", "_", os.path.basename(data_dir.rstrip("/"))).strip("_").lower() or "data"
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:8]
    return f"{base}_{digest}"
