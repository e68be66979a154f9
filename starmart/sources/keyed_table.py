"""A stored table whose rows are replaced by key, rewriting only the buckets they lie in.

Rows are divided into buckets by a hash of their bucket columns.  A merge writes
the touched buckets anew, under the run's own folder, and then appends one
commit to the table's log; the log names the current folder of every bucket.
Readers see a merge whole or not at all, a run stopped before its commit leaves
nothing visible, and files of untouched buckets stay as they are.  One writer at
a time.  Files of earlier commits are never deleted here; ``superseded`` lists them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.tables import Warehouse, stored

BUCKET = "bucket_no"
LOG_SCHEMA = f"commit_no bigint, source string, buckets int, {BUCKET} int, folder string"
ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 4096


def bucket_count(rows: int) -> int:
    """Buckets of about ``ROWS_PER_BUCKET`` rows, at most ``MAX_BUCKETS``."""
    return min(MAX_BUCKETS, max(1, -(-rows // ROWS_PER_BUCKET)))


def same_key(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Equal keys, NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


class KeyedTable:
    """Table ``name`` of a warehouse, replaced key by key.

    ``keys`` say which rows a merge replaces.  ``bucket_by`` (the keys unless
    given) are expressions over key columns that spread the rows over buckets.
    """

    def __init__(self, warehouse: Warehouse, name: str, keys: Sequence[str], bucket_by: Sequence[Column] = ()):
        self.warehouse, self.name, self.keys = warehouse, name, tuple(keys)
        self.bucket_by = tuple(bucket_by) or tuple(F.col(k) for k in keys)
        self.log_name = f"{name}/log"

    def exists(self) -> bool:
        return self.warehouse.exists(self.log_name)

    def log(self) -> DataFrame:
        """One row per commit and bucket it wrote; ``folder`` is NULL for a bucket left without rows."""
        return self.warehouse.load(self.log_name)

    def _head(self) -> tuple[int, int, dict[int, str | None]]:
        """The last commit number, the number of buckets and each one's current folder: one short row per bucket."""
        latest = self.log().groupBy(BUCKET).agg(F.max(F.struct("commit_no", "buckets", "folder")).alias("last"))
        rows = latest.collect()
        newest = max((r.last for r in rows), key=lambda last: last.commit_no)
        return newest.commit_no, newest.buckets, {r[BUCKET]: r.last.folder for r in rows}

    def _load(self, folders: Iterable[str | None]) -> DataFrame:
        paths = [self.warehouse.path(f"{self.name}/{f}") for f in folders if f is not None]
        empty = self.warehouse.load(f"{self.name}/columns")
        return self.warehouse.spark.read.schema(empty.schema).parquet(*paths) if paths else empty

    def read(self) -> DataFrame:
        """The rows as of the last commit."""
        return self._load(self._head()[2].values())

    def files(self) -> DataFrame:
        """Paths of the files that hold the current rows."""
        return self.read().select(F.col("_metadata.file_path").alias("path")).distinct()

    def superseded(self) -> DataFrame:
        """Folders that no reader of the current rows needs."""
        current = [f for f in self._head()[2].values() if f is not None]
        return self.log().where(F.col("folder").isNotNull() & ~F.col("folder").isin(current)).select("folder").distinct()

    def new_sources(self, sources: DataFrame) -> DataFrame:
        """Those of ``sources`` (column ``source``) that no commit carries."""
        return sources.join(self.log().select("source"), "source", "left_anti") if self.exists() else sources

    def _write(self, rows: DataFrame, touched: Sequence[int], buckets: int, commit_no: int, source: str | None) -> None:
        target = f"rows/run={uuid.uuid4().hex[:16]}"
        order = [F.col(c).asc_nulls_last() for c in (BUCKET, *self.keys)]
        divided = rows.hint("rebalance", BUCKET).sortWithinPartitions(*order)
        divided.write.partitionBy(BUCKET).parquet(self.warehouse.path(f"{self.name}/{target}"))
        filled = set(self.warehouse.folders(f"{self.name}/{target}"))
        entries = [
            (commit_no, source, buckets, b, f"{target}/{BUCKET}={b}" if f"{BUCKET}={b}" in filled else None)
            for b in touched
        ]
        commit = self.warehouse.spark.createDataFrame(entries or [(commit_no, source, buckets, None, None)], LOG_SCHEMA)
        self.warehouse.append(commit.coalesce(1), self.log_name)

    def _divided(self, rows: DataFrame, buckets: int) -> DataFrame:
        return rows.withColumn(BUCKET, F.pmod(F.xxhash64(*self.bucket_by), F.lit(buckets)).cast("int"))

    def replace(self, rows: DataFrame, source: str | None = None, buckets: int | None = None) -> None:
        """Starts the table with ``rows``, or replaces all of it."""
        rows = stored(rows, "keyed-rows")
        buckets = buckets or bucket_count(rows.count())
        commit_no, earlier = 0, {}
        if self.exists():
            commit_no, _, earlier = self._head()
        else:
            self.warehouse.save(rows.limit(0), f"{self.name}/columns")
        touched = sorted({*range(buckets), *(b for b in earlier if b is not None)})
        self._write(self._divided(rows, buckets), touched, buckets, commit_no + 1, source)

    def merge(self, changed: DataFrame, source: str | None = None) -> None:
        """Replaces all rows of the keys in ``changed`` by the rows of ``changed``.

        ``source`` is noted in the commit, so that the caller can tell what has been merged.
        """
        commit_no, buckets, folders = self._head()
        changed = self._divided(stored(changed, "changed-rows"), buckets)
        touched = sorted(r[BUCKET] for r in changed.select(BUCKET).distinct().collect())
        old = self._divided(self._load(folders.get(b) for b in touched), buckets)
        kept = old.join(changed.select(*self.keys).distinct(), same_key(old, changed, self.keys), "left_anti")
        self._write(kept.unionByName(changed.select(*kept.columns)), touched, buckets, commit_no + 1, source)
