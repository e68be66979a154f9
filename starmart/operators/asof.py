"""Ordered merge: each row sees the last known value at or before its place.

This is what an as-of join needs: put the rows that know a value and the rows
that ask for one into one frame, in one order per key, and carry the value along.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.tables import stored


def carry_last_known(rows: DataFrame, key: str, order: Sequence[Column], value: str, carried: str) -> DataFrame:
    """Adds column ``carried``: the last non-NULL ``value`` of the same ``key`` up to and including each row.

    ``order`` must be a total order within a key wherever its ties would matter;
    ``key`` is not NULL.  NULL where the key has no value yet.

    Rows are range-partitioned by key and order, so a frequent key spreads over
    many tasks.  Each part carries values along by itself; a key that crosses
    parts then takes the last value of its earlier parts, one row per part and key.
    """
    ranged = rows.repartitionByRange(F.col(key).asc(), *order).sortWithinPartitions(F.col(key).asc(), *order)
    tagged = stored(ranged.withColumn("_place", F.monotonically_increasing_id()), "ordered-merge").withColumn(
        "_part", F.shiftright("_place", 33)
    )
    up_to_here = Window.partitionBy("_part", key).orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    inside = tagged.withColumn("_inside", F.last(value, ignorenulls=True).over(up_to_here))

    ends = tagged.groupBy(key, "_part").agg(
        F.max_by(value, F.when(F.col(value).isNotNull(), F.col("_place"))).alias("_end")
    )
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = ends.select(key, "_part", F.last("_end", ignorenulls=True).over(earlier).alias("_before")).where(
        F.col("_before").isNotNull()
    )
    return (
        inside.join(before, [key, "_part"], "left")
        .withColumn(carried, F.coalesce("_inside", "_before"))
        .drop("_inside", "_before", "_part", "_place")
    )
