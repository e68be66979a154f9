"""Generic DataFrame operators shared by the star, mart and report builders."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.parsing import MONEY_TYPE
from starmart.sources.tables import stored

# Spark's own mean of a decimal(18,2) column keeps its running sum as
# decimal(28,2), divides by the count as decimal(20,0) and returns
# decimal(22,6).  Re-deriving a mean from partial sums with these same types
# gives exactly the value ``avg`` would have given on the raw rows.
AVG_SUM_TYPE = "decimal(28,2)"
AVG_COUNT_TYPE = "decimal(20,0)"
AVG_RESULT_TYPE = "decimal(22,6)"


def stringify_columns(df: DataFrame) -> DataFrame:
    """Casts every column to string, keeping names and order."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def project_rename(df: DataFrame, mapping: Sequence[tuple[str, str | Column]]) -> DataFrame:
    """Picks, orders and renames columns: ``[(output_name, source column or expression)]``."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(out) for out, src in mapping])


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Orders and casts a result to a target table's columns."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column] | None = None) -> DataFrame:
    """Keeps one whole row per key: the first by ``order``.

    The default order is every non-key column ascending with NULLs last, so
    the survivor is deterministic and never mixes values of different rows.
    Spark plans ``row_number() == 1`` with a partial group limit before the
    shuffle, so each map task sends at most one row per key and a hot key
    costs no more than a cold one.
    """
    if order is None:
        order = [F.col(c).asc_nulls_last() for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def exact_money_avg(total_sum: Column, value_count: Column) -> Column:
    """Mean of money from a partial sum and a count of non-NULL values.

    Gives the same ``decimal(18,2)`` as ``avg(...).cast('decimal(18,2)')`` on
    the rows themselves (half up to six places, then half up to cents); NULL
    when no value was counted.
    """
    mean = (total_sum.cast(AVG_SUM_TYPE) / value_count.cast(AVG_COUNT_TYPE)).cast(AVG_RESULT_TYPE)
    return F.when(value_count > 0, mean.cast(MONEY_TYPE))


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows by ``order``: a bounded top-k per task, no global sort."""
    return df.orderBy(*order).limit(k)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Stacks frames with the same columns, matching them by name."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def row_counts(frames: dict[str, DataFrame], name_col: str = "table_name", count_col: str = "row_count") -> DataFrame:
    """One row per named frame with its row count, all counted in one Spark job."""
    return union_all(
        df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(name).alias(name_col), F.col(count_col))
        for name, df in frames.items()
    )


def global_positions(
    df: DataFrame, order: Sequence[Column], position: str = "_pos", total: str | None = None
) -> DataFrame:
    """Adds each row's 0-based position in the total order ``order`` without a single-task sort.

    Rows are range-partitioned on the order (so even one very frequent key
    spreads over several tasks) and sorted within partitions; the partition
    number and in-partition index then give a local position, and a prefix
    sum over per-partition row counts (one row per partition, broadcast)
    turns it into a global one.  ``order`` must be a total order for the
    positions to be deterministic.  With ``total``, that column carries the
    frame's row count, summed from the same per-partition counts.

    The ranged rows are stored once.  Range boundaries are sampled and adaptive
    execution merges partitions, so counting and placing the rows from two
    evaluations could disagree on the partitions.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = stored(ranged.withColumn("_mono", F.monotonically_increasing_id()), "positions").select(
        "*",
        F.shiftright(F.col("_mono"), 33).alias("_part"),
        (F.col("_mono").bitwiseAND(F.lit((1 << 33) - 1))).alias("_local"),
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    partitions = Window.orderBy("_part")
    offsets = sizes.select(
        "_part",
        F.sum("_n").over(partitions.rowsBetween(Window.unboundedPreceding, -1)).alias("_offset"),
        F.sum("_n").over(partitions.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_total"),
    ).fillna(0, ["_offset"])
    positioned = tagged.join(F.broadcast(offsets), "_part").withColumn(position, F.col("_offset") + F.col("_local"))
    if total is not None:
        positioned = positioned.withColumnRenamed("_total", total)
    return positioned.drop("_mono", "_part", "_local", "_offset", "_total")


def ntile_from_position(position: Column, total: Column, buckets: int) -> Column:
    """1-based bucket of a 0-based position among ``total`` rows split into ``buckets``
    buckets whose sizes differ by at most one, earlier buckets larger."""
    small = F.floor(total / buckets)
    big_count = total - small * buckets
    big_span = big_count * (small + 1)
    in_big = F.floor(position / (small + 1)) + 1
    in_small = big_count + F.floor((position - big_span) / F.greatest(small, F.lit(1))) + 1
    return F.when(position < big_span, in_big).otherwise(in_small).cast("int")


def distributed_ntile(df: DataFrame, order: Sequence[Column], buckets: int, name: str) -> DataFrame:
    """Adds column ``name``: the ``ntile(buckets)`` of each row over the whole frame in ``order``,
    computed from global positions rather than a one-partition window."""
    return (
        global_positions(df, order, "_ntile_pos", total="_ntile_total")
        .withColumn(name, ntile_from_position(F.col("_ntile_pos"), F.col("_ntile_total"), buckets))
        .drop("_ntile_pos", "_ntile_total")
    )
