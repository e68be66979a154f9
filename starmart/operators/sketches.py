"""Frequent items in one bounded-memory pass: mergeable Misra-Gries summaries.

Each task keeps at most ``k`` counters.  A batch of values is counted exactly
(bounded by the batch size), added to the counters, and the counters are cut
back to ``k`` by subtracting the (k+1)-th largest count and dropping the
non-positive ones.  Summaries merge the same way, so per-task summaries are
summed by a Spark aggregation and cut once more.  Every estimate is at most
the true count and at least the true count minus N/(k+1), N being the number
of items.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def counters_for_error(error: float) -> int:
    """Counters needed so that N/(k+1) stays below ``error * N``."""
    return math.floor(1.0 / error)


def cut_counters(counts: pd.Series, k: int) -> pd.Series:
    """Keeps at most ``k`` counters: subtracts the (k+1)-th largest count from all, keeps positives."""
    if len(counts) <= k:
        return counts
    threshold = counts.nlargest(k + 1).iloc[-1]
    kept = counts - threshold
    return kept[kept > 0]


def _summaries(column: str, k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            values = batch[column]
            total += len(values)
            batch_counts = values.value_counts(dropna=False)
            counts = cut_counters(counts.add(batch_counts, fill_value=0).astype("int64"), k)
        out = pd.DataFrame({"item": counts.index.astype("int64"), "count": counts.values.astype("int64")})
        out["lines"] = 0
        yield pd.concat(
            [out, pd.DataFrame({"item": [None], "count": [0], "lines": [total]})], ignore_index=True
        ).astype({"item": "Int64", "count": "int64", "lines": "int64"})

    return summarise


def frequent_items(df: DataFrame, column: str, share: float, error: float = 0.001) -> DataFrame:
    """Values of a non-NULL ``long`` column held by at least ``share`` of the rows.

    Returns ``item`` and ``approx_count``: every value with at least
    ``share * N`` rows, none with fewer than ``(share - error) * N``, and
    estimates between the true count minus ``error * N`` and the true count.
    The final cut needs the (k+1)-th largest merged count: a bounded top-k,
    not a sort of all items.
    """
    k = counters_for_error(error)
    partial = df.select(column).mapInPandas(_summaries(column, k), "item long, count long, lines long")
    merged = partial.groupBy("item").agg(F.sum("count").alias("count"), F.sum("lines").alias("lines"))
    merged = merged.cache()
    total = merged.where(F.col("item").isNull()).agg(F.sum("lines").alias("n")).first()["n"] or 0
    items = merged.where(F.col("item").isNotNull()).select("item", "count")
    cut_rows = items.orderBy(F.col("count").desc()).limit(k + 1).collect()
    threshold = cut_rows[-1]["count"] if len(cut_rows) == k + 1 else 0
    result = items.select("item", (F.col("count") - F.lit(threshold)).alias("approx_count")).where(
        (F.col("approx_count") > 0) & (F.col("approx_count") >= F.lit((share - error) * total))
    )
    return result
