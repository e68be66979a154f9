"""Categories that many customers buy one after another."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.tables import stored

#: A sequence is frequent when at least one customer in so many supports it.
ONE_IN = 50

#: A purchase is one number: its category's place times ``DAY_SPAN``, plus its day counted from ``FIRST_DAY``.
DAY_SPAN, FIRST_DAY = 1 << 22, -1_000_000
#: Sequences that a task lengthens at a time, which bounds its memory.
BLOCK_ROWS = 500_000

_COUNTS = pa.schema([("code", pa.int64()), ("customers", pa.int64())])


def _supporters(known: Sequence[np.ndarray], categories: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the customers of every sequence that is one category longer than the last ``known`` ones.

    A sequence's code is the place of the sequence without its last category, times
    ``categories``, plus the place of that category.  ``known[n]`` lists the
    frequent codes of ``n + 2`` categories in ascending order.  Each sequence
    keeps the earliest day it can end on, which is all that the next category needs.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(categories * (len(known[-1]) if known else categories), np.int64)
        for batch in batches:
            lengths = batch.column(0).value_lengths().to_numpy(zero_copy_only=False)
            bought = batch.column(0).flatten().to_numpy(zero_copy_only=False)
            bought = bought + np.repeat(np.arange(len(lengths)), lengths) * (categories * DAY_SPAN)
            pairs, first = np.unique(bought // DAY_SPAN, return_index=True)  # a customer's categories lie together
            after = np.append(first[1:], len(bought))
            places = np.searchsorted(pairs, np.arange(len(lengths) + 1) * categories)

            def lengthen(buyer: np.ndarray, sequence: np.ndarray, ends: np.ndarray, level: int) -> None:
                width = places[buyer + 1] - places[buyer]
                block = np.cumsum(width) // BLOCK_ROWS
                for part in np.split(np.arange(len(buyer)), np.flatnonzero(np.diff(block)) + 1):
                    row = np.repeat(part, width[part])
                    start = np.cumsum(width[part]) - width[part]
                    pair = np.arange(len(row)) + np.repeat(places[buyer[part]] - start, width[part])
                    at = np.searchsorted(bought, pairs[pair] * DAY_SPAN + ends[row], side="right")
                    later = at < after[pair]
                    row, pair, at = row[later], pair[later], at[later]
                    code = sequence[row] * categories + pairs[pair] % categories
                    if level == len(known):
                        found[:] += np.bincount(code, minlength=len(found))
                    elif len(code):
                        place = np.minimum(np.searchsorted(known[level], code), len(known[level]) - 1)
                        kept = known[level][place] == code
                        lengthen(buyer[row[kept]], place[kept], bought[at[kept]] % DAY_SPAN, level + 1)

            if len(pairs):
                lengthen(pairs // categories, pairs % categories, bought[first] % DAY_SPAN, 0)
        code = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(found[code])], schema=_COUNTS)

    return count


def frequent_purchase_sequences(staged: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """Sequences of two or more categories bought on ever later days by at least ``1 / one_in`` of the customers.

    Sequences grow by one category at a time, and only frequent ones grow on,
    since no longer one can have more customers.  Each round goes through the
    customers' purchases again and shuffles nothing but counts; a customer's
    sequences are never stored.  The frequent sequences themselves, which are
    the result, pass through Spark's driver.
    """
    dated = staged.where(F.col("sale_date").isNotNull() & F.col("product_category").isNotNull())
    days = stored(
        dated.groupBy("customer_id", F.col("product_category").alias("category")).agg(
            F.collect_set(F.unix_date("sale_date") - F.lit(FIRST_DAY)).alias("days")  # at most one entry per calendar day
        ),
        "purchase-days",
    )
    customers = days.select("customer_id").distinct().count()
    support = days.groupBy("category").agg(F.count("*").alias("customers"))
    names = [r.category for r in support.where(F.col("customers") * one_in >= customers).collect()]
    spark, found, known = days.sparkSession, [], []
    if names:
        places = spark.createDataFrame(list(enumerate(names)), "place long, category string")
        numbered = days.join(F.broadcast(places), "category").select(
            "customer_id", F.transform("days", lambda day: F.col("place") * DAY_SPAN + day).alias("bought")
        )
        purchases = stored(
            numbered.groupBy("customer_id").agg(F.sort_array(F.flatten(F.collect_list("bought"))).alias("bought")).select("bought"),
            "purchases",
        )
    shorter = [[name] for name in names]
    while shorter:
        counts = purchases.mapInArrow(_supporters(known, len(names)), "code long, customers long")
        totals = counts.groupBy("code").agg(F.sum("customers").alias("customers"))
        frequent = totals.where(F.col("customers") * one_in >= customers).orderBy("code").collect()
        shorter = [[*shorter[r.code // len(names)], names[r.code % len(names)]] for r in frequent]
        found += [(sequence, r.customers) for sequence, r in zip(shorter, frequent)]
        known.append(np.array([r.code for r in frequent], np.int64))
    rows = spark.createDataFrame(found, "sequence array<string>, customers long")
    return rows.withColumn("share", F.col("customers") / F.lit(max(customers, 1)))
