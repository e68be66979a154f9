"""How filters overlap: what each removes in every order, and what it alone removes.

The documents stream in as files.  One of the filters, "no text that a smaller
id has", depends on documents that may come later, so its verdicts are taken
back when needed: stored state knows the smallest id of every text, and a
smaller one that arrives moves the earlier document from the counter of those
that pass to the counter of those that fail.  Everything reported follows from
these counters, one per source, combination of failed filters and labels.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.session import input_bytes
from starmart.sources.tables import Warehouse, scratch, stored

#: Filters by letter; a document's flags have a filter's bit when it fails.
FILTERS = {letter: 1 << n for n, letter in enumerate("ABCDE")}
COPY = FILTERS["E"]
GOOD, TOXIC = 32, 64
#: The files are taken up in about so many micro-batches; each reads the state of those before it.
MICRO_BATCHES = 4
LEAST_BATCH_BYTES = 64 << 20

SPACE = r"[\x20\x09-\x0D]+"


def own_flags(text: Column) -> Column:
    """Flags of the filters that look at one text alone; a missing text is empty.

    A fails under 50 words, B when fewer than 65 % of the words are distinct, C
    when more than 5 % of the characters are ASCII capitals, D with any of
    ``#$%&*|``.
    """
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    failed = {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }
    flags = F.lit(0)
    for letter, fails in failed.items():
        flags = flags + F.when(fails, FILTERS[letter]).otherwise(0)
    return flags.cast("int")


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document its id, ``part``, own and label flags, and a digest of its text."""
    text = F.coalesce("text", F.lit(""))
    marks = labels.groupBy("doc_id").agg(
        (F.max(F.when(F.col("quality") == 1, GOOD).otherwise(0)) + F.max(F.when(F.col("toxic") == 1, TOXIC).otherwise(0)))
        .cast("int")
        .alias("marks")
    )
    own = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), own_flags(text).alias("own"), F.sha2(text, 256).alias("digest")
    )
    return own.join(marks, "doc_id", "left").select(
        "doc_id", "part", (F.col("own") + F.coalesce("marks", F.lit(0))).alias("flags"), "digest"
    )


def _counters(rows: DataFrame, document: str, flags: Column, change: int) -> DataFrame:
    return rows.select(F.col(f"{document}.part").alias("part"), flags.alias("flags"), F.lit(change).cast("bigint").alias("n"))


class _Audit:
    """State and counters of one run, a folder per micro-batch; a batch run again replaces its own."""

    def __init__(self, labels: DataFrame, warehouse: Warehouse):
        self.labels, self.warehouse = labels, warehouse

    def _before(self, batch_id: int) -> DataFrame:
        return self.warehouse.load("first_ids").where(F.col("batch_id") < batch_id)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Takes up one micro-batch of documents."""
        rows = stored(judged(batch, self.labels), "judged")
        first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "part", "flags")
        new = rows.groupBy("digest").agg(F.min(first).alias("now"))
        if batch_id:
            known = self._before(batch_id).groupBy("digest").agg(F.min("now").alias("earlier"))
            new = new.join(known, "digest", "left").where("earlier is null or now < earlier")
        else:
            new = new.withColumn("earlier", F.lit(None).cast(new.schema["now"].dataType))
        self.warehouse.save(new, f"first_ids/batch_id={batch_id}")
        moved = self.warehouse.load(f"first_ids/batch_id={batch_id}")
        retracted = moved.where("earlier is not null")
        now, earlier = F.col("now.flags"), F.col("earlier.flags")
        # Every document first counts as a copy; the first of its text is then moved to those that are none.
        changes = (
            rows.groupBy("part", (F.col("flags") + COPY).alias("flags")).agg(F.count("*").alias("n"))
            .unionByName(_counters(moved, "now", now + COPY, -1))
            .unionByName(_counters(moved, "now", now, 1))
            .unionByName(_counters(retracted, "earlier", earlier, -1))
            .unionByName(_counters(retracted, "earlier", earlier + COPY, 1))
        )
        summed = changes.groupBy("part", "flags").agg(F.sum("n").alias("n"))
        self.warehouse.save(summed, f"counters/batch_id={batch_id}")


def as_pattern(path: str) -> str:
    """A pattern that matches just ``path``: a stream takes a folder as it is, but a single file only by a pattern."""
    folder, _, name = path.rstrip("/").rpartition("/")
    return f"{folder}/{{{name}}}"


def count_failures(
    spark: SparkSession, path: str, labels: DataFrame, micro_batches: int = MICRO_BATCHES
) -> DataFrame:
    """Documents per ``part``, ``flags`` and ``n``, from all document files under ``path``.

    ``flags`` adds up the failed filters of ``FILTERS``, ``GOOD`` and ``TOXIC``.
    The documents need ``doc_id``, ``text`` and ``source``; a missing source is
    the empty part.  Of equal texts the one with the smallest id passes filter
    E; of rows that repeat one id and text, a single one does.  A missing id
    comes after all others.  Texts are told apart by SHA-256.
    """
    warehouse = scratch(spark, "filter-audit")
    size = max(LEAST_BATCH_BYTES, -(-input_bytes(spark, path) // micro_batches))
    docs = (
        spark.readStream.schema(spark.read.parquet(path).select("doc_id", "text", "source").schema)
        .option("maxBytesPerTrigger", size)
        .parquet(as_pattern(path))
    )
    audit = _Audit(labels, warehouse)
    query = (
        docs.writeStream.foreachBatch(audit.update)
        .option("checkpointLocation", warehouse.path("progress"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    counters = warehouse.load("counters")
    return counters.groupBy("part", "flags").agg(F.sum("n").alias("n")).where("n <> 0")


def _steps() -> list[tuple[int, str, int, int, int]]:
    """Every step of every order: its number over all, the order, its place, its filter and those before it."""
    rows = []
    for order in permutations(FILTERS):
        before = 0
        for step, letter in enumerate(order, 1):
            rows.append((len(rows), "".join(order), step, FILTERS[letter], before))
            before += FILTERS[letter]
    return rows


def order_report(counts: DataFrame) -> DataFrame:
    """Per part, order of the filters and step, what the step's filter does there.

    ``kept`` documents are left after the step and ``removed`` ones go in it.
    ``redundant`` ones fail its filter but went before, and ``unique_fails``
    fail no other.  ``good_lost`` and ``toxic_lost`` count labelled documents
    removed, and ``shapley`` sums the filter's removals over all orders.
    """
    failed = F.col("flags").bitwiseAND(F.lit(31))
    orders = factorial(len(FILTERS))

    def survivors(of: Column) -> Column:
        """Documents that pass all filters of a set, by the set's flags."""
        sums = [F.sum(F.when(failed.bitwiseAND(F.lit(s)) == 0, of).otherwise(0)) for s in range(32)]
        return F.array(*sums)

    # Of the filters that a document fails, each comes first in an equal share of the orders.
    share = F.lit(orders) / F.bit_count(failed)
    shapley = [
        F.sum(F.when(failed.bitwiseAND(F.lit(f)) != 0, F.col("n") * share).otherwise(0)).cast("bigint") for f in FILTERS.values()
    ]
    alone = [F.sum(F.when(failed == f, F.col("n")).otherwise(0)) for f in FILTERS.values()]
    per_part = counts.groupBy("part").agg(
        survivors(F.col("n")).alias("all_"),
        survivors(F.when(F.col("flags").bitwiseAND(F.lit(GOOD)) != 0, F.col("n")).otherwise(0)).alias("good"),
        survivors(F.when(F.col("flags").bitwiseAND(F.lit(TOXIC)) != 0, F.col("n")).otherwise(0)).alias("toxic"),
        F.array(*shapley).alias("shares"),
        F.array(*alone).alias("alone"),
    )
    steps = counts.sparkSession.createDataFrame(
        _steps(), "number int, filter_order string, step int, own int, before int"
    )
    numbered = per_part.withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(len(FILTERS) * orders - 1))))
    rows = numbered.join(F.broadcast(steps), "number")
    after, before, own = F.col("own") + F.col("before"), F.col("before"), F.col("own")
    place = F.log2(own).cast("int")

    def lost(sums: str) -> Column:
        return F.get(sums, before) - F.get(sums, after)

    return rows.select(
        "part",
        "filter_order",
        "step",
        F.get("all_", after).alias("kept"),
        lost("all_").alias("removed"),
        (F.get("all_", F.lit(0)) - F.get("all_", own) - lost("all_")).alias("redundant"),
        F.get("alone", place).alias("unique_fails"),
        lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"),
        F.get("shares", place).alias("shapley"),
    )
