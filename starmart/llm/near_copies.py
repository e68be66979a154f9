"""Near copies by a chosen-path join on word shingles.

Texts become sets of shingles.  In each run a set walks down a tree: at every
node a random order of all shingles is drawn, and the set goes on with the
first of its own.  Similar sets share that shingle as often as they share
others, so they tend to stay together.  A node with few sets is compared pair
by pair, a larger one is split again, and the runs are repeated until a pair at
the threshold meets with the target probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from starmart.llm.components import components
from starmart.llm.text import mix, record_batch, shingle_sets, slices
from starmart.sources.tables import stored

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
TARGET_RECALL = 0.999
DEPTH = 3
#: Runs after which a pair at the threshold has met even if every node on its path was split.
RUNS = math.ceil(math.log(1 - TARGET_RECALL) / math.log(1 - MIN_SIMILARITY**DEPTH))
#: Sets compared pair by pair without splitting their node further.
BUCKET_SETS = 256
#: Sets on each side of one comparison; a node that splitting can't reduce is compared block by block.
BLOCK_SETS = 512
#: Shingles of a block compared at once.
_COLUMNS = 8192

SIGNED_TYPE = "struct<content binary, shingles binary, paths array<array<long>>>"
_SIGNED = pa.struct([("content", pa.binary()), ("shingles", pa.binary()), ("paths", pa.list_(pa.list_(pa.int64())))])
_LINKS = pa.schema([("node", pa.binary()), ("hub", pa.binary()), ("links", pa.int64())])


def _paths(shingles: np.ndarray) -> list[list[int]]:
    """The nodes that a set of shingles passes in each run, from the first split on."""
    paths = []
    for run in range(RUNS):
        node, path = mix(np.array([run + 1], np.uint64)), []
        for _ in range(DEPTH):
            node = mix(node ^ mix(shingles ^ node).min())
            path.append(int(node.view(np.int64)[0]))
        paths.append(path)
    return paths


def signed(text: str) -> Column:
    """Each text's set of shingles as 32-bit numbers, a digest of the set, and its paths.

    Digest and paths come from the 64-bit hashes.  Half of their bits are enough
    to compare two sets: in a pair of 500 shingles each, two different ones
    agree by chance about once in 17,000 pairs.
    A text of one to four words has a single shingle of all its words; a text
    without words, or null, gives null.
    """

    @F.arrow_udf(SIGNED_TYPE)
    def sign(column: pa.Array) -> pa.Array:
        parts = []
        for part in slices(column):
            rows = []
            for shingles in shingle_sets(part, SHINGLE_WORDS, short=True):
                halves = (shingles >> np.uint64(32)).astype(np.uint32).tobytes()
                digest = xxh3_128_digest(shingles.tobytes())
                rows.append({"content": digest, "shingles": halves, "paths": _paths(shingles)} if halves else None)
            parts.append(pa.array(rows, _SIGNED))
        return pa.concat_arrays(parts) if parts else pa.array([], _SIGNED)

    return sign.asNondeterministic()(F.col(text))


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set on the left shares with each on the right."""
    if not left or not right:
        return np.zeros((len(left), len(right)), np.float32)
    sets = left + right
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = np.bincount(column) > 1
    column, row = (np.cumsum(shared) - 1)[column][shared[column]], row[shared[column]]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    found = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, [first, first + _COLUMNS])
        has = np.zeros((len(sets), _COLUMNS), np.float32)
        has[row[a:b], column[a:b] - first] = 1
        found += has[: len(left)] @ has[len(left) :].T
    return found


def _compare(bucket: int, side: np.ndarray | None, contents: list[bytes], sets: list[np.ndarray], met: np.ndarray) -> dict:
    """Links between the two sides of a comparison, or among all sets without ``side``.

    ``met`` has each set's node of every run.  A pair counts in the first run
    in which it met, so pairs that meet again aren't counted twice.
    """
    first = np.arange(len(sets)) if side is None else np.flatnonzero(side == 0)
    second = first if side is None else np.flatnonzero(side == 1)
    sizes = np.array([len(s) for s in sets])
    shared = _overlaps([sets[i] for i in first], [sets[i] for i in second])
    linked = shared >= MIN_SIMILARITY * (sizes[first][:, None] + sizes[second][None, :] - shared) - 1e-6
    if second is first:
        np.fill_diagonal(linked, False)
    a, b = np.nonzero(linked)
    links = np.zeros(len(sets), np.int64)
    for start in range(0, len(a), 1 << 16):
        x, y = first[a[start : start + (1 << 16)]], second[b[start : start + (1 << 16)]]
        same = met[x] == met[y]
        here = met[x, same.argmax(axis=1)] == bucket
        np.add.at(links, x[here], 1)
        if second is not first:
            np.add.at(links, y[here], 1)
    root = np.arange(len(sets))
    while True:  # the smallest position that links lead to
        before = root.copy()
        np.minimum.at(root, first[a], root[second[b]])
        np.minimum.at(root, second[b], root[first[a]])
        root = root[root]
        if (root == before).all():
            break
    touched = np.unique(np.concatenate((first[a], second[b])))
    return {
        "node": [contents[i] for i in touched],
        "hub": [contents[root[i]] for i in touched],
        "links": links[touched],
    }


def _compare_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the groups of rows that follow each other with the same bucket and blocks."""

    def compared(table: pa.Table) -> pa.RecordBatch:
        met = np.array(table["met"].to_pylist(), np.int64).reshape(table.num_rows, RUNS)
        sets = [np.frombuffer(s, np.uint32) for s in table["shingles"].to_pylist()]
        one_block = table["low"][0].as_py() == table["high"][0].as_py()
        side = None if one_block else table["side"].to_numpy()
        return record_batch(_compare(table["bucket"][0].as_py(), side, table["content"].to_pylist(), sets, met), _LINKS)

    held: list[pa.Table] = []
    key = None
    for batch in batches:
        keys = np.stack([batch.column(name).to_numpy() for name in ("bucket", "low", "high")], axis=1)
        edges = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for a, b in zip([0, *edges], [*edges, len(keys)]):
            if a == b:
                continue
            if key is not None and (keys[a] != key).any():
                yield compared(pa.concat_tables(held))
                held = []
            key = keys[a]
            held.append(pa.Table.from_batches([batch.slice(a, b - a)]))
    if held:
        yield compared(pa.concat_tables(held))


def _buckets(walks: DataFrame) -> DataFrame:
    """For every set and run the node where its walk ends, without nodes that hold one set only.

    ``walks`` has ``content``, ``run`` and the nodes ``path``.
    """
    nodes = walks.select(F.explode("path").alias("node")).groupBy("node").agg(F.count("*").alias("sets"))
    nodes = stored(nodes.where("sets > 1"), "nodes")
    ended = walks.select("content", "run", "path")
    for depth in range(DEPTH):
        ended = ended.join(
            nodes.select(F.col("node").alias(f"node{depth}"), F.col("sets").alias(f"sets{depth}")),
            F.col("path")[depth] == F.col(f"node{depth}"),
            "left" if depth else "inner",
        )
    bucket, sets = F.col(f"node{DEPTH - 1}"), F.col(f"sets{DEPTH - 1}")
    for depth in reversed(range(DEPTH - 1)):
        small = F.col(f"sets{depth}") <= BUCKET_SETS
        bucket = F.when(small, F.col(f"node{depth}")).otherwise(bucket)
        sets = F.when(small, F.col(f"sets{depth}")).otherwise(sets)
    return ended.select("content", "run", bucket.alias("bucket"), sets.alias("sets")).where("bucket IS NOT NULL")


def _links(sets: DataFrame) -> DataFrame:
    """Links between different sets: ``node``, a ``hub`` it is connected to, and its number of links there."""
    walks = sets.select("content", F.posexplode("paths").alias("run", "path")).dropDuplicates(["content", "run"])
    members = stored(_buckets(walks), "members")
    # Runs often find the same group again: of equal groups only the first bucket is compared.
    groups = members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("content").cast("decimal(38,0)")).alias("sum"),
        F.bit_xor(F.xxhash64("content", F.lit(1))).alias("xor"),
    )
    firsts = groups.groupBy("n", "sum", "xor").agg(F.min("bucket").alias("first"))
    same = stored(groups.join(firsts, ["n", "sum", "xor"]).select("bucket", "first"), "same")
    members = members.join(same, "bucket").select("content", "run", "sets", F.col("first").alias("bucket"))
    walked = members.groupBy("content").agg(
        F.array(*[F.coalesce(F.max(F.when(F.col("run") == r, F.col("bucket"))), F.xxhash64("content", F.lit(r))) for r in range(RUNS)]).alias("met"),
        F.collect_set(F.struct("bucket", "sets")).alias("buckets"),
    )
    held = sets.select("content", "shingles").join(walked, "content").dropDuplicates(["content"])
    blocks = F.ceil(F.col("sets") / BLOCK_SETS)
    blocked = (
        held.select("content", "shingles", "met", F.inline("buckets"))
        .withColumn("block", F.pmod(F.xxhash64("content"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select(
            "bucket",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            (F.col("block") > F.col("other")).cast("int").alias("side"),
            "content",
            "shingles",
            "met",
        )
    )
    return (
        blocked.repartition("bucket", "low", "high")
        .sortWithinPartitions("bucket", "low", "high", "content")
        .mapInArrow(_compare_groups, "node binary, hub binary, links long")
    )


def near_copy_classes(docs: DataFrame, *, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: doc_id, class_id and n_links.

    Texts whose shingle sets have a Jaccard similarity of at least
    ``MIN_SIMILARITY`` are linked, and linked texts form a class, named by its
    smallest doc_id.  ``n_links`` counts the other texts that a text is linked
    with, where texts with equal sets count as one.  Texts without words, null
    ones included, stand alone, as do all texts of an empty class.
    """
    sets = stored(docs.select(F.col(doc_id).alias("doc_id"), signed(text).alias("s")).select("doc_id", "s.*"), "sets")
    links = stored(_links(sets.where("content IS NOT NULL")), "links")
    counts = links.groupBy(F.col("node").alias("content")).agg(F.sum("links").alias("n_links"))
    roots = components(links.select("node", "hub").union(links.select("hub", "hub")))
    known = sets.select("doc_id", "content").join(
        roots.select(F.col("node").alias("content"), "root").join(counts, "content", "left"), "content", "left"
    )
    known = known.withColumn("root", F.coalesce("root", "content"))
    names = stored(known.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("class_id")), "names")
    return known.join(names, "root", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each class, the one with the smallest doc_id, with its columns as they were.

    Rows that repeat a doc_id count as one document.  Rows without doc_id can't
    be told apart and all stay.
    """
    kept = near_copy_classes(docs.where("doc_id IS NOT NULL")).where("doc_id = class_id").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id IS NULL"))
