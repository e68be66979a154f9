"""Hard negatives: vectors of other labels that score close below an anchor's own nearest.

Every vector is cut into segments, and each segment keeps its mean and its
deviation.  For two segments of ``d`` components, the inner product lies within
``d * deviation * deviation`` of ``d * mean * mean``.  Summed over the segments,
these bounds rule out most pairs that can't matter, coarse segments first and
finer ones for what is left; only the rest is scored exactly.

Anchors meet all vectors in blocks of bounded size.  Each block returns its few
best, and the best of these are the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.tables import stored

UNITS = 256
POSITIVES, NEGATIVES = 5, 3
#: Negatives score from 50 % to 95 % of the positive.
LEAST_SHARE, MOST_SHARE = 50, 95
ANCHOR_BLOCK, VECTOR_BLOCK = 32_768, 16_384
#: Pairs whose bounds or scores are held at a time.
PAIRS = 1 << 21
#: Segments per vector, from coarse to fine.
LEVELS = (4, 16)
#: When finer bounds can no longer pay: the share of pairs left by the coarser ones.
STILL_MANY = 0.5
EXACT_DOUBLE = float(1 << 53)


def whole_numbers(column: pa.Array, dims: int) -> np.ndarray:
    """The vectors of a column as rows of whole 256ths."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(UNITS * flat).reshape(len(column), dims)


def summaries(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per level the means and deviations of all segments, scaled so that their products are bounds of sums."""
    found = []
    for count in LEVELS:
        cuts = np.linspace(0, vectors.shape[1], min(count, vectors.shape[1]) + 1).astype(int)
        if len(cuts) < 2:
            break
        sizes = np.diff(cuts)
        means = np.add.reduceat(vectors, cuts[:-1], axis=1) / sizes
        squares = np.add.reduceat((vectors - np.repeat(means, sizes, axis=1)) ** 2, cuts[:-1], axis=1) / sizes
        found.append((means * np.sqrt(sizes), np.sqrt(squares * sizes)))
    return found


class _Block:
    """Vectors of one block with their summaries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors, self.levels = ids, vectors, summaries(vectors)
        self.largest = float(np.abs(vectors).max(initial=0))

    def bounds(self, rows: slice, other: _Block, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible scores of some rows with all of ``other``."""
        means, deviations = self.levels[level]
        other_means, other_deviations = other.levels[level]
        middle = means[rows] @ other_means.T
        spread = deviations[rows] @ other_deviations.T
        spread += 1e-9 * (np.abs(middle) + spread) + 1e-3  # rounding
        return middle - spread, middle + spread

    def scores(self, rows: slice, other: _Block, wanted: np.ndarray) -> np.ndarray:
        """Exact scores of the wanted pairs; those of other pairs mean nothing."""
        kind = np.float64 if self.largest * other.largest * self.vectors.shape[1] < EXACT_DOUBLE else np.int64
        ours, columns = self.vectors[rows].astype(kind), np.flatnonzero(wanted.any(axis=0))
        scores = np.zeros(wanted.shape, kind)
        scores[:, columns] = ours @ other.vectors[columns].astype(kind).T
        return scores.astype(np.int64)


def _kth_largest(values: np.ndarray, k: int) -> np.ndarray:
    """Per row the ``k``-th largest value, or minus infinity where there are fewer."""
    if values.shape[1] < k:
        return np.full(len(values), -np.inf)
    return np.partition(values, values.shape[1] - k, axis=1)[:, -k]


def best_pairs(
    anchors: _Block, vectors: _Block, allowed: Callable[[slice], np.ndarray], low: np.ndarray, high: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor its ``k`` best allowed vectors with a score from ``low`` to ``high``.

    Returns the places of anchor and vector in their blocks and the score; ties
    go to the smaller id.  A pair is ruled out when its bounds miss the anchor's
    range, or when ``k`` others surely score higher within it.
    """
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    step = max(1, PAIRS // max(1, len(vectors.ids)))
    for start in range(0, len(anchors.ids) if len(vectors.ids) else 0, step):
        rows = slice(start, min(start + step, len(anchors.ids)))
        least, most = low[rows, None], high[rows, None]
        left = allowed(rows)
        for level in range(min(len(anchors.levels), len(vectors.levels))):
            lowest, highest = anchors.bounds(rows, vectors, level)
            surely = left & (lowest >= least) & (highest <= most)
            enough = _kth_largest(np.where(surely, lowest, -np.inf), k)[:, None]
            left &= (highest >= least) & (lowest <= most) & (highest >= enough)
            if left.mean() > STILL_MANY:
                break
        if not left.any():
            continue
        scores = anchors.scores(rows, vectors, left)
        left &= (scores >= least) & (scores <= most)
        left &= scores >= _kth_largest(np.where(left, scores, -np.inf), k)[:, None]
        at, vector = np.nonzero(left)
        score = scores[at, vector]
        order = np.lexsort((vectors.ids[vector], -score, at))
        at, vector, score = at[order], vector[order], score[order]
        first = np.searchsorted(at, at)  # where each anchor's pairs begin
        kept = np.arange(len(at)) - first < k
        found.append((at[kept] + start, vector[kept], score[kept]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(part) for part in zip(*found))


def _numbers(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy()


def _block(rows: pa.Table) -> _Block:
    dims = rows.column("dims")[0].as_py() if len(rows) else 0
    return _Block(_numbers(rows, "vec_id"), whole_numbers(rows.column("embedding"), dims))


def _positives(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
    ours, theirs = _block(anchors), _block(vectors)
    anywhere = np.full(len(ours.ids), np.inf)
    at, vector, score = best_pairs(
        ours, theirs, lambda rows: ours.ids[rows, None] != theirs.ids, -anywhere, anywhere, POSITIVES
    )
    return pa.table({"anchor_id": ours.ids[at], "positive_id": theirs.ids[vector], "positive_score": score})


def _negatives(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
    ours, theirs = _block(anchors), _block(vectors)
    labels, other_labels = _numbers(anchors, "label"), _numbers(vectors, "label")
    positive = _numbers(anchors, "positive_score")
    low, high = -(-LEAST_SHARE * positive // 100), MOST_SHARE * positive // 100
    at, vector, score = best_pairs(
        ours, theirs, lambda rows: labels[rows, None] != other_labels, low.astype(float), high.astype(float), NEGATIVES
    )
    return pa.table(
        {
            "anchor_id": ours.ids[at],
            "positive_id": _numbers(anchors, "positive_id")[at],
            "positive_score": positive[at],
            "negative_id": theirs.ids[vector],
            "negative_score": score,
        }
    )


def _in_blocks(
    anchors: DataFrame, vectors: DataFrame, same: Sequence[str], compare: Callable, schema: str
) -> DataFrame:
    """``compare`` on every block of anchors with every block of vectors equal in the columns ``same``."""

    def sizes(rows: DataFrame, block: int, name: str) -> DataFrame:
        return rows.groupBy(*same).agg(F.ceil(F.count("*") / block).cast("int").alias(name))

    counts = sizes(anchors, ANCHOR_BLOCK, "anchor_blocks").join(sizes(vectors, VECTOR_BLOCK, "vector_blocks"), list(same))
    place = F.xxhash64("vec_id")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        return (
            rows.join(counts, list(same))
            .withColumn(own, F.pmod(place, F.col(f"{own}s")).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
            .drop("anchor_blocks", "vector_blocks")
        )

    keys = [*same, "anchor_block", "vector_block"]
    blocks = dealt(anchors, "anchor_block", "vector_block")
    left = blocks.toDF(*blocks.columns).groupBy(*keys)  # columns of their own: both sides come from one table
    right = dealt(vectors, "vector_block", "anchor_block").groupBy(*keys)
    return left.cogroup(right).applyInArrow(compare, schema)


def _first(rows: DataFrame, keys: Sequence[str], score: str, vec_id: str, k: int) -> DataFrame:
    best = Window.partitionBy(*keys).orderBy(F.col(score).desc(), F.col(vec_id))
    return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine(rows: DataFrame, anchor: Column) -> DataFrame:
    """For every anchor and each of its positives the best negatives, with both scores.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; ``anchor`` says which
    rows are anchors.  Scores are inner products of components in whole 256ths,
    rounded down.  Positives are an anchor's 5 best rows of its label,
    negatives for a positive the 3 best rows of other labels that score 50 % to
    95 % of it; ties go to the smaller id.

    Rows with a null id, label, vector or component, or one that isn't finite,
    take no part.  Of rows that share an id, one counts.  Only vectors of equal
    length are compared.  Further columns of ``rows`` are left out.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    one = usable.groupBy("vec_id").agg(F.min(F.struct("label", "embedding", anchor.alias("is_anchor"))).alias("row"))
    vectors = stored(
        one.select(
            F.col("vec_id").cast("bigint").alias("vec_id"),
            F.col("row.label").cast("bigint").alias("label"),
            "row.embedding",
            F.size("row.embedding").alias("dims"),
            "row.is_anchor",
        ),
        "vectors",
    )
    anchors = vectors.where("is_anchor").drop("is_anchor")
    vectors = vectors.drop("is_anchor")
    near = _in_blocks(
        anchors, vectors, ("dims", "label"), _positives, "anchor_id long, positive_id long, positive_score long"
    )
    positives = stored(_first(near, ["anchor_id"], "positive_score", "positive_id", POSITIVES).drop("rank"), "positives")
    asked = anchors.join(positives, anchors.vec_id == positives.anchor_id).drop("anchor_id")
    hard = _in_blocks(
        asked,
        vectors,
        ("dims",),
        _negatives,
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    ranked = _first(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", NEGATIVES)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
