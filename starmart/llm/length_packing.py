"""Best-fit packing planned over lengths instead of documents.

The number of pieces of each length is all that best-fit decreasing needs.  The
plan is made over those counts, at most one per length, and every piece then
takes the planned slot that belongs to its rank among pieces of its length.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tokens import SEQUENCE_TOKENS, pieces
from starmart.llm.text import free_name
from starmart.sources.tables import stored

#: Pieces ranked together in one window, about; a common length is split over several.
RANK_ROWS = 20_000

SLOTS_TYPE = "slot_length long, first_rank long, end_rank long, first_sequence long, each long, first_offset long"


def plan_slots(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts of lengths: runs of slots as in ``SLOTS_TYPE``.

    A run gives ranks ``first_rank`` to ``end_rank`` of one length their places:
    ``each`` of them side by side in every sequence from ``first_sequence`` on.
    The number of runs depends on the capacity, not on the number of pieces.
    """
    free: dict[int, deque] = defaultdict(deque)  # room left: runs of (first sequence, number of sequences)
    slots, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = min((r for r, runs in free.items() if r >= length and runs), default=None)
            if room is None:
                room, first, open_ = capacity, sequences, -(-left // (capacity // length))
                sequences += open_
            else:
                first, open_ = free[room].popleft()
            each = min(room // length, left)
            used = min(open_, left // each)
            slots.append((length, rank, rank + used * each, first, each, capacity - room))
            free[room - each * length].append((first, used))
            if open_ > used:
                free[room].appendleft((first + used, open_ - used))
            rank, left = rank + used * each, left - used * each
    return slots


def pack(pieces_: DataFrame, *, length: str = "length", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces_`` with columns ``sequence_id`` and ``offset``: places without gaps or overlaps.

    Lengths lie between 1 and ``capacity``.  All other columns pass through;
    the rows are stored once, because planning and placing both read them.
    """
    rows = stored(pieces_, "pieces")
    spark = rows.sparkSession
    counts = {n: c for n, c in rows.groupBy(length).count().collect()}
    slots = F.broadcast(spark.createDataFrame(plan_slots(counts, capacity), SLOTS_TYPE))
    shares = F.broadcast(
        spark.createDataFrame([(n, -(-c // RANK_ROWS)) for n, c in counts.items()], "shared_length long, shares long")
    )

    mark, share, rank, before = (free_name(rows, name) for name in ("mark", "share", "rank", "before"))
    marked = (
        rows.withColumn(mark, F.xxhash64(*rows.columns))  # only equal rows tie, and those may swap places
        .join(shares, F.col(length) == F.col("shared_length"))
        .withColumn(share, F.pmod(mark, "shares"))
        .drop("shared_length", "shares")
    )
    sizes = marked.groupBy(length, share).count()
    earlier = sizes.select(
        length, share, (F.sum("count").over(Window.partitionBy(length).orderBy(share)) - F.col("count")).alias(before)
    )
    ranked = marked.withColumn(rank, F.row_number().over(Window.partitionBy(length, share).orderBy(mark)) - 1).join(
        earlier, [length, share]
    )
    place = F.col(before) + F.col(rank)
    placed = ranked.withColumn(rank, place).join(
        slots,
        (F.col(length) == F.col("slot_length"))
        & (F.col(rank) >= F.col("first_rank"))
        & (F.col(rank) < F.col("end_rank")),
    )
    within = F.col(rank) - F.col("first_rank")
    return placed.select(
        *rows.columns,
        (F.col("first_sequence") + F.floor(within / F.col("each"))).alias("sequence_id"),
        (F.col("first_offset") + within % F.col("each") * F.col(length)).alias("offset"),
    )


def document_pieces(docs: DataFrame, *, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per piece of every document: doc_id, piece, start, length and ids; a null text is only an end mark."""
    return docs.select(F.col(doc_id).alias("doc_id"), pieces(text).alias("p")).select("doc_id", F.inline("p"))
