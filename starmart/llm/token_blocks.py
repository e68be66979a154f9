"""Token ids in binary rows of one width, ready to be read as matrices.

Each task packs the texts it reads: best-fit decreasing over a bounded number
of pieces at a time, with a segment tree that finds the fullest sequence that
still has room.  Texts longer than a sequence are cut without loss.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import record_batch
from starmart.llm.tokens import END_ID, SEQUENCE_TOKENS, cuts, encoded

#: Pieces packed together; 16,384 full pieces of 1,024 tokens take 64 MB.
WINDOW_PIECES = 16_384

BLOCKS_TYPE = (
    "doc_ids array<long>, starts array<long>, n_tokens int, "
    "input_ids binary, segment_ends binary, position_ids binary"
)
_BLOCKS = pa.schema(
    [
        ("doc_ids", pa.list_(pa.int64())),
        ("starts", pa.list_(pa.int64())),
        ("n_tokens", pa.int32()),
        ("input_ids", pa.binary()),
        ("segment_ends", pa.binary()),
        ("position_ids", pa.binary()),
    ]
)


class RoomTree:
    """Open sequences by room left; finds the smallest room that is at least a given size."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.sequences: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.open[node] += change
            node //= 2

    def add(self, room: int, sequence: int) -> None:
        self.sequences[room].append(sequence)
        self._count(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Removes and returns (room, sequence) for the tightest fit, or None."""
        node = self.leaves + size
        while not self.open[node]:
            while node & 1:  # a right child: nothing larger below this parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.sequences[room].pop()


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Positions of ``lengths`` grouped into sequences by best-fit decreasing."""
    tree, packed = RoomTree(capacity), []
    for item in np.argsort(-lengths, kind="stable"):
        size = int(lengths[item])
        room, sequence = tree.take(size) or (capacity, len(packed))
        if sequence == len(packed):
            packed.append([])
        packed[sequence].append(int(item))
        tree.add(room - size, sequence)
    return packed


def _blocks(held: list[tuple[int | None, int, np.ndarray]], capacity: int) -> Iterator[pa.RecordBatch]:
    packed = best_fit(np.array([len(ids) for _, _, ids in held]), capacity)
    for first in range(0, len(packed), 1024):
        rows: dict[str, list] = {name: [] for name in _BLOCKS.names}
        for members in packed[first : first + 1024]:
            parts = [held[m] for m in members]
            ends = np.cumsum([len(ids) for _, _, ids in parts])
            row, positions = np.full(capacity, END_ID, "<u4"), np.zeros(capacity, "<u4")
            row[: ends[-1]] = np.concatenate([ids for _, _, ids in parts])
            positions[: ends[-1]] = np.concatenate([np.arange(len(ids)) for _, _, ids in parts])
            rows["doc_ids"].append([doc_id for doc_id, _, _ in parts])
            rows["starts"].append([start for _, start, _ in parts])
            rows["n_tokens"].append(int(ends[-1]))
            rows["input_ids"].append(row.tobytes())
            rows["segment_ends"].append(np.append(0, ends).astype("<u4").tobytes())
            rows["position_ids"].append(positions.tobytes())
        yield record_batch(rows, _BLOCKS)


def token_blocks(
    docs: DataFrame, *, capacity: int = SEQUENCE_TOKENS, window: int = WINDOW_PIECES, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """Packed sequences of all texts, one row each.

    ``input_ids`` has ``capacity`` little-endian 32-bit ids, so the rows stacked
    form a matrix; ids after ``n_tokens`` only fill it.  ``segment_ends`` has 0
    and the end of every segment, ``position_ids`` restarts at 0 with each
    segment, and ``doc_ids`` and ``starts`` say which part of which document a
    segment holds.  A null text is only an end mark, repeated rows are packed
    each, and an empty table gives no row.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list = []
        for batch in batches:
            for id_, ids in zip(batch.column(0).to_pylist(), encoded(batch.column(1))):
                held += [(id_, a, ids[a:b]) for a, b in cuts(len(ids), capacity)]
                while len(held) >= window:
                    yield from _blocks(held[:window], capacity)
                    held = held[window:]
        if held:
            yield from _blocks(held, capacity)

    return (
        docs.select(F.col(doc_id).cast("long"), text)
        .mapInArrow(pack, BLOCKS_TYPE)
        .select(F.monotonically_increasing_id().alias("sequence_id"), "*")
    )
