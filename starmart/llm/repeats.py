"""Passages that repeat across documents, found byte by byte and removed from all but the first.

Every window of ``MIN_BYTES`` bytes names one of the short strings inside it,
the one with the smallest hash, as its anchor.  Equal windows have equal
anchors, so only text around anchors that several documents share is gathered,
by anchor.  There a Burrows-Wheeler transform puts equal beginnings side by
side: extending all intervals backwards, one byte a round, tells which suffixes
share one byte, two bytes, and so on until the minimum length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import mix, record_batch, slices, text_bytes
from starmart.sources.tables import stored

MIN_BYTES = 50
ANCHOR_BYTES = 20
#: Fragments compared at once, about; all fragments of an anchor stay together.
GROUP_ROWS = 5_000

_NO_DOC = np.iinfo(np.int64).max
_ANCHORS = pa.schema([("anchor", pa.int64()), ("doc", pa.int64())])
_FRAGMENTS = pa.schema(
    [("anchor", pa.int64()), ("fragment", pa.binary()), ("doc", pa.int64()), ("version", pa.int32()), ("at", pa.int64())]
)
_SPANS = pa.schema([("doc", pa.int64()), ("version", pa.int32()), ("first", pa.int64()), ("last", pa.int64())])
_KEPT = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])


def _anchor_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows of one text with the same anchor: first window, window after the last, anchor."""
    count = len(data) - MIN_BYTES + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashed, factor = {1: data.astype(np.uint64) + np.uint64(1)}, 0x9E3779B97F4A7C15
    for size in (1, 2, 4, 8):  # hashes of 2, 4, 8 and 16 bytes, each from two halves
        half = hashed[size]
        hashed[2 * size] = half[: len(half) - size] * np.uint64(pow(factor, size, 1 << 64)) + half[size:]
    rest = np.uint64(pow(factor, ANCHOR_BYTES - 16, 1 << 64))
    strings = len(data) - ANCHOR_BYTES + 1
    least = mix(hashed[16][:strings] * rest + hashed[ANCHOR_BYTES - 16][16 : 16 + strings])
    width, reach = MIN_BYTES - ANCHOR_BYTES + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:count], least[width - reach : width - reach + count])

    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = text_of[:count] == text_of[MIN_BYTES - 1 :]
    new = np.ones(count, bool)
    new[1:] = (least[1:] != least[:-1]) | (text_of[1:count] != text_of[: count - 1]) | (inside[1:] != inside[:-1])
    starts = np.flatnonzero(new)
    stops = np.append(starts[1:], count)
    whole = inside[starts]
    return starts[whole], stops[whole], least[starts[whole]].view(np.int64)


def _all_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs, done = batch.column(0).to_numpy(), 0
        for part in slices(batch.column(1)):
            data, offsets = text_bytes(part)
            starts, _, anchors = _anchor_runs(data, offsets)
            owner = docs[done + np.searchsorted(offsets, starts, "right") - 1]
            yield record_batch({"anchor": anchors, "doc": owner}, _ANCHORS)
            done += len(part)


def _shared_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows in order of anchor and doc, those whose anchor occurs in more than one doc, each once.

    Only the last row of a batch waits for the next, so an anchor may have any number of rows.
    """
    anchors, docs, shared = np.zeros(0, np.int64), np.zeros(0, np.int64), False
    for batch in batches:
        anchors, docs = (np.append(a[-1:], batch.column(k).to_numpy()) for k, a in enumerate((anchors, docs)))
        first = np.ones(len(anchors), bool)
        first[1:] = anchors[1:] != anchors[:-1]
        other = ~first
        other[1:] &= docs[1:] != docs[:-1]
        group = np.cumsum(first) - 1
        several = np.zeros(group[-1] + 1, bool)
        several[group[other]] = True
        several[0] |= shared
        fresh = first | other
        chosen = several[group] & fresh
        # The row held back was already given out if its anchor was known to be shared.
        chosen[0] &= not shared
        shared = bool(several[-1])
        yield record_batch({"anchor": anchors[chosen], "doc": docs[chosen]}, _ANCHORS)


def _fragments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around every shared anchor; columns are doc, version, text and the doc's shared anchors."""
    for batch in batches:
        docs, versions = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        done = 0
        for part in slices(batch.column(2)):
            data, offsets = text_bytes(part)
            starts, stops, anchors = _anchor_runs(data, offsets)
            shared = batch.column(3).slice(done, len(part)).flatten().to_numpy()
            wanted = np.isin(anchors, shared)
            starts, stops, anchors = starts[wanted], stops[wanted], anchors[wanted]
            text_of = np.searchsorted(offsets, starts, "right") - 1
            raw = data.tobytes()
            yield record_batch(
                {
                    "anchor": anchors,
                    "fragment": [raw[a : b + MIN_BYTES - 1] for a, b in zip(starts.tolist(), stops.tolist())],
                    "doc": docs[done + text_of],
                    "version": versions[done + text_of],
                    "at": starts - offsets[text_of],
                },
                _FRAGMENTS,
            )
            done += len(part)


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Positions of ``text`` in order of the suffixes that start there, by doubling the compared length."""
    bits = int(text.max() + 1).bit_length()
    size = 63 // bits
    padded = np.append(text + 1, np.zeros(size, np.int64))
    keys = np.zeros(len(text), np.int64)
    for k in range(size):
        keys = (keys << bits) | padded[k : k + len(text)]
    order = np.argsort(keys)
    slots, keys = np.arange(len(text)), keys[order]
    rank = np.zeros(2 * len(text) + size, np.int64)
    while True:
        new = np.ones(len(slots) + 1, bool)  # a rank is the first slot of the suffixes that are still equal
        new[1:-1] = keys[1:] != keys[:-1]
        rank[order[slots]] = slots[np.flatnonzero(new[:-1])[np.cumsum(new[:-1]) - 1]] + 1
        slots = slots[~(new[:-1] & new[1:])]
        if not len(slots):
            return order
        tied = order[slots]
        keys = rank[tied] * (len(text) + 1) + rank[tied + size]
        sorted_ = np.argsort(keys)
        order[slots], keys = tied[sorted_], keys[sorted_]
        size *= 2


def earlier_runs(fragments: pa.Array, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows of ``MIN_BYTES`` bytes that also occur in a fragment of a smaller doc.

    For each run: its fragment, its first window and the window after its last.
    """
    data, offsets = text_bytes(fragments)
    count = len(fragments)
    ends = offsets[1:] + np.arange(1, count + 1)
    text = np.empty(len(data) + count, np.int64)
    body = np.ones(len(text), bool)
    body[ends - 1] = False
    text[body] = data.astype(np.int64) + count
    text[ends - 1] = np.arange(count)  # ends differ, so no common beginning goes beyond a fragment

    order = _suffix_order(text)
    before = text[order - 1]  # the transform: the byte in front of each suffix
    extended = np.argsort(before, kind="stable")  # where the suffixes come from that start one byte earlier
    new_byte = np.ones(len(text), bool)
    new_byte[1:] = before[extended[1:]] != before[extended[:-1]]
    interval = np.zeros(len(text), np.int32)
    for _ in range(MIN_BYTES):
        source = interval[extended]
        starts = new_byte.copy()
        starts[1:] |= source[1:] != source[:-1]
        interval = np.cumsum(starts, dtype=np.int32)

    owner = np.searchsorted(ends, order, "right")
    window = order + MIN_BYTES < ends[owner]
    doc = np.where(window, docs[owner], _NO_DOC)
    least = np.minimum.reduceat(doc, np.flatnonzero(np.diff(interval, prepend=0)))
    earlier = np.zeros(len(text), np.int8)
    earlier[order] = window & (least[interval - 1] < doc)
    edges = np.flatnonzero(np.diff(earlier, prepend=0, append=0))
    first, last = edges[::2], edges[1::2]
    fragment = np.searchsorted(ends, first, "right")
    start = offsets[fragment] + fragment
    return fragment, first - start, last - start


def _repeated(rows: pa.Table) -> pa.RecordBatch:
    """Byte spans covered by windows of smaller docs, for the fragments of whole anchors in order."""
    rows = rows.combine_chunks()
    anchors, docs, versions, at = (rows[n].to_numpy() for n in ("anchor", "doc", "version", "at"))
    fragments = pa.concat_arrays(rows["fragment"].chunks)
    sizes = pc.binary_length(fragments).to_numpy()
    new = np.ones(len(rows), bool)
    new[1:] = pc.not_equal(fragments[1:], fragments[:-1]).to_numpy(zero_copy_only=False)
    new[1:] |= anchors[1:] != anchors[:-1]
    starts, distinct = np.flatnonzero(new), np.cumsum(new) - 1
    later = np.flatnonzero(docs > docs[starts][distinct])
    found = [(later, at[later], at[later] + sizes[later])]

    _, kind, kinds = np.unique(anchors[starts], return_inverse=True, return_counts=True)
    mixed = np.flatnonzero(kinds[kind] > 1)
    if len(mixed):
        fragment, first, last = earlier_runs(fragments.take(pa.array(starts[mixed])), docs[starts[mixed]])
        # The first doc of a fragment may have it in several places, which follow each other.
        same = np.add.reduceat((docs == docs[starts][distinct]).astype(np.int64), starts)[mixed[fragment]]
        place = np.repeat(starts[mixed[fragment]], same) + np.arange(same.sum()) - np.repeat(np.cumsum(same) - same, same)
        found.append((place, at[place] + np.repeat(first, same), at[place] + np.repeat(last, same) + MIN_BYTES - 1))
    row, first, last = (np.concatenate(parts) for parts in zip(*found))
    return record_batch({"doc": docs[row], "version": versions[row], "first": first, "last": last}, _SPANS)


def _repeated_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) < GROUP_ROWS:
            continue
        rows = pa.Table.from_batches(held)
        anchors = rows["anchor"].to_numpy()
        whole = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
        if whole:
            yield _repeated(rows.slice(0, whole))
            held = rows.slice(whole).to_batches()
    if held:
        yield _repeated(pa.Table.from_batches(held))


def _without(text: Column, spans: Column) -> Column:
    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def remove(texts: pa.Array, removed: pa.Array) -> pa.Array:
        rows = []
        for raw, found in zip(texts, removed):
            raw, kept, at, count = raw.as_py() or b"", [], 0, 0
            for span in sorted(found.as_py() or [], key=lambda s: s["first"]):
                if span["first"] > at or not count:
                    kept.append(raw[at : span["first"]])
                    count += 1
                at = max(at, span["last"])
            kept = b"".join([*kept, raw[at:]])
            rows.append({"n_bytes": len(raw), "n_removed": len(raw) - len(kept), "n_spans": count, "kept": kept})
        return pa.array(rows, _KEPT)

    return remove.asNondeterministic()(text, spans)


def remove_repeats(docs: DataFrame, *, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans and the bytes ``kept``.

    A byte goes if a string of ``MIN_BYTES`` bytes that covers it also starts in
    a document with a smaller doc_id.  Strings are judged on the given texts,
    not on what is left of them.  ``n_spans`` counts runs of removed bytes.  A
    null text is empty.  Rows with equal doc_id are no repeats of each other,
    and rows without doc_id keep all their text.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).cast("binary").alias("text"))
    known = rows.where("doc IS NOT NULL AND text IS NOT NULL")
    shared = stored(
        known.mapInArrow(_all_anchors, "anchor long, doc long")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc")
        .mapInArrow(_shared_anchors, "anchor long, doc long"),
        "anchors",
    )
    by_doc = shared.groupBy("doc").agg(F.collect_list("anchor").alias("anchors"))
    version = F.hash("text")
    spans = stored(
        known.join(by_doc, "doc")
        .select("doc", version, "text", "anchors")
        .mapInArrow(_fragments, "anchor long, fragment binary, doc long, version int, at long")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "fragment", "doc")
        .mapInArrow(_repeated_spans, "doc long, version int, first long, last long"),
        "spans",
    )
    removed = spans.groupBy("doc", "version").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    found = rows.withColumn("version", version).join(removed, ["doc", "version"], "left")
    return found.select(F.col("doc").alias("doc_id"), _without(F.col("text"), F.col("spans")).alias("r")).select(
        "doc_id", "r.*"
    )
