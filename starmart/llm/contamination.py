"""Benchmark decontamination: short test items found inside texts of any length.

A long text hardly resembles a short item it contains, so texts are read in
windows about as long as the items of a size class, and MinHash compares each
window with the items of that class.  Candidates are then checked by the exact
share of an item's shingles that the whole text has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import free_name, mix, shingle_sets, slices

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: Hash functions; at the least overlap that counts, one of them agrees with probability 0.998.
HASHES = 24
CLASS_RATIO = 1.5
#: Items searched for in one pass over the texts, about.
BLOCK_ITEMS = 50_000

MATCHES_TYPE = "array<struct<item_id long, containment double>>"
_MATCHES_ARROW = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))
_SEEDS = mix(np.arange(1, HASHES + 1, dtype=np.uint64))
_FILTER_BITS = 20


@dataclass
class ItemClass:
    """Items of similar size: for each hash function their minima in order, and whose they are."""

    width: int
    minima: list[np.ndarray]
    owners: list[np.ndarray]
    filters: list[np.ndarray]


def item_classes(sets: list[np.ndarray]) -> list[ItemClass]:
    """The items grouped by number of shingles, sizes in a class within ``CLASS_RATIO`` of each other."""
    sizes = np.array([len(s) for s in sets])
    found = []
    top = int(sizes.max(initial=0))
    while top:
        members = np.flatnonzero((sizes <= top) & (sizes > top / CLASS_RATIO))
        minima, owners, filters = [], [], []
        for seed in _SEEDS:
            least = np.array([mix(sets[m] ^ seed).min() for m in members], np.uint64)
            order = np.argsort(least)
            minima.append(least[order])
            owners.append(members[order])
            known = np.zeros(1 << _FILTER_BITS, bool)
            known[least >> np.uint64(64 - _FILTER_BITS)] = True
            filters.append(known)
        found.append(ItemClass(top, minima, owners, filters))
        top = int(sizes[sizes <= top / CLASS_RATIO].max(initial=0))
    return found


def _candidates(shingles: np.ndarray, bounds: np.ndarray, classes: list[ItemClass]) -> set[tuple[int, int]]:
    """(text, item) pairs where a window and an item agree on some minimum.

    Windows have twice a class's width and start one width apart, so any
    passage of that width lies whole in one of them.
    """
    pairs: set[tuple[int, int]] = set()
    starts = {
        c.width: np.concatenate([np.arange(a, b, c.width) for a, b in zip(bounds[:-1], bounds[1:])]).astype(np.int64)
        for c in classes
    }
    for k, seed in enumerate(_SEEDS):
        hashed = mix(shingles ^ seed)
        for c in classes:
            begin = starts[c.width]
            least = np.minimum.reduceat(hashed, begin)
            text_of = np.searchsorted(bounds, begin, "right") - 1
            joined = least.copy()
            same = text_of[1:] == text_of[:-1]
            joined[:-1][same] = np.minimum(least[:-1], least[1:])[same]
            for w in np.flatnonzero(c.filters[k][joined >> np.uint64(64 - _FILTER_BITS)]):
                first, last = np.searchsorted(c.minima[k], joined[w], "left"), np.searchsorted(c.minima[k], joined[w], "right")
                pairs.update((int(text_of[w]), int(item)) for item in c.owners[k][first:last])
    return pairs


@dataclass
class ItemIndex:
    """All items of a block: those with shingles by size class, shorter ones by their exact words."""

    ids: list[int]
    sets: list[np.ndarray]
    classes: list[ItemClass]
    short: dict[int, dict[int, list[int]]]  # number of words: hash of the words: places of the items


def item_index(items: list[tuple[int, str]]) -> ItemIndex:
    """The index of ``(item_id, text)`` pairs."""
    texts = pa.array([t for _, t in items], pa.string())
    sets = list(shingle_sets(texts, SHINGLE_WORDS))
    short: dict[int, dict[int, list[int]]] = {}
    for words in range(1, SHINGLE_WORDS):
        for place, found in enumerate(shingle_sets(texts, words, ordered=True)):
            if len(found) == 1:  # an item of just so many words
                short.setdefault(words, {}).setdefault(int(found[0]), []).append(place)
    return ItemIndex([item_id for item_id, _ in items], sets, item_classes(sets), short)


def _matches(column: pa.Array, index: ItemIndex) -> Iterator[list[dict]]:
    for part in slices(column):
        texts = list(shingle_sets(part, SHINGLE_WORDS, ordered=True))
        bounds = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
        found: list[list[dict]] = [[] for _ in texts]
        if bounds[-1] and index.classes:
            for text, item in sorted(_candidates(np.concatenate(texts), bounds, index.classes)):
                share = float(np.isin(index.sets[item], texts[text]).mean())
                if share >= MIN_CONTAINMENT:
                    found[text].append({"item_id": index.ids[item], "containment": share})
        for words, known in index.short.items():
            wanted = np.array(list(known), np.uint64)
            for text, runs in enumerate(shingle_sets(part, words)):
                for run in runs[np.isin(runs, wanted)]:
                    found[text] += [{"item_id": index.ids[item], "containment": 1.0} for item in known[int(run)]]
        yield from found


def _search(text: str, items: list[tuple[int, str]]) -> Column:
    built: list[ItemIndex] = []  # filled by the first batch of each task

    @F.arrow_udf(MATCHES_TYPE)
    def search(column: pa.Array) -> pa.Array:
        if not built:
            built.append(item_index(items))
        return pa.array(_matches(column, built[0]), _MATCHES_ARROW)

    return search.asNondeterministic()(F.col(text))


def add_matches(docs: DataFrame, items: DataFrame, matches: str, *, text: str = "text") -> DataFrame:
    """``docs`` with an array of the test items that each text contains and how much of each.

    ``items`` has ``item_id`` and ``text``.  Words are runs of letters and
    digits, without regard to case; in scripts without blanks each character is
    one.  An item of fewer than five words is found where its exact words
    stand.  An item without words, or a null text on either side, matches
    nothing; repeated items each match.  The
    items are read in blocks of about ``BLOCK_ITEMS``, each one pass.
    """
    items = items.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text")
    blocks = -(-items.count() // BLOCK_ITEMS)
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found.append(_search(text, [(row.item_id, row.text) for row in rows]))
    return docs.withColumn(matches, reduce(F.concat, found) if found else F.array().cast(MATCHES_TYPE))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text contains no test item."""
    matches = free_name(docs, "matches")
    return add_matches(docs, items, matches).where(F.size(matches) == 0).drop(matches)
