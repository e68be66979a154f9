"""Bytes, words and hashes of whole Arrow text columns, without a Python string per word.

A column's texts lie end to end in one buffer, so splitting and hashing run as
a few array operations over all texts of a chunk.  Hashes have 64 bits and are
the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

CHUNK_BYTES = 1 << 18

_FACTOR = 0x9E3779B97F4A7C15
_FACTOR_INVERSE = pow(_FACTOR, -1, 1 << 64)


def byte_table(members: bytes) -> np.ndarray:
    """A table of 256 flags, true at the given byte values."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


#: Letters and digits in ASCII, and every byte of a character beyond it.
WORD_BYTES = byte_table(bytes(b for b in range(256) if chr(b).isalnum() and b < 128 or b >= 128))
#: Everything but the blank and the controls from tab to carriage return.
NON_SPACE_BYTES = ~byte_table(b" \t\n\v\f\r")
NON_NEWLINE_BYTES = ~byte_table(b"\n")


@lru_cache(maxsize=2)
def _powers(factor: int, count: int) -> np.ndarray:
    powers = np.full(count, factor, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _power_table(factor: int, count: int) -> np.ndarray:
    return _powers(factor, max(2 * CHUNK_BYTES, 1 << count.bit_length()))[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each text starts, with the end as last entry; null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array) -> Iterator[pa.Array]:
    """Neighbouring parts of a text column with about ``CHUNK_BYTES`` of text each, or one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, "right")))
        yield column.slice(start, stop - start)
        start = stop


def hashed_runs(data: np.ndarray, offsets: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of member bytes inside each text: their hashes, their starts, and each text's first run.

    The third result has one entry per text and the number of runs at its end.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = members[data]
    before, after = np.empty_like(inside), np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    after[-1], after[:-1] = False, inside[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[offsets[1:] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_FACTOR, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power_table(_FACTOR_INVERSE, len(data))[starts])
    return hashes, starts, np.searchsorted(starts, offsets)


def windows(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each ``size`` neighbouring runs, and which of these windows lie inside one text."""
    count = max(0, len(hashes) - size + 1)
    combined = np.zeros(count, np.uint64)
    for k in range(size):
        combined = combined * np.uint64(_FACTOR) + hashes[k : k + count]
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    return mix(combined), text_of[:count] == text_of[size - 1 : size - 1 + count]


def byte_grams(column: pa.Array, size: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all windows of ``size`` bytes, and where each text's own windows start and stop."""
    data, offsets = text_bytes(column)
    grams, _ = windows(data.astype(np.uint64), np.array([0, len(data)]), size)
    starts = np.minimum(offsets[:-1], len(grams))
    return (grams >> np.uint64(64 - bits)).astype(np.int64), starts, np.maximum(starts, offsets[1:] - size + 1)


#: Characters of scripts written without blanks between words.
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
#: First bytes of characters that may be signs beyond ASCII or belong to such a script.
_MAY_BREAK = byte_table(bytes([0xC2, *range(0xE0, 0xF5)]))


def with_word_breaks(column: pa.Array) -> pa.Array:
    """Lower-case texts in which words are runs of letters and digits of any script.

    Signs beyond ASCII, such as curly quotes and dashes, become blanks, and a
    character of a script without blanks becomes a word.
    """
    lower = pc.utf8_lower(column.cast(pa.large_string()))
    if not _MAY_BREAK[text_bytes(lower)[0]].any():
        return lower
    return pc.replace_substring_regex(pc.replace_substring_regex(lower, r"[\p{P}\p{S}\p{Z}]", " "), _UNSPACED, r" \1 ")


def shingle_sets(column: pa.Array, size: int, *, ordered: bool = False, short: bool = False) -> Iterator[np.ndarray]:
    """For each text the hashes of its lower-case windows of ``size`` words.

    Words are those of ``with_word_breaks``.  The hashes are distinct and sorted, or with ``ordered`` as they follow each other
    in the text.  A text of fewer words has none, or with ``short`` a single
    one of all its words.
    """
    data, offsets = text_bytes(with_word_breaks(column))
    hashes, _, bounds = hashed_runs(data, offsets, WORD_BYTES)
    combined, _ = windows(hashes, bounds, size)
    for first, last in zip(bounds[:-1], bounds[1:]):
        shingles = combined[first : max(first, last - size + 1)]
        if short and 0 < last - first < size:
            shingles, _ = windows(hashes[first:last], np.array([0, last - first]), int(last - first))
        yield shingles if ordered else np.unique(shingles)


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the values that belong to each text, given where each text's values start."""
    sums = np.concatenate(([0], np.cumsum(values)))
    return sums[bounds[1:]] - sums[bounds[:-1]]


def record_batch(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    """A record batch from arrays or lists by column name."""
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in schema], schema=schema)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
