"""Quality rules: does a text read like trusted text or like the raw corpus?

Two multinomials over hashed byte n-grams are counted, one over every text and
one over trusted texts.  A text's mean log ratio between them, compared with
one cut for all texts, decides whether it stays.  Plain measures of repetition
and length come first and reject a text whatever its ratio.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import (
    NON_NEWLINE_BYTES,
    NON_SPACE_BYTES,
    byte_grams,
    byte_table,
    free_name,
    hashed_runs,
    mix,
    per_text,
    record_batch,
    slices,
    text_bytes,
    windows,
)
from starmart.sources.tables import stored

GRAM_BYTES = 5
BUCKET_BITS = 18
#: Grams without evidence added to each text, so that a short text needs more to fail.
PRIOR_GRAMS = 200
REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SCORE_BINS = 4000
#: Bits that show which ids may be among given ones: 4 MB, however many ids there are.
ID_BITS = 1 << 25

VERDICT_TYPE = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, log_ratio double"
)
_VERDICT_ARROW = pa.struct(
    [(name, pa.int64()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [("base_failed", pa.bool_()), ("log_ratio", pa.float64())]
)
_COUNTS = pa.schema([("bucket", pa.int32()), ("raw", pa.int64()), ("trusted", pa.int64())])
_SYMBOL_BYTES = byte_table(b"#*$%&|<>")


def _repeated(hashes: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks one value fewer than each group of equal values in a text, and all values of groups of two or more."""
    keys = hashes + mix(text_of.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    return later, shared


def measures(column: pa.Array) -> dict[str, np.ndarray]:
    """Counts of words, their characters, symbols, repeated lines and words in repeated windows for each text."""
    data, offsets = text_bytes(column)
    words, starts, bounds = hashed_runs(data, offsets, NON_SPACE_BYTES)
    text_of = np.repeat(np.arange(len(column)), np.diff(bounds))

    lines, line_starts, line_bounds = hashed_runs(data, offsets, NON_NEWLINE_BYTES)
    first_word = np.searchsorted(starts, np.append(line_starts, len(data)))
    with_word = np.diff(first_word) > 0
    line_text = np.repeat(np.arange(len(column)), np.diff(line_bounds))[with_word]
    later, _ = _repeated(lines[with_word], line_text)

    spans, inside = windows(words, bounds, REPEAT_WORDS)
    inside = np.flatnonzero(inside)
    _, shared = _repeated(spans[inside], text_of[inside])
    steps = np.zeros(len(words) + REPEAT_WORDS, np.int64)
    steps[inside[shared]] += 1
    steps[inside[shared] + REPEAT_WORDS] -= 1
    return {
        "n_words": np.diff(bounds),
        "word_chars": per_text(NON_SPACE_BYTES[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": per_text(_SYMBOL_BYTES[data], offsets),
        "n_dup_lines": np.bincount(line_text[later], minlength=len(column)),
        "n_repeat_words": per_text(np.cumsum(steps)[: len(words)] > 0, bounds),
    }


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, trusted = np.zeros(1 << BUCKET_BITS, np.int64), np.zeros(1 << BUCKET_BITS, np.int64)
    for batch in batches:
        done, is_trusted = 0, batch.column(1).to_numpy(zero_copy_only=False)
        for part in slices(batch.column(0)):
            grams, starts, stops = byte_grams(part, GRAM_BYTES, BUCKET_BITS)
            raw += np.bincount(grams, minlength=len(raw))
            chosen = [
                grams[a:b] for a, b, t in zip(starts, stops, is_trusted[done : done + len(part)]) if t and b > a
            ]
            if chosen:
                trusted += np.bincount(np.concatenate(chosen), minlength=len(raw))
            done += len(part)
    bucket = np.flatnonzero(raw)
    yield record_batch({"bucket": bucket, "raw": raw[bucket], "trusted": trusted[bucket]}, _COUNTS)


def _gram_counts(marked: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Grams per bucket in all texts and in those marked as trusted."""
    counts = (
        marked.mapInArrow(_count_grams, "bucket int, raw long, trusted long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted"))
        .toPandas()
    )
    raw, trusted = (np.bincount(counts["bucket"], counts[kind], 1 << BUCKET_BITS) for kind in ("raw", "trusted"))
    return raw, trusted


def log_ratios(raw: np.ndarray, trusted: np.ndarray) -> np.ndarray:
    """Log of trusted over raw probability of each bucket; the raw corpus is the trusted counts' prior."""
    if not trusted.sum():
        return np.zeros(len(raw), np.float32)
    background = (raw + 0.5) / (raw + 0.5).sum()
    weight = 0.1 * trusted.sum()
    return np.log((trusted + weight * background) / (trusted.sum() + weight) / background).astype(np.float32)


def _judge(ratios: np.ndarray, text: str) -> Callable:
    @F.arrow_udf(VERDICT_TYPE)
    def judge(column: pa.Array) -> pa.Array:
        parts = []
        for part in slices(column):
            found = measures(part)
            grams, starts, stops = byte_grams(part, GRAM_BYTES, BUCKET_BITS)
            sums = np.concatenate(([0.0], np.cumsum(ratios[grams], dtype=np.float64)))
            found["log_ratio"] = (sums[stops] - sums[starts]) / (stops - starts + PRIOR_GRAMS)
            found["base_failed"] = (found["n_words"] < MIN_WORDS) | (
                100 * found["n_repeat_words"] > MAX_REPEAT_PERCENT * found["n_words"]
            )
            parts.append(pa.StructArray.from_arrays([pa.array(found[f.name], f.type) for f in _VERDICT_ARROW], fields=list(_VERDICT_ARROW)))
        return pa.concat_arrays(parts) if parts else pa.array([], _VERDICT_ARROW)

    return judge.asNondeterministic()(F.col(text))  # evaluated once, however many fields are read


def _cut(scored: DataFrame) -> float:
    """The ratio that loses the smallest share of good texts plus the smallest share of bad texts kept.

    Among equally good cuts the middle one counts.  Without both kinds the cut is 0.
    """
    bins = (
        scored.groupBy(F.floor((F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "log_ratio")) + 1) * (SCORE_BINS // 2)).alias("bin"))
        .agg(F.count_if(F.col("good")).alias("good"), F.count_if(~F.col("good")).alias("bad"))
        .toPandas()
    )
    good, bad = (np.bincount(bins["bin"], bins[kind], SCORE_BINS + 1) for kind in ("good", "bad"))
    if not good.sum() or not bad.sum():
        return 0.0
    lost = np.concatenate(([0], np.cumsum(good)))[:-1] / good.sum()
    stays = 1 - np.concatenate(([0], np.cumsum(bad)))[:-1] / bad.sum()
    best = np.flatnonzero(np.isclose(lost + stays, (lost + stays).min()))
    return float(best[len(best) // 2] / (SCORE_BINS // 2) - 1)


def _with_ids(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``_id`` is in ``ids``; where these are many, ids are shuffled, not texts.

    A small table of bits, one set for the hash of each id, drops nearly all
    other texts where they are read.  The few ids that pass by chance are
    found by comparing ids alone, and their texts are dropped as well.
    """
    place = F.pmod(F.xxhash64(F.col("_id").try_cast(texts.schema["_id"].dataType), F.lit(2)), F.lit(ID_BITS))
    word, bit = F.shiftright(place, 6).alias("_word"), place.bitwiseAND(F.lit(63)).cast("int")
    bits = ids.groupBy(word).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    named = texts.where(F.col("_id").isNotNull()).withColumn("_word", word)
    likely = named.join(F.broadcast(bits), "_word").where(F.getbit("_bits", bit) == 1).select(*texts.columns)
    by_chance = stored(likely.select("_id").join(ids, "_id", "left_anti"), "ids-by-chance")  # its size is known, so texts stay
    return likely.join(by_chance, "_id", "left_anti").select(*texts.columns)


def add_verdicts(docs: DataFrame, labels: DataFrame, verdict: str, *, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with a struct column ``verdict``: the measures, the log ratio and whether the text is kept.

    ``labels`` has ``doc_id`` and ``quality`` (1 for trusted texts, 0 for bad
    ones).  Every labelled text is used: one half gives the trusted counts and
    the other half, which those have not seen, the cut; raw counts cover every
    text.
    A null text counts as empty: it has no words and fails.  Repeated rows and
    texts are judged alike, and a null or repeated label is ignored or counted
    once.  Without labels only the plain measures decide.
    """
    qualities = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.min("quality").alias("_quality"))
    )
    texts = docs.select(F.col(text).alias("_text"), F.col(doc_id).alias("_id"))
    half = F.pmod(F.xxhash64("_id", F.lit(1)), F.lit(2)) == 0
    raw, _ = _gram_counts(texts.select("_text", F.lit(False)))
    trusted_ids = qualities.where(F.col("_quality") == 1).select("_id")
    _, trusted = _gram_counts(_with_ids(texts.where(half), trusted_ids).select("_text", F.lit(True)))
    ratios = log_ratios(raw, trusted)
    scores = texts.where(~half).select("_id", _judge(ratios, "_text").alias("v"))  # scores meet the labels, not texts
    held_out = scores.where(~F.col("v.base_failed")).select("_id", "v.log_ratio").join(qualities, "_id")
    cut = _cut(held_out.select((F.col("_quality") == 1).alias("good"), "log_ratio"))
    judged = docs.withColumn(verdict, _judge(ratios, text))
    kept = ~F.col(f"{verdict}.base_failed") & (F.col(f"{verdict}.log_ratio") >= F.lit(cut))
    return judged.withColumn(verdict, F.col(verdict).withField("kept", kept))


def drop_rejected(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is kept, with their columns as they were."""
    verdict = free_name(docs, "verdict")
    return add_verdicts(docs, labels, verdict).where(F.col(f"{verdict}.kept")).drop(verdict)
