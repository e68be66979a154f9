"""Licence notices in texts, by family.

A logistic regression over hashed words and word pairs reads every line, and
neighbouring lines together where a notice can be wrapped over them, and gives
them to a licence family, to a licence that isn't known here, or to none.  Known
notices then confirm a family: one of its own must fit better than those of all
others, and what few families say, such as a licence's name, counts most.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import NON_NEWLINE_BYTES, WORD_BYTES, hashed_runs, slices, text_bytes, windows

#: Short notices by which authors place a work under a licence.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "mit": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ],
    "lgpl": [
        "This work is licensed under the GNU Lesser General Public License, version 3",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    ],
    "agpl": [
        "This work is licensed under the GNU Affero General Public License, version 3",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    ],
    "artistic": ["Licensed under the Artistic License, Version 2.0"],
    "eclipse": [
        "Licensed under the Eclipse Public License, Version 2.0",
        "made available under the terms of the Eclipse Public License v2.0",
    ],
    "boost": ["Distributed under the Boost Software License, Version 1.0"],
    "bsd": [
        "Licensed under the BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ],
    "mozilla": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "creative_commons": [
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "public_domain": ["This work is dedicated to the public domain", "CC0 1.0 Universal Public Domain Dedication"],
    "reserved": ["All rights reserved", "Copyright 2020 the authors. All rights reserved"],
}
#: Notices of licences that aren't known here, without the licence's name.
UNNAMED = [
    "Licensed under the {} License, Version 2.0",
    "Released under the {} License",
    "This work is licensed under the {} Public License, version 1.1",
    "made available under the terms of the {} Public License v2.0",
    "Distributed under the {} Software License, Version 3",
]
#: Sentences about licences that aren't notices.
OTHER = [
    "he lost his driving licence and had to pay a fee",
    "the licence plate of the car was from another state",
    "the terms of the sale are subject to change without notice",
    "the general public was not permitted to enter the building",
    "this version of the work was released in two parts",
    "the software was free of charge for any person at the school",
    "all the rights of the workers were discussed under the new law",
]
UNKNOWN = "unknown"
FAMILIES = ("none", *NOTICES, UNKNOWN)
FEATURE_BITS = 16
#: Texts whose paragraphs serve as examples without a notice.
SAMPLE_TEXTS = 300
#: Lines of these texts that are used, at most, and how much of each.
SAMPLE_LINES = 10_000
SAMPLE_CHARS = 1000
EXAMPLES = 4000
EPOCHS = 12
MIN_PROBABILITY = 0.5
#: Words of the longest notice: lines are read together while those between the first and the last have fewer.
NOTICE_WORDS = max(len(notice.split()) for notices in NOTICES.values() for notice in notices)
#: Weighted shares of a known notice that a paragraph needs to be reported, and to be confirmed.
MIN_SHARE = 0.25
CONFIRMED_SHARE = 0.6

NOTICES_TYPE = "array<struct<paragraph int, family string, probability double, similarity double, confirmed boolean>>"
_NOTICES_ARROW = pa.list_(
    pa.struct(
        [
            ("paragraph", pa.int32()),
            ("family", pa.string()),
            ("probability", pa.float64()),
            ("similarity", pa.float64()),
            ("confirmed", pa.bool_()),
        ]
    )
)


def _paragraphs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and word pairs, where each line's words start, and each line's text and number in it."""
    data, offsets = text_bytes(pc.utf8_lower(column.cast(pa.large_string())))
    words, starts, _ = hashed_runs(data, offsets, WORD_BYTES)
    _, lines, line_bounds = hashed_runs(data, offsets, NON_NEWLINE_BYTES)
    bounds = np.append(np.searchsorted(starts, lines), len(words))
    pairs, inside = windows(words, bounds, 2)
    features = np.stack([words, np.append(pairs, words[-1:])[: len(words)]], axis=1)
    features[:-1][~inside, 1] = features[:-1][~inside, 0]  # a line's last word has no pair and counts twice
    text_of = np.repeat(np.arange(len(column)), np.diff(line_bounds))
    newlines = np.concatenate(([0], np.cumsum(~NON_NEWLINE_BYTES[data])))
    number = newlines[lines] - newlines[offsets[:-1]][text_of]
    return features, bounds, text_of, number


def _scores(features: np.ndarray, bounds: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each line's score for each family: the sum of its weights over the root of its length."""
    buckets = (features >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    sums = np.zeros((len(features) + 1, len(FAMILIES)))
    np.cumsum(weights[buckets].sum(axis=1), axis=0, out=sums[1:])
    return (sums[bounds[1:]] - sums[bounds[:-1]]) / np.sqrt(np.maximum(1, 2 * np.diff(bounds)))[:, None]


def _probabilities(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def made_up_paragraph(draw: random.Random, plain: list[str]) -> tuple[str, int]:
    """A made-up example: a notice with other words around it and some of its own left out, or plain text."""
    around = draw.choice(plain).split() or [""]
    some = " ".join(draw.choices(around, k=draw.randint(0, 4)))
    if draw.random() < 0.5:
        return draw.choice([draw.choice(plain), draw.choice(OTHER), some]), 0
    family = draw.randrange(1, len(FAMILIES))
    if FAMILIES[family] == UNKNOWN:
        letters = "abcdefghijklmnoprstuvwy"
        name = ["".join(draw.choices(letters, k=draw.randint(3, 9))) for _ in range(draw.randint(1, 3))]
        return f"{some} {draw.choice(UNNAMED).format(' '.join(name))}", family
    notice = [w for w in draw.choice(NOTICES[FAMILIES[family]]).split() if draw.random() > 0.05]
    return f"{some} {' '.join(notice)}", family


def trained(plain: list[str], seed: int = 1) -> tuple[np.ndarray, float]:
    """Weights of the features for each family, and the factor that calibrates their scores.

    Four fifths of the examples fit the weights.  The factor makes the others
    most likely, so that probabilities mean what they say.
    """
    draw = random.Random(seed)
    texts, families = zip(*(made_up_paragraph(draw, plain or OTHER) for _ in range(EXAMPLES)))
    features, bounds, text_of, _ = _paragraphs(pa.array([t.replace("\n", " ") for t in texts], pa.string()))
    truth = np.array(families)[text_of]
    buckets = (features >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    weights = np.zeros((1 << FEATURE_BITS, len(FAMILIES)), np.float32)
    fitted = len(truth) * 4 // 5
    for epoch in range(EPOCHS):
        for i in range(fitted):
            own = buckets[bounds[i] : bounds[i + 1]].ravel()
            scale = 1 / np.sqrt(max(1, len(own)))
            error = -_probabilities(weights[own].sum(axis=0, keepdims=True) * scale)[0]
            error[truth[i]] += 1
            np.add.at(weights, own, (0.5 / (1 + epoch)) * scale * error.astype(np.float32))
    held_out = _scores(features, bounds, weights)[fitted:]
    factors = np.linspace(0.5, 4, 36)
    fit = [np.log(_probabilities(f * held_out)[np.arange(len(held_out)), truth[fitted:]] + 1e-12).sum() for f in factors]
    return weights, float(factors[int(np.argmax(fit))])


class _Known:
    """All known notices, to be compared with lines at once."""

    def __init__(self) -> None:
        notices = NOTICES | {UNKNOWN: [notice.replace("{} ", "") for notice in UNNAMED]}
        texts = [notice for family in notices.values() for notice in family]
        features, bounds, _, _ = _paragraphs(pa.array(texts, pa.string()))
        self.family = np.array([FAMILIES.index(family) for family, own in notices.items() for _ in own])
        self.features = np.unique(features)
        self.has = np.array([np.isin(self.features, features[a:b]) for a, b in zip(bounds[:-1], bounds[1:])])
        families = sum(self.has[self.family == k].any(axis=0).astype(int) for k in np.unique(self.family))
        self.weights = self.has / families  # what many families say tells little

    def compare(self, words: np.ndarray, family: int) -> tuple[float, float, bool]:
        """How well lines fit the family's best notice, the weighted share they have of it, and whether no other family has as much."""
        present = np.isin(self.features, words)
        shares = self.weights @ present / self.weights.sum(axis=1)
        fits = 2 * (self.has & present).sum(axis=1) / (self.has.sum(axis=1) + len(words))
        own, named = self.family == family, self.family != FAMILIES.index(UNKNOWN)
        return float(fits[own].max()), float(shares[own].max()), bool(shares[own].max() > shares[~own & named].max())


def _joins(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each line the pair of its last word and the next line's first; the last line has its last word."""
    pairs, _ = windows(features[:, 0], np.array([0, len(features)]), 2)
    return np.append(pairs, features[-1:, 0])[np.maximum(bounds[1:] - 1, 0)]


def _wrapped(
    features: np.ndarray, bounds: np.ndarray, text_of: np.ndarray, number: np.ndarray, weights: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For one line, two and so on: how many, where they start, and their scores as if they were one line.

    Lines without words, such as empty ones or bare comment marks, are never joined.
    """
    yield 1, np.arange(len(text_of)), _scores(features, bounds, weights)
    shift = np.uint64(64 - FEATURE_BITS)
    sums = np.zeros((len(features) + 1, len(FAMILIES)))
    np.cumsum(weights[(features >> shift).astype(np.int64)].sum(axis=1), axis=0, out=sums[1:])
    ends = features[np.maximum(bounds[1:] - 1, 0), 1]
    change = np.zeros((len(text_of) + 1, len(FAMILIES)))  # a joined line's last word has a pair after all
    joined = weights[(_joins(features, bounds) >> shift).astype(np.int64)] - weights[(ends >> shift).astype(np.int64)]
    np.cumsum(joined, axis=0, out=change[1:])
    full = np.diff(bounds) > 0
    follows = full[1:] & full[:-1] & (text_of[1:] == text_of[:-1]) & (np.diff(number) == 1)
    first, count = np.flatnonzero(follows), 2
    while len(first):
        last = first + count - 1
        total = sums[bounds[last + 1]] - sums[bounds[first]] + change[last] - change[first]
        yield count, first, total / np.sqrt(2 * (bounds[last + 1] - bounds[first]))[:, None]
        more = first[(last < len(follows)) & (bounds[last + 1] - bounds[first + 1] < NOTICE_WORDS)]
        first, count = more[follows[more + count - 1]], count + 1


def _found(column: pa.Array, weights: np.ndarray, factor: float) -> Iterator[list[dict]]:
    known = _Known()
    for part in slices(column):
        rows: list[list[dict]] = [[] for _ in range(len(part))]
        features, bounds, text_of, number = _paragraphs(part)
        hits = []
        if len(features):
            joins = _joins(features, bounds)
            for count, first, scores in _wrapped(features, bounds, text_of, number, weights):
                chance = _probabilities(factor * scores)
                family = chance.argmax(axis=1)
                for n in np.flatnonzero((family > 0) & (chance.max(axis=1) >= MIN_PROBABILITY)):
                    line = int(first[n])
                    words = features[bounds[line] : bounds[line + count]].copy()
                    words[bounds[line + 1 : line + count] - 1 - bounds[line], 1] = joins[line : line + count - 1]
                    words = np.unique(words)
                    fit, share, best = known.compare(words, int(family[n]))
                    if share >= MIN_SHARE:
                        hits.append((-fit, count, line, int(family[n]), float(chance[n].max()), share, best))
        taken: set[int] = set()
        chosen = []
        for _, count, line, family, chance, share, best in sorted(hits):  # the lines that fit a notice best, each line once
            own = set(range(line, line + count))
            if taken.isdisjoint(own):
                taken |= own
                chosen.append((line, family, chance, share, best))
        for line, family, chance, share, best in sorted(chosen):
            rows[text_of[line]].append(
                {
                    "paragraph": int(number[line]),
                    "family": FAMILIES[family],
                    "probability": chance,
                    "similarity": share,
                    "confirmed": best and share >= CONFIRMED_SHARE and FAMILIES[family] != UNKNOWN,
                }
            )
        yield from rows


def licence_notices(docs: DataFrame, *, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per line, or neighbouring lines together, that read like a licence notice.

    ``paragraph`` is the notice's first line, counted from 0, empty ones too.
    ``similarity`` is the share of a known notice's words and word pairs that
    its lines have, each counting the less the more families use it.  Notices
    of licences that aren't known here are of family "unknown", never confirmed.
    Texts are read whole.  Those without words, null ones included, have no
    notice; repeated rows give their notices each.
    """
    full = docs.where(F.length(text) > 0)
    chosen = full.select(F.xxhash64(text).alias("h")).distinct().orderBy("h").limit(SAMPLE_TEXTS).collect()
    lines = (
        full.where(F.xxhash64(text).isin([row.h for row in chosen]))
        .select(F.explode(F.split(text, "\n")).alias("line"))
        .select(F.substring("line", 1, SAMPLE_CHARS).alias("line"))
        .distinct()
        .orderBy(F.xxhash64("line"), "line")
        .limit(SAMPLE_LINES)
    )
    known = [set(n.lower().split()) for notices in NOTICES.values() for n in notices]
    plain = [
        row.line
        for row in lines.collect()
        if row.line.strip() and all(len(n & set(row.line.lower().split())) < len(n) / 2 for n in known)
    ]
    weights, factor = trained(sorted(plain))

    @F.arrow_udf(NOTICES_TYPE)
    def find(column: pa.Array) -> pa.Array:
        return pa.array(_found(column, weights, factor), _NOTICES_ARROW)

    found: Column = find.asNondeterministic()(F.col(text))
    return docs.select(F.col(doc_id).alias("doc_id"), found.alias("notices")).select("doc_id", F.inline("notices"))
