"""Hard negatives against all pairs scored one by one."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import hard_negatives


def expected(rows):
    usable = {}
    for vec_id, label, vector in rows:
        if None not in (vec_id, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            usable[vec_id] = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
    out = set()
    for anchor, (label, ours) in usable.items():
        if anchor % 10:
            continue
        scored = sorted(
            (-sum(a * b for a, b in zip(ours, other)), n, other_label)
            for n, (other_label, other) in usable.items()
            if n != anchor and len(other) == len(ours)
        )
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:3]
            out |= {(anchor, positive, rank, n, -score, -s) for rank, (s, n, _) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("clustered", [True, False])
def test_matches_all_pairs(spark, monkeypatch, clustered):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 7)
    monkeypatch.setattr(hard_negatives, "VECTOR_BLOCK", 60)
    draw = random.Random(1)
    centre = [[draw.gauss(0, 1) for _ in range(4)] for _ in range(6)]
    rows = []
    for n in range(400):
        at = draw.choice(centre)
        # Clustered vectors are nearly constant within segments, so bounds decide most pairs.
        vector = [at[i // 5] + draw.gauss(0, 0.05) if clustered else draw.gauss(0, 0.2) for i in range(19)]
        rows.append((n, draw.choice([0, 0, 0, 0, 1, 2]), vector))
    rows += [(n + 400, label, vector) for n, label, vector in rows[:60]]  # copies tie
    rows += [(500, None, [0.1] * 19), (510, 1, None), (520, 1, [None] * 19), (530, 1, [float("nan")] * 19)]
    rows += [(540, 1, [float("inf")] * 19), (550, 1, [0.3, 0.4]), (551, 1, [0.3, 0.4]), (552, 2, [0.2, 0.3]), (560, 1, []), (561, 1, []), (562, 2, [])]
    rows += [(570, 0, [3e4] * 19), (571, 0, [3e4] * 19), (572, 1, [2.5e4] * 19), rows[0], (None, 1, [0.1] * 19)]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    got = hard_negatives.mine(frame.withColumns({"dims": F.lit("x"), "rank": F.lit(1)}), F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in got.collect()} == expected(rows)


def test_bounds_hold_and_rule_out_pairs():
    draw = np.random.default_rng(0)
    values = np.floor(256 * np.repeat(draw.normal(size=(300, 8)), 8, axis=1) + draw.normal(size=(300, 64)))
    block = hard_negatives._Block(np.arange(300), values)
    exact = values @ values.T
    widths = []
    for level in range(len(hard_negatives.LEVELS)):
        lowest, highest = block.bounds(slice(0, 300), block, level)
        assert (lowest <= exact).all() and (exact <= highest).all()
        widths.append((highest - lowest).mean())
    assert widths[1] < widths[0] / 5


def test_no_vectors_give_no_rows(spark):
    frame = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.mine(frame, F.col("vec_id") % 50 == 0).count() == 0
