"""Corrections merge, dimension histories and frequent items against brute-force versions."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import pandas as pd
import pytest

from starmart.functions.record import RECORD_COLUMNS
from starmart.operators import corrections, history, sketches
from starmart.operators.star import stage_sales
from starmart.sources.tables import read_table


@pytest.fixture(scope="module")
def staged(spark, odd):
    return stage_sales(read_table(spark, odd, "sale_records")).cache()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _id_key(text):
    try:
        return (0, Decimal(text), text)
    except Exception:
        return (1, Decimal(0), text or "")


def _tie_key(v):
    """Ties in landing order fall back to the tracked values: NULL first, NaN last."""
    if v is None or v is pd.NaT:
        return (0, 0)
    if isinstance(v, float) and math.isnan(v):
        return (2, 0)
    return (1, v)


def _brute_history(lines: pd.DataFrame, key: str, tracked: list[str]):
    out = {}
    for k, g in lines.groupby(key):
        rows = sorted(
            g.itertuples(index=False),
            key=lambda r: (r.received_at, r.source_file, _id_key(r.id), tuple(_tie_key(getattr(r, c)) for c in tracked)),
        )
        versions = []
        for r in rows:
            vals = tuple(_norm(getattr(r, c)) for c in tracked)
            if not versions or versions[-1][0] != vals:
                versions.append((vals, r.received_at))
        for i, (vals, start) in enumerate(versions):
            end = versions[i + 1][1] if i + 1 < len(versions) else None
            out[(k, i + 1)] = (vals, start, end, i + 1 == len(versions))
    return out


@pytest.mark.parametrize(
    "builder,key,tracked,source",
    [
        (history.customer_history, "customer_id", list(history.CUSTOMER_TRACKED),
         ["customer_first_name", "customer_last_name", "customer_country", "customer_postal_code",
          "customer_pet_type", "customer_pet_name", "customer_pet_breed"]),
        (history.product_history, "product_id", list(history.PRODUCT_TRACKED), ["unit_price", "rating", "reviews"]),
    ],
)
def test_history_matches_consecutive_runs(staged, builder, key, tracked, source):
    # collect() keeps NULL apart from NaN and integers as integers, which toPandas() would not.
    rows = staged.select(key, *source, "received_at", "source_file", "id").collect()
    lines = pd.DataFrame([tuple(r) for r in rows], columns=[key, *tracked, "received_at", "source_file", "id"], dtype=object)
    want = _brute_history(lines, key, tracked)
    got = {}
    for r in builder(staged).collect():
        vals = tuple(_norm(r[c]) for c in tracked)
        got[(r[key], r.version)] = (vals, r.valid_from, r.valid_to, r.is_current)
    assert got == want


def test_corrections_follow_latest_valid(spark, odd):
    records = read_table(spark, odd, "sale_records")
    feed = read_table(spark, odd, "sale_corrections")
    got = Counter(tuple(r) for r in corrections.corrected_lines(records, feed).collect())
    recs = records.select("source_file", "id", "received_at", "sale_date", "sale_quantity", "sale_total_price").collect()
    feed_rows = feed.collect()
    valid = [r for r in feed_rows if (r.action or "").strip().lower() in ("update", "delete")]
    latest = {}
    for r in sorted(valid, key=lambda r: (r.corrected_at, r.correction_id)):
        latest[(r.source_file, r.id)] = r
    rows = []
    for r in recs:
        c = latest.get((r.source_file, r.id))
        texts = [r.sale_date, r.sale_quantity, r.sale_total_price]
        corrected = False
        if c is not None:
            if c.action.strip().lower() == "delete":
                continue
            corrected = True
            texts = [n if n is not None else o for n, o in zip([c.sale_date, c.sale_quantity, c.sale_total_price], texts)]
        rows.append((r.source_file, r.id, r.received_at, *texts, corrected))
    typed = spark.createDataFrame(
        rows,
        "source_file string, id string, received_at timestamp_ntz, sale_date string, sale_quantity string, "
        "sale_total_price string, corrected boolean",
    )
    from starmart.functions.parsing import parse_date, parse_decimal, parse_int

    want = Counter(
        tuple(r)
        for r in typed.select(
            "source_file", "id", "received_at", parse_date("sale_date").alias("sale_date"),
            parse_int("sale_quantity").alias("quantity"), parse_decimal("sale_total_price").alias("total_price"),
            "corrected",
        ).collect()
    )
    assert got == want
    unmatched = {r.correction_id for r in corrections.unmatched_corrections(records, feed).collect()}
    keys = {(r.source_file, r.id) for r in recs}
    assert unmatched == {r.correction_id for r in feed_rows if (r.source_file, r.id) not in keys}
    assert set(RECORD_COLUMNS) >= {"sale_date", "sale_quantity", "sale_total_price"}


@pytest.mark.parametrize("error", [0.001, 0.05])
def test_frequent_items_bounds(spark, staged, error):
    counts = Counter(r.product_id for r in staged.select("product_id").collect())
    n = sum(counts.values())
    share = 0.01
    got = {r.item: r.approx_count for r in sketches.frequent_items(staged.repartition(5), "product_id", share, error).collect()}
    for item, true in counts.items():
        if true >= share * n:
            assert item in got
    for item, est in got.items():
        assert counts[item] >= (share - error) * n
        assert counts[item] - error * n <= est <= counts[item]


def test_cut_counters_keeps_k():
    s = pd.Series({1: 5, 2: 3, 3: 3, 4: 1})
    cut = sketches.cut_counters(s, 2)
    assert cut.to_dict() == {1: 2}
