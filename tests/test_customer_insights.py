"""As-of prices, shared addresses, reach and purchase sequences against plain versions on made-up sales."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.functions.record import RECORD_COLUMNS
from starmart.operators import addresses, reach, sequences
from starmart.operators.history import product_history
from starmart.operators.price_history import sale_price_against_history
from starmart.operators.star import stage_sales


@pytest.fixture(scope="module")
def staged(spark):
    pick = random.Random(8)
    rows = []
    for n in range(600):
        landed = datetime(2024, 1, 1) + timedelta(hours=7 * (n // 3))
        sold = landed - timedelta(days=pick.randint(-2, 40))
        record = dict.fromkeys(RECORD_COLUMNS) | {
            "id": str(n),
            "customer_email": pick.choice(["hot@x.org", None, *[f"{c}@x.org" for c in "abcdefgh"]]),
            "customer_country": pick.choice(["A", "A", "B", None]),
            "customer_postal_code": pick.choice(["1", "1", "2", None]),
            "product_name": pick.choice("pqr"),
            "product_category": pick.choice(["toys", "food", "care", None]),
            "product_price": pick.choice(["1.50", "2", None]),
            "store_name": pick.choice(["n", "s"]),
            "sale_date": pick.choice([f"{sold.month}/{sold.day}/{sold.year}"] * 9 + [None]),
            "sale_quantity": pick.choice(["1", "-2", None]),
            "sale_total_price": pick.choice(["3", "1.25", None]),
        }
        rows.append((*record.values(), f"file{n // 3}", landed))
    schema = ", ".join(f"{c} string" for c in RECORD_COLUMNS) + ", source_file string, received_at timestamp_ntz"
    return stage_sales(spark.createDataFrame(rows, schema)).cache()


def test_prices_valid_on_the_sale_date(staged):
    versions = product_history(staged)
    known = versions.collect()
    want = Counter()
    for r in staged.collect():
        began = [v for v in known if v.product_id == r.product_id and r.sale_date and v.valid_from.date() <= r.sale_date]
        last = max(began, key=lambda v: v.version, default=None)
        price = last.price if last else None
        discount = None if None in (price, r.quantity, r.total_price) else r.quantity * price - r.total_price
        want[r.source_file, r.id, r.sale_date, last and last.version, price, discount] += 1
    got = sale_price_against_history(staged, versions).collect()
    assert Counter((r.source_file, r.id, r.sale_date, r.version, r.valid_price, r.discount) for r in got) == want


@pytest.mark.parametrize("per_period", [1, 200])
def test_every_shared_stay_once(staged, monkeypatch, per_period):
    monkeypatch.setattr(addresses, "STAYS_PER_PERIOD", per_period)
    stays = addresses.customer_stays(staged)
    rows, open_end = stays.collect(), datetime(9999, 1, 1)
    want = Counter()
    for a, b in product(rows, rows):
        if a.customer_id < b.customer_id and None not in (a.country, a.postal_code) and (a.country, a.postal_code) == (b.country, b.postal_code):
            start, end = max(a.start, b.start), min(a.end or open_end, b.end or open_end)
            if start < end:
                want[a.customer_id, b.customer_id, a.country, a.postal_code, start, end if end < open_end else None] += 1
    assert want and Counter(tuple(r) for r in addresses.customers_sharing_address(stays).collect()) == want


def test_reach_over_twelve_months(staged):
    got = {(r.store_id, r.year, r.month): r.approx_customers for r in reach.twelve_month_reach(reach.daily_reach(staged)).collect()}
    seen = defaultdict(set)
    for r in staged.where("sale_date is not null").collect():
        for store in (r.store_id, None):
            seen[store, r.sale_date.year * 12 + r.sale_date.month - 1].add(r.customer_id)
    want = {
        (store, at // 12, at % 12 + 1): len(set().union(*[seen.get((store, at - back), set()) for back in range(12)]))
        for store, at in list(seen)
    }
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 0.02 * want[k] for k in want)


def test_sequences_match_a_search_of_all(staged):
    bought = defaultdict(lambda: defaultdict(set))
    for r in staged.where("sale_date is not null and product_category is not null").collect():
        bought[r.customer_id][r.sale_date].add(r.product_category)
    early = {c: dict(sorted(days.items())[:4]) for c, days in bought.items()}

    def supports(days, sequence):
        left = list(sequence)
        for day in sorted(days):
            if left and left[0] in days[day]:
                left.pop(0)
        return not left

    rows = [(c, day, category) for c, days in early.items() for day, found in days.items() for category in found]
    frame = staged.sparkSession.createDataFrame(rows * 2, "customer_id long, sale_date date, product_category string")
    got = {tuple(r.sequence): (r.customers, r.share) for r in sequences.frequent_purchase_sequences(frame, one_in=3).collect()}
    want = {}
    for size in (2, 3, 4):
        for sequence in product(["toys", "food", "care"], repeat=size):
            n = sum(supports(days, sequence) for days in early.values())
            if 3 * n >= len(early) and n:
                want[sequence] = (n, n / len(early))
    assert want and got == want
    assert sequences.frequent_purchase_sequences(frame.where(F.lit(False))).count() == 0


def test_sequences_are_counted_without_storing_those_of_each_customer(spark, monkeypatch):
    tables, stored = [], sequences.stored
    monkeypatch.setattr(sequences, "stored", lambda df, name: tables.append(name) or stored(df, name))
    rows = [(buyer, datetime(2024, 1, day), category) for buyer in (1, 2) for day, category in ((1, "toys"), (2, "food"), (3, "toys"))]
    frame = spark.createDataFrame(rows, "customer_id long, sale_date timestamp, product_category string")
    found = sequences.frequent_purchase_sequences(frame.withColumn("sale_date", F.to_date("sale_date")))
    assert {tuple(r.sequence) for r in found.collect()} == {("toys", "food"), ("food", "toys"), ("toys", "toys"), ("toys", "food", "toys")}
    assert tables == ["purchase-days", "purchases"]


@pytest.mark.parametrize("rows", [1, 3, 1000])
def test_sequences_are_lengthened_block_by_block(monkeypatch, rows):
    monkeypatch.setattr(sequences, "BLOCK_ROWS", rows)
    span = sequences.DAY_SPAN
    bought = pa.array([[1, 5, span + 3], [], [2, span + 2], [4, span + 1, span + 9]], pa.list_(pa.int64()))
    batch = pa.RecordBatch.from_arrays([bought], ["bought"])
    (pairs,) = sequences._supporters([], 2)([batch])
    assert pairs.to_pydict() == {"code": [0, 1, 2, 3], "customers": [1, 2, 2, 1]}
    (longer,) = sequences._supporters([np.array([1, 2])], 2)([batch])
    assert longer.to_pydict() == {"code": [0, 3], "customers": [1, 1]}
