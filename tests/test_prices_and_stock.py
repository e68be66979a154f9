"""Supplier prices by month and stock cover against plain Python over the staged lines."""

from __future__ import annotations

import datetime
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from starmart.functions.parsing import parse_int
from starmart.operators import analytics
from starmart.plans import analytics_jobs
from starmart.plans.inputs import staged_records


@pytest.fixture(scope="module")
def lines(spark, odd):
    staged = staged_records(spark, odd).withColumn("stock", parse_int("product_quantity"))
    return staged.select(
        "supplier_id", "product_id", "sale_date", "unit_price", "quantity", "stock", "received_at", "source_file", "id"
    ).collect()


def test_supplier_price_drift(spark, odd, lines):
    prices, counts = defaultdict(list), defaultdict(int)
    for r in lines:
        if r.sale_date:
            key = (r.supplier_id, r.sale_date.year, r.sale_date.month)
            counts[key] += 1
            if r.unit_price is not None:
                prices[key].append(r.unit_price)

    def mean(key):
        if not prices.get(key):
            return None
        exact = sum(prices[key]) / Decimal(len(prices[key]))
        return exact.quantize(Decimal("0.000001"), ROUND_HALF_UP).quantize(Decimal("0.01"), ROUND_HALF_UP)

    expected = set()
    for key, count in counts.items():
        supplier, year, month = key
        now, before = mean(key), mean((supplier, year - (month == 1), 12 if month == 1 else month - 1))
        expected.add((*key, count, now, before, None if now is None or before is None else now - before))
    found = [tuple(r) for r in analytics_jobs.supplier_price_drift(spark, odd).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_stock_cover_by_product(spark, odd, lines):
    as_of = max(r.received_at for r in lines if r.received_at).date()
    since = as_of - datetime.timedelta(days=90)
    latest, units = {}, defaultdict(int)
    for r in lines:
        units[r.product_id] += r.quantity or 0 if r.sale_date and since < r.sale_date <= as_of else 0
        if r.stock is not None:
            number = int(r.id) if r.id and r.id.strip().isdigit() else None
            order = (
                r.received_at or datetime.datetime.min, r.source_file or "", number is None, number or 0, (r.id or "") * (number is None), -r.stock
            )
            latest[r.product_id] = max(latest.get(r.product_id, order), order)
    found = {r.product_id: tuple(r)[1:] for r in analytics_jobs.stock_cover_by_product(spark, odd).collect()}
    assert found.keys() == units.keys()
    for product, (stock, sold, cover) in found.items():
        expected = -latest[product][-1] if product in latest else None
        assert (stock, sold) == (expected, units[product])
        assert cover == (pytest.approx(stock * 90 / sold) if stock is not None and sold > 0 else None)


def test_ids_that_are_equal_as_numbers_tie(spark):
    landed = datetime.datetime(2024, 1, 1)
    rows = [(1, "7", "5", landed), (1, "07", "9", landed), (2, "07", "5", landed), (2, "7", "9", landed)]
    staged = spark.createDataFrame(
        [(p, i, q, at, "a.csv", at.date(), 1) for p, i, q, at in rows],
        "product_id long, id string, product_quantity string, received_at timestamp, source_file string, sale_date date, quantity int",
    )
    assert {r.product_id: r.stock for r in analytics.stock_cover_by_product(staged).collect()} == {1: 5, 2: 5}
