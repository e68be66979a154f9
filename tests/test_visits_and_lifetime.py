"""Store visit baskets, customer lifetime value and churn flags checked against plain-Python versions."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from starmart.operators import analytics, identity, lifetime
from starmart.operators.star import stage_sales
from starmart.sources.tables import read_table

SIX = Decimal("0.000001")
TWO = Decimal("0.01")


def _money_mean(total: Decimal, count: int) -> Decimal:
    return (total / count).quantize(SIX, ROUND_HALF_UP).quantize(TWO, ROUND_HALF_UP)


@pytest.fixture(scope="module")
def landing(spark, odd):
    return read_table(spark, odd, "sale_records")


@pytest.fixture(scope="module")
def staged(landing):
    return stage_sales(landing).cache()


def test_store_visit_baskets_match_visit_by_visit_sums(staged):
    got = {r.store_id: r for r in analytics.store_visit_baskets(staged).collect()}
    visits = defaultdict(lambda: [0, None])
    for r in staged.select("store_id", "customer_id", "sale_date", "total_price").collect():
        if r.sale_date is None:
            continue
        v = visits[(r.store_id, r.customer_id, r.sale_date)]
        v[0] += 1
        if r.total_price is not None:
            v[1] = (v[1] or Decimal(0)) + r.total_price
    per_store = defaultdict(list)
    for (store, _, _), v in visits.items():
        per_store[store].append(v)
    assert set(got) == set(per_store)
    for store, vs in per_store.items():
        row = got[store]
        priced = [rev for _, rev in vs if rev is not None]
        assert row.visits == len(vs)
        assert row.lines == sum(n for n, _ in vs)
        assert row.revenue == (sum(priced) if priced else None)
        assert row.mean_visit_revenue == (_money_mean(sum(priced), len(priced)) if priced else None)
        assert row.lines_per_visit == pytest.approx(row.lines / len(vs))
        assert row.single_line_share == pytest.approx(sum(1 for n, _ in vs if n == 1) / len(vs))


def test_lifetime_value_sums_each_persons_emails(landing, staged):
    people = identity.customer_identity_resolution(landing).cache()
    person_of = {r.email: r.person_key for r in people.collect()}
    got = {r.person_key: r for r in lifetime.customer_lifetime_value(staged, people).collect()}

    acc = defaultdict(lambda: {"emails": set(), "sales": 0, "dated": [], "priced": []})
    for r in staged.select("customer_email", "sale_date", "total_price").collect():
        if r.customer_email is None:
            continue
        a = acc[person_of[r.customer_email]]
        a["emails"].add(r.customer_email)
        a["sales"] += 1
        if r.sale_date is not None:
            a["dated"].append(r.sale_date)
        if r.total_price is not None:
            a["priced"].append(r.total_price)
    assert set(got) == set(acc)
    for person, a in acc.items():
        row = got[person]
        assert row.emails == len(a["emails"])
        assert row.sales == a["sales"]
        revenue = sum(a["priced"]) if a["priced"] else None
        assert row.revenue == revenue
        if not a["dated"]:
            assert row.first_sale is None and row.active_months is None and row.projected_value is None
            continue
        first, last = min(a["dated"]), max(a["dated"])
        months = (last.year - first.year) * 12 + last.month - first.month + 1
        assert (row.first_sale, row.last_sale, row.active_months) == (first, last, months)
        assert row.monthly_sales == pytest.approx(len(a["dated"]) / months)
        if not a["priced"]:
            assert row.mean_check is None and row.projected_value is None
            continue
        n = len(a["priced"])
        assert row.mean_check == _money_mean(revenue, n)
        assert row.projected_value == _money_mean(revenue * len(a["dated"]) * lifetime.HORIZON_MONTHS, n * months)


def test_churn_flags_follow_each_customers_purchase_months(staged):
    got = {r.customer_id: r for r in analytics.customer_churn_flags(staged).collect()}
    months = defaultdict(set)
    days = defaultdict(list)
    for r in staged.select("customer_id", "sale_date").collect():
        if r.sale_date is not None:
            months[r.customer_id].add(r.sale_date.year * 12 + r.sale_date.month - 1)
            days[r.customer_id].append(r.sale_date)
    as_of = max(m for ms in months.values() for m in ms)
    assert set(got) == set(months)
    for cid, ms in months.items():
        row = got[cid]
        ordered = sorted(ms)
        gaps = [b - a for a, b in zip(ordered, ordered[1:])]
        mean_gap = sum(gaps) / len(gaps) if gaps else None
        since = as_of - ordered[-1]
        assert (row.first_purchase, row.last_purchase) == (min(days[cid]), max(days[cid]))
        assert row.active_months == len(ordered)
        assert row.months_since_last == since
        if mean_gap is None:
            assert row.mean_gap_months is None
            assert row.lapsed == (since > 12)
        else:
            assert row.mean_gap_months == pytest.approx(mean_gap)
            assert row.lapsed == (since > 2.0 * mean_gap)
