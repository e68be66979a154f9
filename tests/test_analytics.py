"""Analytics checked against brute-force pandas versions on the odd-rows tables."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from starmart.operators import analytics
from starmart.operators.star import stage_sales
from starmart.sources.tables import read_table

TWO = Decimal("0.01")


@pytest.fixture(scope="module")
def staged(spark, odd):
    return stage_sales(read_table(spark, odd, "sale_records")).cache()


@pytest.fixture(scope="module")
def lines(staged) -> pd.DataFrame:
    cols = ["customer_id", "store_id", "product_id", "sale_date", "total_price", "quantity", "store_country"]
    return staged.select(*cols).toPandas()


def _none(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT else v


def test_rfm_quintiles_match_sorted_split(staged, lines):
    got = {r.customer_id: (r.r_score, r.f_score, r.m_score) for r in analytics.customer_rfm_segments(staged).collect()}
    dated = lines[lines.sale_date.notna()]
    as_of = dated.sale_date.max()
    per = {}
    for cid, g in lines.groupby("customer_id"):
        d = g.sale_date.dropna()
        if d.empty:
            continue
        money = sum((_none(v) or Decimal(0)) for v in g.total_price)
        per[cid] = ((as_of - d.max()).days, len(g), money)

    def quintiles(keyfn):
        order = sorted(per, key=keyfn)
        n = len(order)
        small, big = divmod(n, 5)
        out, pos = {}, 0
        for b in range(5):
            size = small + (1 if b < big else 0)
            for cid in order[pos : pos + size]:
                out[cid] = b + 1
            pos += size
        return out

    r = quintiles(lambda c: (-per[c][0], c))
    f = quintiles(lambda c: (per[c][1], c))
    m = quintiles(lambda c: (per[c][2], c))
    assert got == {c: (r[c], f[c], m[c]) for c in per}


def test_median_check_by_store(staged, lines):
    got = {r.store_id: (r.lines, r.median_check) for r in analytics.median_check_by_store(staged).collect()}
    expected = {}
    for sid, g in lines[lines.total_price.notna()].groupby("store_id"):
        vals = sorted(g.total_price)
        n = len(vals)
        if n % 2:
            med = vals[n // 2]
        else:
            med = ((vals[n // 2 - 1] + vals[n // 2]) / 2).quantize(TWO, rounding=ROUND_HALF_UP)
        expected[sid] = (n, med)
    assert got == expected


def test_seven_day_revenue(staged, lines):
    got = {
        (r.store_id, r.sale_date): (r.sales, r.revenue_7d)
        for r in analytics.daily_store_revenue_7day(staged).collect()
    }
    dated = lines[lines.sale_date.notna()]
    expected = {}
    for (sid, day), g in dated.groupby(["store_id", "sale_date"]):
        window = dated[(dated.store_id == sid) & (dated.sale_date <= day) & (dated.sale_date > day - pd.Timedelta(days=7))]
        vals = [v for v in window.total_price if _none(v) is not None]
        expected[(sid, day)] = (len(g), sum(vals) if vals else None)
    assert got == expected


def test_cohort_and_repeat_rate(staged, lines):
    dated = lines[lines.sale_date.notna()]
    months = defaultdict(set)
    for cid, d in zip(dated.customer_id, dated.sale_date):
        months[cid].add(d.year * 12 + d.month - 1)
    first = {c: min(ms) for c, ms in months.items()}
    repeat = {r.year * 12 + r.month - 1: (r.customers, r.returning) for r in analytics.repeat_customer_rate(staged).collect()}
    per_month = defaultdict(lambda: [0, 0])
    for c, ms in months.items():
        for m in ms:
            per_month[m][0] += 1
            per_month[m][1] += m > first[c]
    assert repeat == {m: tuple(v) for m, v in per_month.items()}
    cohorts = Counter()
    sizes = Counter(first.values())
    for c, ms in months.items():
        for m in ms:
            cohorts[(first[c], m - first[c])] += 1
    got = {
        (r.cohort_year * 12 + r.cohort_month - 1, r.months_since): (r.cohort_size, r.active)
        for r in analytics.cohort_retention(staged).collect()
    }
    assert got == {k: (sizes[k[0]], v) for k, v in cohorts.items()}


@pytest.mark.parametrize("visit_chunk", [1024, 1, 2])
def test_product_pairs(staged, lines, visit_chunk):
    dated = lines[lines.sale_date.notna()]
    visits = defaultdict(set)
    for cid, sid, d, pid in zip(dated.customer_id, dated.store_id, dated.sale_date, dated.product_id):
        visits[(cid, sid, d)].add(pid)
    together = Counter()
    per_product = Counter()
    for prods in visits.values():
        per_product.update(prods)
        together.update(itertools.combinations(sorted(prods), 2))
    expected = {p: c for p, c in together.items() if c >= 3}
    got = analytics.product_pairs_bought_together(staged, min_visits=3, visit_chunk=visit_chunk).collect()
    assert {(r.product_a, r.product_b): r.together for r in got} == expected
    v = len(visits)
    for r in got:
        assert r.lift == pytest.approx(r.together * v / (per_product[r.product_a] * per_product[r.product_b]))


def test_rollup_levels_add_up(staged):
    rows = analytics.revenue_rollup_country_store(staged).collect()
    total = [r for r in rows if r.level == "total"]
    assert len(total) == 1
    assert sum(r.sales for r in rows if r.level == "store") == total[0].sales
    assert sum(r.sales for r in rows if r.level == "country") == total[0].sales


def test_approximations_within_bounds(staged, lines):
    dated = lines[lines.sale_date.notna()]
    exact = dated.groupby([dated.sale_date.map(lambda d: (d.year, d.month))]).customer_id.nunique().to_dict()
    for r in analytics.approx_distinct_customers_by_month(staged).collect():
        assert abs(r.approx_customers - exact[(r.year, r.month)]) <= 0.05 * exact[(r.year, r.month)]
    priced = lines[lines.total_price.notna()]
    for r in analytics.approx_sale_total_quantiles(staged).collect():
        group = priced[priced.store_country.isna()] if r.store_country is None else priced[priced.store_country == r.store_country]
        vals = sorted(float(v) for v in group.total_price)
        n = len(vals)
        assert r.lines == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for v in vals if v < got)
            at_or_below = sum(1 for v in vals if v <= got)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n
