"""Identity resolution, clustering and forecasts checked against brute-force versions."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import numpy as np
import pytest

from starmart.operators import forecast, identity, segments
from starmart.operators.star import build_star, stage_sales
from starmart.sources.tables import read_table

RECORD_FIELDS = ("customer_email", "customer_first_name", "customer_last_name", "customer_postal_code")


def _norm(v):
    return None if v is None else re.sub(r"(?u)^\s+|\s+$", "", v).lower()


def _brute_force_people(rows):
    """Union-find over raw emails, linking every pair of emails the rule joins."""
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_norm = defaultdict(set)
    by_person = defaultdict(set)
    for email, first, last, postal in rows:
        if email is None:
            continue
        parent.setdefault(email, email)
        by_norm[_norm(email)].add(email)
        triple = (_norm(first), _norm(last), _norm(postal) if postal is None else re.sub(r"(?u)^\s+|\s+$", "", postal))
        if None not in triple:
            by_person[triple].add(email)
    for group in list(by_norm.values()) + list(by_person.values()):
        members = sorted(group)
        for other in members[1:]:
            union(members[0], other)
    components = defaultdict(list)
    for email in parent:
        components[find(email)].append(email)
    out = {}
    for members in components.values():
        key = min(_norm(m) for m in members)
        for m in members:
            out[m] = (key, len(members))
    return out


def _resolve(spark, rows):
    df = spark.createDataFrame(rows, "customer_email string, customer_first_name string, customer_last_name string, customer_postal_code string")
    return {r.email: (r.person_key, r.component_size) for r in identity.customer_identity_resolution(df).collect()}


def test_identity_links_variants_names_and_chains(spark):
    # Made-up customers for the test: case and space variants, a shared name and
    # postal code, a three-step chain, a walk-in account with many names, NULL parts.
    rows = [
        ("Ann@x.example", "Ann", "Lee", "100"),
        ("ann@x.example ", None, None, None),
        ("ann.lee@y.example", " ann", "LEE ", "100"),
        ("bo@x.example", "Bo", "Park", "200"),
        ("bo2@x.example", "bo", "park", "200"),
        ("bo3@x.example", "Cy", "Dunn", "300"),
        ("bo2@x.example", "cy", "dunn", "300"),
        ("walkin@store.example", "Dee", "Fox", "400"),
        ("walkin@store.example", "Eve", "Gray", "500"),
        ("dee@x.example", "Dee", "Fox", "400"),
        ("eve@x.example", "Eve", "Gray", "500"),
        ("solo@x.example", "Fay", None, "600"),
        ("other@x.example", "Fay", None, "600"),
        (None, "Ann", "Lee", "100"),
        ("Émile@x.example", "Émile", "Roy", "700"),
        ("émile@x.example", None, "Roy", "700"),
    ]
    got = _resolve(spark, rows)
    assert got == _brute_force_people(rows)
    assert got["ann.lee@y.example"] == ("ann.lee@y.example", 3)
    assert got["bo3@x.example"] == ("bo2@x.example", 3)
    assert got["walkin@store.example"] == ("dee@x.example", 3)
    assert got["solo@x.example"] == ("solo@x.example", 1)
    assert got["Émile@x.example"] == ("émile@x.example", 2)


def test_identity_does_not_depend_on_row_order(spark):
    rows = [(f"p{i}@x.example", "N", f"L{i // 2}", "1") for i in range(40)] + [("P0@x.example ", None, None, None)]
    assert _resolve(spark, rows) == _resolve(spark, list(reversed(rows))) == _brute_force_people(rows)


def test_identity_matches_brute_force_on_odd_rows(spark, odd):
    landing = read_table(spark, odd, "sale_records")
    rows = [tuple(r) for r in landing.select(*RECORD_FIELDS).collect()]
    got = {r.email: (r.person_key, r.component_size) for r in identity.customer_identity_resolution(landing).collect()}
    assert got == _brute_force_people(rows)


def test_clustering_recovers_separated_groups(spark):
    # Made-up customers: three groups far apart in spend, frequency and recency.
    rows = []
    for i in range(30):
        group = i % 3
        spent, lines, recency = [(50.0, 1, 300), (5000.0, 60, 2), (800.0, 8, 60)][group]
        rows.append((i, spent + i, lines, recency + (i % 2), "dog", float(np.log1p(spent + i)), float(np.log1p(lines))))
    features = spark.createDataFrame(
        rows, "customer_id long, total_spent double, sale_lines long, recency_days int, pet_type string, log_spent double, log_sales double"
    )
    clustered = {r.customer_id: r.segment for r in segments.cluster_customers(features, k=3).collect()}
    assert len(clustered) == 30
    for group in range(3):
        labels = {clustered[i] for i in range(30) if i % 3 == group}
        assert len(labels) == 1
    assert len(set(clustered.values())) == 3


def test_segments_cover_every_dated_customer_once(spark, odd):
    staged = stage_sales(read_table(spark, odd, "sale_records"))
    result = segments.customer_segments_clustering(staged, k=3).collect()
    ids = [r.customer_id for r in result]
    assert len(ids) == len(set(ids))
    expected = {r.customer_id for r in staged.where("sale_date IS NOT NULL").select("customer_id").distinct().collect()}
    assert set(ids) == expected
    sizes = defaultdict(int)
    for r in result:
        sizes[r.segment] += 1
    assert all(r.segment_customers == sizes[r.segment] for r in result)


def _brute_force_forecast(lines, horizon):
    dated = lines[lines.sale_date.notna()].copy()
    dated["m"] = dated.sale_date.map(lambda d: d.year * 12 + d.month - 1)
    last = dated.m.max()
    out = {}
    for store, g in dated.groupby("store_id"):
        revenue = g.groupby("m").total_price.apply(lambda s: float(sum(v for v in s if v is not None)))
        ms = np.arange(g.m.min(), last + 1)
        ys = np.array([revenue.get(m, 0.0) for m in ms])
        if len(ms) > 1:
            slope, intercept = np.polyfit(ms.astype(float), ys, 1)
        else:
            slope, intercept = 0.0, ys.mean()
        seasonal = {}
        if len(ms) >= forecast.SEASONAL_MIN_MONTHS:
            resid = ys - (intercept + slope * ms)
            for moy in range(12):
                sel = resid[ms % 12 == moy]
                if len(sel):
                    seasonal[moy] = sel.mean()
        for h in range(1, horizon + 1):
            m = last + h
            out[(store, h)] = max(0.0, intercept + slope * m + seasonal.get(m % 12, 0.0))
    return out


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_forecast_matches_least_squares(spark, request, folder):
    staged = stage_sales(read_table(spark, request.getfixturevalue(folder), "sale_records")).cache()
    star = build_star(staged)
    got = {
        (r.store_id, r.horizon): float(r.forecast_revenue)
        for r in forecast.monthly_revenue_forecast(staged, star["dim_store"], horizon=3).collect()
    }
    lines = staged.select("store_id", "sale_date", "total_price").toPandas()
    lines["total_price"] = lines.total_price.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else v)
    expected = _brute_force_forecast(lines, 3)
    assert got.keys() == expected.keys()
    for key, value in expected.items():
        assert got[key] == pytest.approx(value, abs=0.011, rel=1e-6)
