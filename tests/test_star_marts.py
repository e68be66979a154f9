"""Star schema and marts on a six-line landing table with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.functions.record import LANDING_COLUMNS
from starmart.operators import marts, reports, star
from starmart.operators.marts import MART_SCHEMAS

EDGE_COLUMNS = (
    "customer_email",
    "customer_first_name",
    "customer_last_name",
    "product_name",
    "product_color",
    "product_size",
    "product_price",
    "sale_date",
    "sale_quantity",
    "sale_total_price",
)

# Invented lines: a repeated line, a NULL email shared by two people, an
# impossible date, bad quantities and a NULL total.
EDGE_ROWS = [
    ("a@example.com", "Ann", "Lee", "Ball", "Red", "S", "10.00", "1/5/2021", "1", "1.00"),
    ("a@example.com", "Ann", "Lee", "Ball", "Red", "S", "12.00", "01/05/2021", "2", "1.01"),
    ("b@example.com", "Bo", None, "Rope", "M", None, "5.00", "2/1/2021", "3.7", "20.005"),
    ("b@example.com", "Bo", None, "Rope", "M", None, "5.00", "2/1/2021", "3.7", "20.005"),
    (None, "Cy", "Day", "Rope", None, "M", "7.00", "2/30/2021", "abc", "30.00"),
    (None, "Di", "Eve", "Ball", "Red", "S", "10.00", "1/9/2022", "1", None),
]


@pytest.fixture(scope="module")
def edge_landing(spark):
    rows = []
    for i, values in enumerate(EDGE_ROWS, start=1):
        record = dict.fromkeys(LANDING_COLUMNS)
        record.update(zip(EDGE_COLUMNS, values))
        record["id"] = str(i)
        record["source_file"] = "edge.csv"
        record["received_at"] = dt.datetime(2022, 2, 1, 12, 0)
        rows.append(tuple(record[c] for c in LANDING_COLUMNS))
    schema = ", ".join(f"`{c}` string" for c in LANDING_COLUMNS[:-1]) + ", received_at timestamp_ntz"
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def edge_star(edge_landing):
    return star.build_star(star.stage_sales(edge_landing))


@pytest.fixture(scope="module")
def edge_marts(edge_star):
    return marts.build_marts(edge_star)


def test_fact_keeps_every_line(edge_star):
    fact = edge_star["fact_sales"]
    assert fact.count() == 6
    assert fact.select("sale_id").distinct().count() == 6
    assert [r[0] for r in fact.orderBy("sale_id").select("quantity").collect()] == [1, 2, 3, 3, None, 1]


def test_dimension_sizes(edge_star):
    assert edge_star["dim_customer"].count() == 3
    assert edge_star["dim_product"].count() == 2
    dates = sorted(r[0] for r in edge_star["dim_date"].select("date_id").collect())
    assert dates == [20210105, 20210201, 20220109]
    for name, key in (("dim_seller", "seller_id"), ("dim_store", "store_id"), ("dim_supplier", "supplier_id")):
        assert [r[0] for r in edge_star[name].select(key).collect()] == [42]


def test_dimension_rows_come_from_one_line(edge_star, edge_landing):
    staged = star.stage_sales(edge_landing)
    dim = edge_star["dim_product"]
    joined = dim.join(
        staged.select("product_id", F.col("unit_price").alias("price"), F.col("product_color").alias("color")),
        ["product_id", "price"],
        "left_semi",
    )
    assert joined.count() == dim.count()


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: [(v is None, v) for v in t])


def test_customer_mart(edge_marts):
    got = _rows(edge_marts["customer_sales_mart"], ["customer_name", "total_spent", "order_count", "avg_check"])
    names = {g[0] for g in got}
    assert "Ann Lee" in names and "Bo " in names
    by_spent = sorted((g[1], g[2], g[3]) for g in got)
    assert by_spent == [
        (Decimal("2.01"), 2, Decimal("1.01")),
        (Decimal("30.00"), 2, Decimal("30.00")),
        (Decimal("40.02"), 2, Decimal("20.01")),
    ]


def test_product_mart(edge_marts):
    got = _rows(edge_marts["product_sales_mart"], ["product_name", "total_quantity", "total_revenue", "order_count"])
    assert got == [("Ball", 4, Decimal("2.01"), 3), ("Rope", 6, Decimal("70.02"), 3)]


def test_time_mart(edge_marts):
    got = {
        (r.year, r.month): (r.total_revenue, r.order_count, r.avg_order_size)
        for r in edge_marts["time_sales_mart"].collect()
    }
    assert got == {
        (2021, 1): (Decimal("2.01"), 2, Decimal("1.01")),
        (2021, 2): (Decimal("40.02"), 2, Decimal("20.01")),
        (2022, 1): (None, 1, None),
        (None, None): (Decimal("30.00"), 1, Decimal("30.00")),
    }


def test_store_and_supplier_marts(edge_marts):
    store = edge_marts["store_sales_mart"].collect()
    assert [(r.total_revenue, r.order_count, r.avg_check) for r in store] == [(Decimal("72.03"), 6, Decimal("14.41"))]
    supplier = edge_marts["supplier_sales_mart"].collect()
    assert len(supplier) == 1
    row = supplier[0]
    assert (row.total_revenue, row.order_count) == (Decimal("72.03"), 6)
    # One kept price per product, averaged once per sale.
    ball_price = Decimal("10.00")
    rope_price = Decimal("5.00")
    expected = ((3 * ball_price + 3 * rope_price) / 6).quantize(Decimal("0.01"))
    assert row.avg_product_price == expected


def test_quality_mart_is_projection_of_product_mart(edge_marts):
    q = _rows(edge_marts["quality_mart"], ["product_id", "rating", "review_count", "total_quantity", "total_revenue"])
    p = _rows(
        edge_marts["product_sales_mart"], ["product_id", "avg_rating", "review_count", "total_quantity", "total_revenue"]
    )
    assert q == p


def test_null_safe_product_mart_splits_null_positions(edge_landing):
    m = marts.null_safe_product_sales_mart(star.stage_sales(edge_landing))
    got = _rows(m.where(F.col("product_name") == "Rope"), ["color", "size", "total_quantity", "total_revenue", "order_count"])
    assert got == [("M", None, 6, Decimal("40.02"), 2), (None, "M", None, Decimal("30.00"), 1)]


def test_reports_put_nulls_last(edge_marts):
    best = reports.best_rated_products(edge_marts["quality_mart"]).collect()
    worst = reports.worst_rated_products(edge_marts["quality_mart"]).collect()
    assert len(best) == len(worst) == 2
    trend = reports.monthly_trend(edge_marts["time_sales_mart"]).collect()
    assert (trend[-1].year, trend[-1].month) == (None, None)
    top = reports.top_customers(edge_marts["customer_sales_mart"], k=1).collect()
    assert top[0].total_spent == Decimal("40.02")
