"""Work on the fifty text columns of a landed line: digests, trimming and parsing."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.functions.parsing import parse_int, text_digest, trim_space
from starmart.plans.model import store_star
from starmart.sources.session import METHOD_SIZE_CONF
from starmart.sources.tables import read_table, scratch


def test_white_space_is_trimmed_as_unicode_has_it(spark):
    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace() and not 0x1C <= c <= 0x1F]
    rows = spark.createDataFrame([(f"{c}4 2{c}{c}",) for c in spaces] + [("\u200b4 2",)], "text string")
    assert [r[0] for r in rows.select(trim_space("text")).collect()] == ["4 2"] * len(spaces) + ["\u200b4 2"]


def test_whole_numbers(spark):
    texts = {"3.7": 3, ".5": 0, ".": 0, "-.": 0, "-2.9": -2, " +4 ": 4, "1e2": None, "+": None, "": None, "5-": None, "2147483648": None}
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", parse_int("text").alias("n"))
    assert {r.text: r.n for r in rows.collect()} == texts


def test_digests_tell_nulls_and_borders_apart(spark):
    parts = [("a", "b"), ("ab", ""), ("", "ab"), ("ab", None), (None, "ab"), ("a,b", ""), (None, None), ("", "")]
    rows = spark.createDataFrame(parts * 2, "x string, y string")
    assert rows.select(text_digest("x", "y")).distinct().count() == len(parts)


def test_star_build_stores_only_the_columns_it_needs(spark, sf001):
    records = read_table(spark, sf001, "sale_records")
    assert spark.conf.get(METHOD_SIZE_CONF) == "8000"
    warehouse = scratch(spark, "narrow-star")
    tables = store_star(spark, records.where(F.col("id") == "1"), warehouse)
    assert tables["fact_sales"].count() == records.where(F.col("id") == "1").count()
    staged = warehouse.load("staged_sales").columns
    assert "product_description" in staged and not {"sale_total_price", "sale_customer_id", "received_at"} & set(staged)
