"""Parsing of landed text and surrogate-key hashing."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
import xxhash
from pyspark.sql import functions as F

from starmart.functions import (
    date_key,
    full_name,
    hash_key,
    parse_date,
    parse_decimal,
    parse_double,
    parse_int,
)


def _one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(fn(F.col("t"))).collect()]


INT_CASES = [
    (" 12 ", 12),
    ("+4", 4),
    ("3.7", 3),
    ("-3.7", -3),
    (".5", 0),
    ("5.", 5),
    (".", 0),
    ("1e2", None),
    ("abc", None),
    ("2147483648", None),
    ("-2147483648", -2147483648),
    ("", None),
    ("+", None),
    (None, None),
    ("34.0", 34),
    ("n/a", None),
]


def test_parse_int(spark):
    values = [v for v, _ in INT_CASES]
    assert _one_column(spark, values, parse_int) == [e for _, e in INT_CASES]


DECIMAL_CASES = [
    ("1.005", Decimal("1.01")),
    ("-1.005", Decimal("-1.01")),
    ("1e2", Decimal("100.00")),
    ("$5.00", None),
    ("1,5", None),
    ("10000000000000000", None),
    (" 20.005 ", Decimal("20.01")),
    ("abc", None),
    (None, None),
]


def test_parse_decimal(spark):
    values = [v for v, _ in DECIMAL_CASES]
    assert _one_column(spark, values, parse_decimal) == [e for _, e in DECIMAL_CASES]


def test_parse_double(spark):
    got = _one_column(spark, ["NaN", "4.5d", "x", " 2.5 ", None, "3f"], parse_double)
    assert math.isnan(got[0])
    assert got[1:] == [4.5, None, 2.5, None, 3.0]


def test_plainly_written_numbers_need_no_pattern(spark):
    lines = spark.createDataFrame([("7", "4.5")], "n string, x string")
    for parsed in (parse_int("n"), parse_double("x")):
        plan = lines.select(parsed)._jdf.queryExecution().analyzed().toString()
        first_branch = plan.split("THEN")[0]
        assert "CASE WHEN" in first_branch and "RLIKE" not in first_branch


def test_numbers_mean_the_same_however_they_are_written(spark):
    assert _one_column(spark, ["7", "+7", "007", "7.0", "\u20037", "-0", "\x007"], parse_int) == [7, 7, 7, 7, 7, 0, None]
    texts = ["4.5", "4.50", "+4.5", "1.0E10", "1e10", "-0.0", "Infinity", "-Infinity", "1e999", "0x1p3"]
    assert _one_column(spark, texts, parse_double) == [4.5, 4.5, 4.5, 1e10, 1e10, 0.0, None, None, None, None]


DATE_CASES = [
    ("1/5/2021", dt.date(2021, 1, 5)),
    ("01/05/2021", dt.date(2021, 1, 5)),
    ("2/29/2020", dt.date(2020, 2, 29)),
    ("2/30/2021", None),
    ("13/1/2021", None),
    ("2021-01-05", None),
    ("1/5/21", None),
    ("1/5/2021 10:00", None),
    (" 1/5/2021", None),
    ("4/31/2022", None),
    (None, None),
]


def test_parse_date(spark):
    values = [v for v, _ in DATE_CASES]
    assert _one_column(spark, values, parse_date) == [e for _, e in DATE_CASES]


def _reference_hash(*parts):
    """XXH64 folded over the non-NULL parts from seed 42, read as signed."""
    h = 42
    for p in parts:
        if p is not None:
            h = xxhash.xxh64_intdigest(p.encode("utf-8"), seed=h)
    return h - (1 << 64) if h >= 1 << 63 else h


HASH_CASES = [
    ((None,), 42),
    (("a",), -8582455328737087284),
    (("a", None), -8582455328737087284),
    ((None, "a"), -8582455328737087284),
    (("A",), -8302077349133558998),
    (("",), -7444071767201028348),
    (("ab", "c"), -1301481789560085859),
    (("a", "bc"), 714843003905237701),
]


@pytest.mark.parametrize("parts,expected", HASH_CASES)
def test_hash_key_vectors(spark, parts, expected):
    cols = ", ".join(f"p{i} string" for i in range(len(parts)))
    df = spark.createDataFrame([parts], cols)
    got = df.select(hash_key(*df.columns)).first()[0]
    assert got == expected == _reference_hash(*parts)


def test_null_safe_hash_keeps_null_positions_apart(spark):
    df = spark.createDataFrame([("a", None), (None, "a")], "x string, y string")
    plain = {r[0] for r in df.select(hash_key("x", "y")).collect()}
    safe = {r[0] for r in df.select(hash_key("x", "y", null_safe=True)).collect()}
    assert len(plain) == 1 and len(safe) == 2


def test_date_key_and_full_name(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 5), "Bo", None), (None, None, None)], "d date, f string, l string")
    rows = df.select(date_key("d"), full_name("f", "l")).collect()
    assert [tuple(r) for r in rows] == [(20210105, "Bo "), (None, " ")]


def test_scale_settings_size_shuffle_partitions_from_input(spark, sf01):
    from starmart.sources.session import SCALE_SETTINGS, apply_scale_settings, input_bytes, shuffle_partitions_for

    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(100 * (1 << 40)) == 65536
    assert shuffle_partitions_for(10 * (1 << 30)) == 40
    assert input_bytes(spark, sf01) > 0
    keys = [*SCALE_SETTINGS, "spark.sql.shuffle.partitions"]
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        applied = apply_scale_settings(spark, sf01)
        # The test session starts with its own shuffle partition count, which is kept.
        assert "spark.sql.shuffle.partitions" not in applied
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert set(applied) <= set(SCALE_SETTINGS)
        for key, value in applied.items():
            assert spark.conf.get(key) == value
    finally:
        for key, value in before.items():
            if value is not None:
                spark.conf.set(key, value)
