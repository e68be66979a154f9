"""Histories extended landing by landing equal histories built at once, in whatever order landings come."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from starmart.functions.record import RECORD_COLUMNS
from starmart.operators.asof import carry_last_known
from starmart.operators.history import customer_history, product_history
from starmart.operators.star import stage_sales
from starmart.plans import history_jobs
from starmart.plans.stored_history import CUSTOMER, PRODUCT, StoredHistory
from starmart.sources.tables import WAREHOUSE_CONF, Warehouse, read_table


def test_carried_values_match_a_plain_loop(spark):
    pick = random.Random(5)
    # One key holds nine tenths of all rows, and most rows know no value.
    rows = [(0 if pick.random() < 0.9 else pick.randint(1, 9), n, pick.choice([None, None, None, n])) for n in range(3000)]
    pick.shuffle(rows)
    frame = spark.createDataFrame(rows, "k int, at int, v int").repartition(7)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = carry_last_known(frame, "k", [F.col("at").asc()], "v", "last").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    last, want = {}, Counter()
    for k, at, v in sorted(rows, key=lambda r: r[1]):
        last[k] = v if v is not None else last.get(k)
        want[k, at, v, last[k]] += 1
    assert Counter(tuple(r) for r in got) == want


@pytest.fixture(scope="module")
def landings(spark):
    """Made-up landings of a few customers and products who change back and forth."""
    pick = random.Random(11)
    blank = dict.fromkeys(RECORD_COLUMNS)
    rows = []
    for n in range(12):
        at = datetime(2024, 1, 1) + timedelta(days=n // 2)  # two landings at a time
        for line in range(pick.randint(1, 8)):
            record = blank | {
                "id": str(pick.choice([line, line + 10, f"x{line}"])),
                "customer_email": pick.choice(["a@x.org", "a@x.org", "b@x.org", None]),
                "customer_country": pick.choice(["A", "B", None]),
                "product_name": pick.choice(["p", "q"]),
                "product_price": pick.choice(["1", "2", None]),
                "product_rating": pick.choice(["NaN", "4.5"]),
            }
            rows.append((*record.values(), f"file{n}", at))
    schema = ", ".join(f"{c} string" for c in RECORD_COLUMNS) + ", source_file string, received_at timestamp_ntz"
    return spark.createDataFrame(rows, schema).cache()


@pytest.mark.parametrize(
    "entity, built, order",
    [
        (CUSTOMER, customer_history, [[0, 11], [3, 4], [1, 2, *range(5, 11)]]),
        (PRODUCT, product_history, [[10, 11], [9], list(range(9))]),
    ],
)
def test_any_order_equals_one_build(spark, tmp_path, landings, entity, built, order):
    history = StoredHistory(Warehouse(spark, str(tmp_path)), entity)
    for part in order:
        new = landings.where(F.col("source_file").isin([f"file{n}" for n in part]))
        history.add(new, known=landings)
    history.add(landings)
    want = built(stage_sales(landings))
    assert history.versions().columns == want.columns
    assert Counter(map(str, history.versions().collect())) == Counter(map(str, want.collect()))


def test_pending_landings_extend_the_histories(spark, odd, tmp_path):
    before = spark.conf.get(WAREHOUSE_CONF, None)
    spark.conf.set(WAREHOUSE_CONF, str(tmp_path))
    try:
        first = history_jobs.incremental_history_update(spark, odd).collect()
        again = history_jobs.incremental_history_update(spark, odd).collect()
    finally:
        spark.conf.set(WAREHOUSE_CONF, before) if before else spark.conf.unset(WAREHOUSE_CONF)
    assert first and Counter(first) == Counter(again)
    records, files = read_table(spark, odd, "sale_records"), read_table(spark, odd, "landing_files")
    landed = records.join(files.select("source_file", "received_at"), ["source_file", "received_at"], "left_semi")
    for name, built in (("customer", customer_history), ("product", product_history)):
        current = {r[0]: (r.version, r.valid_from) for r in built(stage_sales(landed)).where("is_current").collect()}
        rows = [r for r in first if r.entity == name]
        assert rows and all(current[r.id] == (r.versions_after, r.current_from) for r in rows)
        assert all(r.versions_before <= r.versions_after for r in rows)
