"""Landing, refresh and incremental loads, checked against brute-force versions."""

from __future__ import annotations

import csv
import os
import tempfile
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from starmart.functions.record import RECORD_COLUMNS
from starmart.operators import star
from starmart.plans import refresh_jobs
from starmart.sources.tables import Warehouse, read_table


def _fresh_warehouse(spark) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="starmart-wh-"))


def _pending_by_hand(files: pd.DataFrame, log: pd.DataFrame) -> set[int]:
    ok = log[
        (log.stage.str.strip().str.lower() == "load_raw") & (log.status.str.strip().str.lower() == "succeeded")
    ]
    pending = set()
    for name, group in files.groupby("source_file"):
        group = group.sort_values(["received_at", "file_id"])
        times = list(group.received_at)
        for i, row in enumerate(group.itertuples()):
            nxt = times[i + 1] if i + 1 < len(times) else None
            events = ok[(ok.source_file == name) & (ok.logged_at >= row.received_at)]
            if nxt is not None:
                events = events[events.logged_at < nxt]
            if events.empty:
                pending.add(row.file_id)
    return pending


def test_load_raw_keeps_every_line_unchanged(spark, odd):
    records = read_table(spark, odd, "sale_records")
    stored = refresh_jobs.land(records, _fresh_warehouse(spark))
    assert stored.columns == [*RECORD_COLUMNS, "source_file", "received_at"]
    assert all(t == "string" for c, t in stored.dtypes if c != "received_at")
    cols = stored.columns
    assert stored.exceptAll(records.select(*cols)).isEmpty()
    assert records.select(*cols).exceptAll(stored).isEmpty()


def _multiset(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_partitioned_fact_round_trip(spark, odd):
    fact = star.fact_sales(star.stage_sales(read_table(spark, odd, "sale_records")))
    stored = refresh_jobs.write_fact_partitioned(fact, _fresh_warehouse(spark))
    summary = refresh_jobs.partition_summary(stored).collect()
    assert sum(r.rows for r in summary) == fact.count()
    assert any(r.year is None and r.month is None for r in summary)
    want = fact.toPandas()
    for r in summary:
        part = want[want.sale_date.isna()] if r.year is None else want[
            want.sale_date.map(lambda d, y=r.year, m=r.month: d is not None and d.year == y and d.month == m)
        ]
        values = [v for v in part.total_price if v is not None and not pd.isna(v)]
        assert r.rows == len(part)
        assert r.revenue == (sum(values) if values else None)
    cols = fact.columns
    assert stored.select(*cols).exceptAll(fact).isEmpty() and fact.exceptAll(stored.select(*cols)).isEmpty()
    pruned = stored.where((F.col("year") == 2021) & (F.col("month") == 3))
    assert "PartitionFilters: [isnotnull(year" in pruned._jdf.queryExecution().executedPlan().toString()
