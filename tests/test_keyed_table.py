"""Rows replaced by key: only touched buckets are rewritten, and only commits show."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.sources.keyed_table import KeyedTable
from starmart.sources.tables import Warehouse


@pytest.fixture
def table(spark, tmp_path):
    table = KeyedTable(Warehouse(spark, str(tmp_path)), "items", ["k"])
    rows = [(k, f"old{n}") for k in (1, 2, 3, 4, 5, 6, None) for n in range(2)]
    table.replace(spark.createDataFrame(rows, "k long, v string"), "first", buckets=16)
    return table


def _rows(table):
    return sorted(((r.k, r.v) for r in table.read().collect()), key=str)


def test_merge_replaces_keys_and_leaves_other_files(spark, table):
    before = {r.path for r in table.files().collect()}
    others = [r for r in _rows(table) if r[0] not in (2, None)]
    table.merge(spark.createDataFrame([(2, "new"), (None, "new"), (9, "new")], "k long, v string"), "second")
    assert _rows(table) == sorted([*others, (2, "new"), (None, "new"), (9, "new")], key=str)
    after = {r.path for r in table.files().collect()}
    kept = {r.path for r in table.read().where("k in (1, 3, 4, 5, 6)").select(F.col("_metadata.file_path").alias("path")).collect()}
    assert before & after and len(after - before) <= 3 and kept & before
    sources = spark.createDataFrame([("first",), ("second",), ("third",)], "source string")
    assert [r.source for r in table.new_sources(sources).collect()] == ["third"]


def test_a_write_without_its_commit_shows_nothing(spark, table, monkeypatch):
    before = _rows(table)

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(table.warehouse, "append", stop)
        with pytest.raises(RuntimeError):
            table.merge(spark.createDataFrame([(1, "half")], "k long, v string"))
    assert _rows(table) == before
    table.merge(spark.createDataFrame([], "k long, v string"), "nothing")
    assert _rows(table) == before
    table.replace(spark.createDataFrame([(1, "all")], "k long, v string"), buckets=2)
    assert _rows(table) == [(1, "all")]
    assert table.superseded().count() > 0
    table.replace(spark.createDataFrame([], "k long, v string"))
    assert _rows(table) == []
