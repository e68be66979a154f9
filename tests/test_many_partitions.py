"""Jobs that order or number rows, under settings that give small data many partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.functions.parsing import parse_double
from starmart.operators.history import landing_order, version_history
from starmart.operators.relational import distributed_ntile, global_positions
from starmart.plans.refresh_jobs import write_fact_partitioned
from starmart.sources.tables import Warehouse, read_table

SMALL_PARTITIONS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1000",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def small_partitions(spark):
    before = {name: spark.conf.get(name) for name in SMALL_PARTITIONS}
    for name, value in SMALL_PARTITIONS.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_positions_and_ntiles_match_windows(spark, small_partitions):
    rows = spark.range(20_000).select((F.col("id") * 7919 % 1000).alias("v"), "id", F.repeat(F.lit("x"), 40).alias("pad"))
    found = distributed_ntile(global_positions(rows, [F.col("v"), F.col("id")]), [F.col("v"), F.col("id")], 5, "tile")
    order = Window.orderBy("v", "id")
    expected = rows.select("id", (F.row_number().over(order) - 1).alias("_pos"), F.ntile(5).over(order).alias("tile"))
    assert found.count() == 20_000
    assert found.select("id", "_pos", "tile").exceptAll(expected.select("id", F.col("_pos").cast("long"), "tile")).isEmpty()


def test_history_matches_windows(spark, sf01, small_partitions):
    lines = read_table(spark, sf01, "sale_records").select(
        F.xxhash64("customer_email").alias("k"), F.col("customer_country").alias("c"), "received_at", "source_file", "id"
    )
    found = version_history(lines, "k", ["c"])
    by_time = Window.partitionBy("k").orderBy(*landing_order(), F.col("c").asc_nulls_first())
    changed = lines.withColumn("before", F.lag(F.struct("c")).over(by_time)).where(
        F.col("before").isNull() | ~F.col("before.c").eqNullSafe(F.col("c"))
    )
    expected = changed.select(
        "k", F.row_number().over(by_time).alias("version"), "c", F.col("received_at").alias("valid_from")
    )
    found = found.select("k", "version", "c", "valid_from")
    assert found.count() == expected.count()
    assert found.exceptAll(expected).isEmpty()


def test_a_large_month_is_written_by_several_tasks(spark, small_partitions, tmp_path):
    fact = spark.range(50_000).select(
        "id", F.lit("2024-01-05").cast("date").alias("sale_date"), F.sha2(F.col("id").cast("string"), 256).alias("pad")
    )
    stored = write_fact_partitioned(fact, Warehouse(spark, str(tmp_path)))
    assert stored.count() == 50_000
    assert stored.select(F.col("_metadata.file_path")).distinct().count() > 1


def test_doubles_outside_plain_notation_are_null(spark):
    texts = ["1.5", " 2e3 ", ".5f", "3d", "NaN", "Infinity", "-inf", "0x1p3", "1e999", "abc", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_double("t").alias("d")).collect()
    assert [str(r.d) for r in rows] == ["1.5", "2000.0", "0.5", "3.0", "nan"] + ["None"] * 7
