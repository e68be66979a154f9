"""Texts are picked by their labels without moving texts, however many labels there are."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.llm import quality


@pytest.mark.parametrize("bits", [64, quality.ID_BITS])
def test_picked_texts_are_exactly_those_with_the_ids(spark, monkeypatch, bits):
    monkeypatch.setattr(quality, "ID_BITS", bits)  # with 64 bits most other ids pass by chance
    ids = spark.range(0, 2000, 7).select(F.col("id").cast("int").alias("_id"))
    texts = spark.range(2000).select(F.concat(F.lit("text "), "id").alias("_text"), F.col("id").alias("_id"))
    texts = texts.union(texts.where("_id < 10")).union(spark.sql("SELECT 'no id', CAST(NULL AS BIGINT)"))
    found = quality._with_ids(texts, ids)
    assert found.columns == ["_text", "_id"]
    assert sorted(r._id for r in found.collect()) == sorted([*range(0, 2000, 7), 0, 7])


def test_no_text_is_shuffled_for_many_labels(spark, tmp_path, capsys):
    texts = spark.range(30000).select(F.repeat(F.lit("words "), 50).alias("_text"), F.col("id").alias("_id"))
    texts.write.parquet(str(tmp_path / "texts"))
    spark.range(0, 30000, 2).select(F.col("id").alias("_id")).write.parquet(str(tmp_path / "ids"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")  # less than the ids take
    try:
        found = quality._with_ids(*(spark.read.parquet(str(tmp_path / n)) for n in ("texts", "ids")))
        assert len(found.collect()) == 15000
        found.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    final = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert "BroadcastHashJoin" in final and "LeftAnti" in final
    assert "SortMergeJoin" not in final and "hashpartitioning(_id" not in final
