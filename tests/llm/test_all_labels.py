"""Every label counts, however many there are."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.llm import quality
from starmart.llm.quality import add_verdicts


def test_no_label_is_left_out(spark):
    # Made-up texts and labels: 400,000 labels name no document, two hundred do.
    words = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(40)), lambda n: F.concat(F.lit("w"), (n * F.col("doc_id")) % 97)), " ")
    docs = spark.range(200).select(F.col("id").alias("doc_id")).select("doc_id", F.when(F.col("doc_id") % 2 == 0, words).otherwise(F.upper(words)).alias("text"))
    named = docs.select("doc_id", (1 - F.col("doc_id") % 2).alias("quality"))
    others = spark.range(1000, 401_000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("quality"))

    def verdicts(labels):
        return sorted(add_verdicts(docs, labels, "v").select("doc_id", "v.log_ratio", "v.kept").collect())

    assert verdicts(named) == verdicts(named.unionByName(others))


def test_scores_meet_the_labels_without_their_texts(spark, monkeypatch):
    plans, cut = [], quality._cut
    monkeypatch.setattr(quality, "_cut", lambda scored: plans.append(scored._jdf.queryExecution().optimizedPlan().toString()) or cut(scored))
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.concat(F.lit("some words of text "), "id").alias("text"))
    labels = spark.range(40).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("quality"))
    assert add_verdicts(docs, labels, "verdict").count() == 40
    assert 0 <= plans[0].index("Join") < plans[0].index("ArrowEvalPython")
