"""Behavioural customer segments by k-means clustering.

Per customer: total spent, number of sale lines, days since the last sale
(as of the latest sale date in the data) and pet type.  Spend and frequency
are heavy-tailed (one shared walk-in account holds a tenth of all lines), so
they enter as ``log1p``; all numeric features are standardised and the pet
type is one-hot encoded.  Spark ML's k-means (k-means|| start, Lloyd
iterations) runs distributed over the per-customer rows, so only the k
centres ever reach the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.parsing import MONEY_TYPE, normal_text

NUMERIC_FEATURES = ("log_spent", "log_sales", "recency_days")


def customer_features(staged: DataFrame) -> DataFrame:
    """One row per customer with a dated line: spend, sale lines, recency and main pet type."""
    dated = staged.where(F.col("sale_date").isNotNull())
    # The latest sale day in the data, as a scalar subquery that Spark evaluates once.
    as_of = dated.select(F.max("sale_date")).scalar()
    per_customer = dated.groupBy("customer_id").agg(
        F.sum(F.coalesce(F.col("total_price"), F.lit(0).cast(MONEY_TYPE))).cast(MONEY_TYPE).alias("total_spent"),
        F.count(F.lit(1)).alias("sale_lines"),
        F.max("sale_date").alias("_last"),
        # The customer's most frequent pet type on its lines; ties go to the smallest text.
        F.mode(F.coalesce(normal_text("customer_pet_type"), F.lit("unknown")), deterministic=True).alias("pet_type"),
    )
    return per_customer.select(
        "customer_id",
        "total_spent",
        "sale_lines",
        F.datediff(as_of, "_last").alias("recency_days"),
        "pet_type",
        F.log1p(F.greatest(F.col("total_spent").cast("double"), F.lit(0.0))).alias("log_spent"),
        F.log1p(F.col("sale_lines").cast("double")).alias("log_sales"),
    )


def cluster_customers(features: DataFrame, k: int = 5, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Adds ``segment`` (0 to k-1) to each customer row by k-means over the standardised features."""
    features = features.persist(StorageLevel.MEMORY_AND_DISK)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="pet_type", outputCol="_pet_index", handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=["_pet_index"], outputCols=["_pet_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=list(NUMERIC_FEATURES), outputCol="_numeric"),
            StandardScaler(inputCol="_numeric", outputCol="_scaled", withMean=True, withStd=True),
            VectorAssembler(inputCols=["_scaled", "_pet_vec"], outputCol="_features"),
            KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed, maxIter=max_iter),
        ]
    )
    model = pipeline.fit(features)
    return model.transform(features).select(
        "customer_id", "total_spent", "sale_lines", "recency_days", "pet_type", F.col("segment").cast("int")
    )


def customer_segments_clustering(staged: DataFrame, k: int = 5) -> DataFrame:
    """Each customer's behavioural segment, with the segment's size and mean features beside it."""
    clustered = cluster_customers(customer_features(staged), k=k)
    profile = clustered.groupBy("segment").agg(
        F.count(F.lit(1)).alias("segment_customers"),
        F.avg("total_spent").cast("decimal(18,2)").alias("segment_avg_spent"),
        F.avg("sale_lines").alias("segment_avg_sale_lines"),
        F.avg("recency_days").alias("segment_avg_recency_days"),
    )
    # At most k profile rows: a broadcast of proven size.
    return clustered.join(F.broadcast(profile), "segment").select(
        "customer_id",
        "segment",
        "total_spent",
        "sale_lines",
        "recency_days",
        "pet_type",
        "segment_customers",
        "segment_avg_spent",
        "segment_avg_sale_lines",
        "segment_avg_recency_days",
    )
