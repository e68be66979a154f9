"""How many different customers stores reached in any period, from small daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A sketch of 2**17 registers estimates within about 0.3 % (one standard error); few customers take few bytes.
SKETCH_BITS = 17
MONTHS = 12


def daily_reach(staged: DataFrame) -> DataFrame:
    """One mergeable summary of the customers per store and sale date; undated lines are left out."""
    dated = staged.where(F.col("sale_date").isNotNull())
    return dated.groupBy("store_id", "sale_date").agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"))


def reach(summaries: DataFrame, *by: str) -> DataFrame:
    """Estimated distinct customers per ``by``, from any selection of summaries."""
    merged = summaries.groupBy(*by).agg(F.hll_union_agg("customers").alias("customers"))
    return merged.select(*by, F.hll_sketch_estimate("customers").cast("double").alias("approx_customers"))


def twelve_month_reach(summaries: DataFrame) -> DataFrame:
    """Per store and month with a sale, the customers of the twelve months that end with it.

    Rows with a NULL store are about all stores together.
    """
    month = F.year("sale_date") * 12 + F.month("sale_date") - 1
    monthly = summaries.groupBy("store_id", month.alias("at")).agg(F.hll_union_agg("customers").alias("customers"))
    whole = monthly.groupBy("at").agg(F.hll_union_agg("customers").alias("customers"))
    frames = []
    for rows, keys in ((monthly, ["store_id", "at"]), (whole, ["at"])):
        counted = rows.withColumn("at", F.explode(F.sequence(F.col("at"), F.col("at") + MONTHS - 1)))
        frames.append(reach(counted.join(rows.select(*keys), keys, "left_semi"), *keys))
    stores, everywhere = frames
    both = stores.unionByName(everywhere.withColumn("store_id", F.lit(None).cast("bigint")))
    return both.select(
        "store_id",
        F.floor(F.col("at") / 12).cast("int").alias("year"),
        (F.col("at") % 12 + 1).cast("int").alias("month"),
        "approx_customers",
    )
