"""Customer lifetime value per resolved person.

A person is a component of the identity resolution (emails linked through
case and space variants and shared name and postal code).  Lines are summed
per raw email first, so the join to the person keys sees one row per email
however many lines an email has (a shared walk-in account included), and the
per-person sums are combinable aggregates over those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.parsing import MONEY_TYPE

HORIZON_MONTHS = 12


def customer_lifetime_value(staged: DataFrame, people: DataFrame, horizon_months: int = HORIZON_MONTHS) -> DataFrame:
    """Per person: sales and revenue to date and a projected value over the next months.

    ``people`` maps each raw ``email`` to its ``person_key``.  Lines without an
    email belong to no person.  ``active_months`` counts calendar months from
    the first to the last dated sale, both included; ``monthly_sales`` is the
    dated sales per active month; ``mean_check`` the exact mean of the parsed
    amounts; ``projected_value`` = ``monthly_sales * horizon_months *
    mean_check``, rounded to cents, NULL without a dated sale or a parsed
    amount.
    """
    per_email = (
        staged.where(F.col("customer_email").isNotNull())
        .groupBy(F.col("customer_email").alias("email"))
        .agg(
            F.count(F.lit(1)).alias("_sales"),
            F.count("sale_date").alias("_dated"),
            F.count("total_price").alias("_priced"),
            F.sum("total_price").alias("_revenue"),
            F.min("sale_date").alias("_first"),
            F.max("sale_date").alias("_last"),
        )
    )
    per_person = (
        per_email.join(people.select("email", "person_key"), "email")
        .groupBy("person_key")
        .agg(
            F.count(F.lit(1)).alias("emails"),
            F.sum("_sales").alias("sales"),
            F.sum("_dated").alias("dated_sales"),
            F.sum("_priced").alias("_priced"),
            F.sum("_revenue").cast(MONEY_TYPE).alias("revenue"),
            F.min("_first").alias("first_sale"),
            F.max("_last").alias("last_sale"),
        )
    )
    active_months = (
        (F.year("last_sale") - F.year("first_sale")) * 12 + F.month("last_sale") - F.month("first_sale") + 1
    )
    with_rate = per_person.withColumn("active_months", active_months.cast("int"))
    projected = (
        F.col("revenue").cast("decimal(38,6)")
        * F.col("dated_sales")
        * F.lit(horizon_months)
        / (F.col("_priced") * F.col("active_months"))
    )
    return with_rate.select(
        "person_key",
        "emails",
        "sales",
        "revenue",
        "first_sale",
        "last_sale",
        "active_months",
        (F.col("dated_sales") / F.col("active_months")).alias("monthly_sales"),
        F.when(F.col("_priced") > 0, F.col("revenue").cast("decimal(38,6)") / F.col("_priced"))
        .cast(MONEY_TYPE)
        .alias("mean_check"),
        F.when((F.col("_priced") > 0) & (F.col("dated_sales") > 0), projected).cast(MONEY_TYPE).alias("projected_value"),
    )
