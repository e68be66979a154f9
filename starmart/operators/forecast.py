"""Store revenue forecasts for the next months from each store's monthly history.

Model per store: an ordinary least-squares trend over month number, plus an
additive month-of-year effect (the mean residual of that calendar month)
once the store has at least two full years of history.  Each store's series
runs from its first month with sales to the latest month in the data, with
months without sales counted as zero revenue.  Everything is grouped
aggregation (``regr_slope``/``regr_intercept``, averages of residuals) over
store-month rows, which number stores × months however many lines there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.parsing import MONEY_TYPE, sum_money

SEASONAL_MIN_MONTHS = 24


def _month_index(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def store_monthly_revenue(staged: DataFrame) -> DataFrame:
    """Dense store-month revenue: every month from the store's first sale month to the data's last month."""
    dated = staged.where(F.col("sale_date").isNotNull())
    monthly = dated.groupBy("store_id", _month_index(F.col("sale_date")).alias("m")).agg(
        sum_money("total_price").alias("revenue")
    )
    # The data's last month, as a scalar subquery that Spark evaluates once.
    last_month = dated.select(F.max(_month_index(F.col("sale_date")))).scalar()
    spans = (
        monthly.groupBy("store_id")
        .agg(F.min("m").alias("_first"))
        .withColumn("_last", last_month)
        .select("store_id", "_last", F.explode(F.sequence("_first", "_last")).alias("m"))
    )
    return spans.join(monthly, ["store_id", "m"], "left").select(
        "store_id",
        "m",
        "_last",
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
    )


def monthly_revenue_forecast(staged: DataFrame, dim_store: DataFrame, horizon: int = 3) -> DataFrame:
    """Each store's forecast revenue for the ``horizon`` months after the latest month in the data."""
    series = store_monthly_revenue(staged)
    fits = series.groupBy("store_id").agg(
        F.regr_slope("revenue", "m").alias("slope"),
        F.regr_intercept("revenue", "m").alias("intercept"),
        F.avg("revenue").alias("_mean"),
        F.count(F.lit(1)).alias("history_months"),
        F.first("_last").alias("_last"),
    )
    # A one-month history has no slope: it forecasts its mean.
    fits = fits.select(
        "store_id",
        "history_months",
        "_last",
        F.coalesce("slope", F.lit(0.0)).alias("slope"),
        F.coalesce("intercept", F.col("_mean")).alias("intercept"),
    )
    residuals = series.join(fits.select("store_id", "slope", "intercept", "history_months"), "store_id").where(
        F.col("history_months") >= SEASONAL_MIN_MONTHS
    )
    seasonal = residuals.groupBy("store_id", (F.col("m") % 12).alias("_moy")).agg(
        F.avg(F.col("revenue") - (F.col("intercept") + F.col("slope") * F.col("m"))).alias("seasonal")
    )
    ahead = fits.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    ahead = ahead.withColumn("m", F.col("_last") + F.col("horizon")).withColumn("_moy", F.col("m") % 12)
    predicted = ahead.join(seasonal, ["store_id", "_moy"], "left").select(
        "store_id",
        (F.floor(F.col("m") / 12)).cast("int").alias("forecast_year"),
        (F.col("m") % 12 + 1).cast("int").alias("forecast_month"),
        F.col("horizon").cast("int").alias("horizon"),
        # Revenue is not forecast below zero.
        F.greatest(
            F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("m") + F.coalesce("seasonal", F.lit(0.0))
        )
        .cast(MONEY_TYPE)
        .alias("forecast_revenue"),
        F.col("slope").alias("trend_per_month"),
        F.col("seasonal").isNotNull().alias("seasonal_applied"),
        "history_months",
    )
    stores = dim_store.select(
        "store_id",
        F.col("name").alias("store_name"),
        F.col("city").alias("store_city"),
        F.col("country").alias("store_country"),
    )
    return predicted.join(stores, "store_id", "left").select(
        "store_id",
        "store_name",
        "store_city",
        "store_country",
        "forecast_year",
        "forecast_month",
        "horizon",
        "forecast_revenue",
        "trend_per_month",
        "seasonal_applied",
        "history_months",
    )
