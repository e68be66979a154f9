"""Reports over the marts: top-k lists, the monthly trend and by-country summaries.

Top-k reports use ``orderBy(...).limit(k)``, which Spark runs as a bounded
top-k inside every task and one merge of ``k`` rows per task: no global sort
and no single-partition window.  Every sort key puts NULLs last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.parsing import sum_money
from starmart.operators.relational import top_k


def top_products(product_mart: DataFrame, k: int = 10) -> DataFrame:
    """Products with the highest revenue; a name can repeat, being only part of the key."""
    return top_k(product_mart, k, [F.col("total_revenue").desc_nulls_last(), F.col("product_id")]).select(
        "product_name", "total_revenue"
    )


def top_customers(customer_mart: DataFrame, k: int = 10) -> DataFrame:
    """Customers who spent most."""
    return top_k(customer_mart, k, [F.col("total_spent").desc_nulls_last(), F.col("customer_id")]).select(
        "customer_name", "total_spent"
    )


def monthly_trend(time_mart: DataFrame) -> DataFrame:
    """Revenue per month with sales, in calendar order; the undated group last."""
    return time_mart.select("year", "month", "total_revenue").orderBy(
        F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last()
    )


def top_stores(store_mart: DataFrame, k: int = 5) -> DataFrame:
    """Stores with the highest revenue."""
    return top_k(store_mart, k, [F.col("total_revenue").desc_nulls_last(), F.col("store_id")]).select(
        "store_name", "total_revenue"
    )


def top_suppliers(supplier_mart: DataFrame, k: int = 5) -> DataFrame:
    """Suppliers with the highest revenue."""
    return top_k(supplier_mart, k, [F.col("total_revenue").desc_nulls_last(), F.col("supplier_id")]).select(
        "supplier_name", "total_revenue"
    )


def best_rated_products(quality: DataFrame, k: int = 10) -> DataFrame:
    """Highest ratings first; NaN ranks below every number and NULL below NaN."""
    r = F.col("rating")
    return top_k(
        quality,
        k,
        [r.isNull().asc(), F.isnan(r).asc(), r.desc(), F.col("product_id")],
    ).select("product_name", "rating")


def most_reviewed_products(quality: DataFrame, k: int = 10) -> DataFrame:
    """Products with the most reviews."""
    return top_k(quality, k, [F.col("review_count").desc_nulls_last(), F.col("product_id")]).select(
        "product_name", "review_count"
    )


def worst_rated_products(quality: DataFrame, k: int = 10) -> DataFrame:
    """Lowest ratings first; NaN and then NULL come after every number, so unrated products never fill the list."""
    return top_k(quality, k, [F.col("rating").asc_nulls_last(), F.col("product_id")]).select(
        "product_name", "rating"
    )


def _by_country(mart: DataFrame, country: str, count_name: str, money: str) -> DataFrame:
    return mart.groupBy(country).agg(
        F.count(F.lit(1)).alias(count_name),
        sum_money(money).alias(money),
        F.sum("order_count").alias("order_count"),
    )


def customers_by_country(customer_mart: DataFrame) -> DataFrame:
    """Customers, their spending and their sales per customer country (NULL is a group)."""
    return _by_country(customer_mart, "country", "customer_count", "total_spent")


def stores_by_country(store_mart: DataFrame) -> DataFrame:
    """Stores, their revenue and their sales per store country."""
    return _by_country(store_mart, "store_country", "store_count", "total_revenue")


def suppliers_by_country(supplier_mart: DataFrame) -> DataFrame:
    """Suppliers, their revenue and their sales per supplier country."""
    return _by_country(supplier_mart, "supplier_country", "supplier_count", "total_revenue")


def adhoc_sql(spark: SparkSession, tables: dict[str, DataFrame], sql: str) -> DataFrame:
    """Runs a user's SQL text over the given tables, each registered as a view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
