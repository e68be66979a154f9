"""Report jobs over the marts: top-k lists, the monthly trend and by-country summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import reports
from starmart.operators.marts import build_marts
from starmart.plans.inputs import landing_records, mart_frames, star_frames
from starmart.plans.parsed_lines_sql import PARSED_SALE_LINES_SQL


def top_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue, by name and revenue."""
    return reports.top_products(mart_frames(spark, data_dir)["product_sales_mart"], k)


def top_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers who spent most, by full name and total spent."""
    return reports.top_customers(mart_frames(spark, data_dir)["customer_sales_mart"], k)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue for every month with sales, in calendar order."""
    return reports.monthly_trend(mart_frames(spark, data_dir)["time_sales_mart"])


def top_stores(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` stores with the highest revenue."""
    return reports.top_stores(mart_frames(spark, data_dir)["store_sales_mart"], k)


def top_suppliers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` suppliers with the highest revenue."""
    return reports.top_suppliers(mart_frames(spark, data_dir)["supplier_sales_mart"], k)


def best_rated_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-rated products from the quality mart."""
    return reports.best_rated_products(mart_frames(spark, data_dir)["quality_mart"], k)


def most_reviewed_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the most reviews."""
    return reports.most_reviewed_products(mart_frames(spark, data_dir)["quality_mart"], k)


def worst_rated_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` lowest-rated products; unrated products never fill the list."""
    return reports.worst_rated_products(mart_frames(spark, data_dir)["quality_mart"], k)


def customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, their spending and their sales per customer country."""
    return reports.customers_by_country(mart_frames(spark, data_dir)["customer_sales_mart"])


def stores_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores, their revenue and their sales per store country."""
    return reports.stores_by_country(mart_frames(spark, data_dir)["store_sales_mart"])


def suppliers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers, their revenue and their sales per supplier country."""
    return reports.suppliers_by_country(mart_frames(spark, data_dir)["supplier_sales_mart"])


# A sample ad hoc question: revenue and distinct customers per store country,
# joining the fact to the store dimension by name.
SAMPLE_ADHOC_SQL = """
SELECT s.country AS store_country,
       COUNT(*) AS sales,
       COUNT(DISTINCT f.customer_id) AS customers,
       CAST(SUM(f.total_price) AS DECIMAL(18,2)) AS revenue
FROM fact_sales f
LEFT JOIN dim_store s ON f.store_id = s.store_id
GROUP BY s.country
"""


def adhoc_sql(spark: SparkSession, data_dir: str, sql: str = SAMPLE_ADHOC_SQL) -> DataFrame:
    """Runs SQL text over the landing, star and mart tables, each visible by its name."""
    star = star_frames(spark, data_dir)
    tables = {"landing": landing_records(spark, data_dir), **star, **build_marts(star)}
    return reports.adhoc_sql(spark, tables, sql)


# Reference SQL (DuckDB) for the monthly trend: revenue per sale month in
# calendar order, the undated group last.
MONTHLY_REVENUE_TREND_SQL = f"""
WITH {PARSED_SALE_LINES_SQL}
SELECT
    CAST(year(sale_day) AS INTEGER) AS year,
    CAST(month(sale_day) AS INTEGER) AS month,
    CAST(sum(total_price) AS DECIMAL(18, 2)) AS total_revenue
FROM parsed_lines
GROUP BY ALL
ORDER BY year NULLS LAST, month NULLS LAST
"""


def _top_revenue_sql(name: str, key_parts: tuple[str, ...], k: int) -> str:
    key = ", ".join(key_parts)
    return f"""
WITH {PARSED_SALE_LINES_SQL},
per_key AS (
    SELECT list_filter([{key}], lambda x: x IS NOT NULL) AS natural_key,
           min({name}) AS {name},
           CAST(sum(total_price) AS DECIMAL(18, 2)) AS total_revenue
    FROM parsed_lines
    GROUP BY natural_key
)
SELECT {name}, total_revenue
FROM per_key
ORDER BY total_revenue DESC NULLS LAST
LIMIT {k}
"""


# Reference SQL (DuckDB) for the top-k revenue reports: entities are their
# natural keys (non-NULL parts in order), as the hashed ids are.
TOP_PRODUCTS_SQL = _top_revenue_sql(
    "product_name", ("product_name", "product_brand", "product_category", "product_color", "product_size"), 10
)
TOP_STORES_SQL = _top_revenue_sql("store_name", ("store_name", "store_city"), 5)
TOP_SUPPLIERS_SQL = _top_revenue_sql("supplier_name", ("supplier_name", "supplier_city"), 5)
