"""Jobs that build, check and store the reporting marts.

A declared mart is stored in the session catalog (one database per data
folder) as a Parquet table with its declared column types, ordered by its
key.  Loading a mart empties the table and fills it in one
``INSERT OVERWRITE``; the table is never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import checks, marts
from starmart.operators.relational import row_counts
from starmart.plans.inputs import staged_records, star_frames
from starmart.plans.model import mart_database, model_warehouse, stored_star, store_marts
from starmart.plans.parsed_lines_sql import ENTITY_KEY_SQL, PARSED_SALE_LINES_SQL, mean_money_sql
from starmart.sources.catalog import create_mart_tables, truncate_reload


def reload_mart_frame(spark: SparkSession, data_dir: str, name: str, rows: DataFrame) -> DataFrame:
    """Empties declared mart ``name`` of ``data_dir``'s model and loads ``rows``; returns the stored table."""
    database = mart_database(data_dir)
    create_mart_tables(spark, model_warehouse(spark, data_dir), {name: marts.MART_SCHEMAS[name]}, database)
    return truncate_reload(
        spark, rows, f"`{database}`.`{name}`", marts.MART_SCHEMAS[name], marts.MART_KEYS[name]
    )


def _mart_job(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    built = marts.build_marts(star_frames(spark, data_dir))[name]
    return reload_mart_frame(spark, data_dir, name, built)


def product_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: units sold, revenue and sale count, with the dimension's name,
    category, rating and review count; stored ordered by product_id."""
    return _mart_job(spark, data_dir, "product_sales_mart")


def customer_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: total spent, sale count and mean check, with full name and
    country; stored ordered by customer_id."""
    return _mart_job(spark, data_dir, "customer_sales_mart")


def time_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar year and month with sales: revenue, sale count and mean sale
    amount; stored ordered by year and month."""
    return _mart_job(spark, data_dir, "time_sales_mart")


def store_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: revenue, sale count and mean check, with name, city and country."""
    return _mart_job(spark, data_dir, "store_sales_mart")


def supplier_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier: revenue, mean catalogue price of the products sold and sale count."""
    return _mart_job(spark, data_dir, "supplier_sales_mart")


def quality_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: the dimension's rating and review count beside units sold and revenue."""
    return _mart_job(spark, data_dir, "quality_mart")


def reload_mart(spark: SparkSession, data_dir: str, name: str = "product_sales_mart") -> DataFrame:
    """Rebuilds one mart and replaces its stored rows; reloading twice equals reloading once."""
    return _mart_job(spark, data_dir, name)


def seller_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: revenue, sale count and mean check, with name, email and country."""
    star = star_frames(spark, data_dir)
    return marts.seller_sales_mart(star["fact_sales"], star["dim_seller"])


def null_safe_product_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product mart keyed by the five key parts with NULL as a value, so NULL
    positions keep products apart."""
    return marts.null_safe_product_sales_mart(staged_records(spark, data_dir))


def check_mart_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs in mart columns declared non-nullable, per table and column, before any load."""
    return checks.check_mart_not_null(marts.build_marts(star_frames(spark, data_dir)), marts.MART_SCHEMAS)


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the six marts from the stored star schema, loads them and reports row counts.

    Undated sales form a (NULL, NULL) month by definition, so this job loads
    with ``allow_nulls`` and keeps the violation report beside the marts.
    """
    stored = store_marts(
        spark,
        stored_star(spark, data_dir),
        model_warehouse(spark, data_dir),
        mart_database(data_dir),
        allow_nulls=True,
    )
    return row_counts(stored)


# Reference SQL (DuckDB, over the landed tables by name) for the monthly mart:
# revenue, sales and the exact money mean per sale year and month, undated lines
# forming one group.
MONTHLY_SALES_SQL = f"""
WITH {PARSED_SALE_LINES_SQL}
SELECT
    CAST(year(sale_day) AS INTEGER) AS year,
    CAST(month(sale_day) AS INTEGER) AS month,
    CAST(sum(total_price) AS DECIMAL(18, 2)) AS total_revenue,
    count(*) AS order_count,
    {mean_money_sql("sum(total_price)", "count(total_price)")} AS avg_order_size
FROM parsed_lines
GROUP BY ALL
"""

# Row counts of the six marts: one row per entity key in the fact, and one per
# sale year and month with the undated lines as one more group.
MART_ROW_COUNTS_SQL = f"""
WITH {PARSED_SALE_LINES_SQL}
SELECT 'product_sales_mart' AS table_name, count(DISTINCT {ENTITY_KEY_SQL["product"]}) AS row_count
FROM parsed_lines
UNION ALL SELECT 'customer_sales_mart', count(DISTINCT {ENTITY_KEY_SQL["customer"]}) FROM parsed_lines
UNION ALL SELECT 'time_sales_mart', count(DISTINCT struct_pack(y := year(sale_day), m := month(sale_day)))
    FROM parsed_lines
UNION ALL SELECT 'store_sales_mart', count(DISTINCT {ENTITY_KEY_SQL["store"]}) FROM parsed_lines
UNION ALL SELECT 'supplier_sales_mart', count(DISTINCT {ENTITY_KEY_SQL["supplier"]}) FROM parsed_lines
UNION ALL SELECT 'quality_mart', count(DISTINCT {ENTITY_KEY_SQL["product"]}) FROM parsed_lines
"""
