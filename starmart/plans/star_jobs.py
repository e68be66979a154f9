"""Jobs that stage the landing table and build and store the star schema.

Every job takes ``(spark, data_dir)`` and returns a DataFrame.  Jobs that
build a star table store it in the warehouse of its data folder, replacing the earlier
content, and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import star
from starmart.operators.relational import row_counts
from starmart.plans.inputs import landing_records, staged_records
from starmart.plans.model import model_warehouse, store_star
from starmart.plans.parsed_lines_sql import ENTITY_KEY_SQL, PARSED_SALE_LINES_SQL


def stage_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line parsed and keyed: five hashed keys, three dates, three integers,
    two decimals and two doubles; no line is dropped."""
    return star.staged_view(staged_records(spark, data_dir))


def _store(spark: SparkSession, data_dir: str, df: DataFrame, name: str) -> DataFrame:
    warehouse = model_warehouse(spark, data_dir)
    warehouse.save(df, name)
    return warehouse.load(name)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores and returns the customer dimension: one row per hashed email."""
    return _store(spark, data_dir, star.dim_customer(staged_records(spark, data_dir)), "dim_customer")


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores and returns the seller dimension: one row per hashed seller email."""
    return _store(spark, data_dir, star.dim_seller(staged_records(spark, data_dir)), "dim_seller")


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores and returns the product dimension: one row per hashed five-part key."""
    return _store(spark, data_dir, star.dim_product(staged_records(spark, data_dir)), "dim_product")


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores and returns the store dimension: one row per hashed name and city."""
    return _store(spark, data_dir, star.dim_store(staged_records(spark, data_dir)), "dim_store")


def dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores and returns the supplier dimension: one row per hashed name and city."""
    return _store(spark, data_dir, star.dim_supplier(staged_records(spark, data_dir)), "dim_supplier")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores and returns the date dimension: one row per distinct parsed sale date."""
    return _store(spark, data_dir, star.dim_date(staged_records(spark, data_dir)), "dim_date")


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores and returns the sales fact: one row per landed line with a unique sale id."""
    return _store(spark, data_dir, star.fact_sales(staged_records(spark, data_dir)), "fact_sales")


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds and stores the six dimensions and the fact, and reports each table's row count."""
    stored = store_star(spark, landing_records(spark, data_dir), model_warehouse(spark, data_dir))
    return row_counts(stored)


# Reference SQL (DuckDB, over the landed tables by name) for the date
# dimension: every distinct parsed sale date with its key and calendar parts.
SALE_DATES_SQL = f"""
WITH {PARSED_SALE_LINES_SQL}
SELECT DISTINCT
    sale_day AS date,
    CAST(year(sale_day) * 10000 + month(sale_day) * 100 + day(sale_day) AS INTEGER) AS date_id,
    CAST(year(sale_day) AS INTEGER) AS year,
    CAST(quarter(sale_day) AS INTEGER) AS quarter,
    CAST(month(sale_day) AS INTEGER) AS month,
    CAST(day(sale_day) AS INTEGER) AS day
FROM parsed_lines
WHERE sale_day IS NOT NULL
"""

# Row counts of the seven star tables: one dimension row per distinct entity key.
STAR_TABLE_COUNTS_SQL = f"""
WITH {PARSED_SALE_LINES_SQL}
SELECT 'dim_customer' AS table_name, count(DISTINCT {ENTITY_KEY_SQL["customer"]}) AS row_count FROM parsed_lines
UNION ALL SELECT 'dim_seller', count(DISTINCT {ENTITY_KEY_SQL["seller"]}) FROM parsed_lines
UNION ALL SELECT 'dim_product', count(DISTINCT {ENTITY_KEY_SQL["product"]}) FROM parsed_lines
UNION ALL SELECT 'dim_store', count(DISTINCT {ENTITY_KEY_SQL["store"]}) FROM parsed_lines
UNION ALL SELECT 'dim_supplier', count(DISTINCT {ENTITY_KEY_SQL["supplier"]}) FROM parsed_lines
UNION ALL SELECT 'dim_date', count(DISTINCT sale_day) FROM parsed_lines
UNION ALL SELECT 'fact_sales', count(*) FROM parsed_lines
"""
