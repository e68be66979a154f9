"""The stored model of one data folder: its warehouse, star tables and marts.

Jobs that read "the stored star schema" or "the stored marts" use these
helpers: tables stored earlier in the same warehouse are read back, and
missing ones are built from the landed tables and stored first.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import checks, marts, star
from starmart.sources.catalog import create_mart_tables, truncate_reload
from starmart.sources.tables import Warehouse, read_table, source_tag

log = logging.getLogger(__name__)

STAR_TABLES = (
    "dim_customer",
    "dim_seller",
    "dim_product",
    "dim_store",
    "dim_supplier",
    "dim_date",
    "fact_sales",
)

MART_TABLES = tuple(marts.MART_SCHEMAS)


def model_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Warehouse holding the model built from ``data_dir``."""
    return Warehouse.for_source(spark, data_dir)


def mart_database(data_dir: str) -> str:
    """Catalog database holding the declared marts built from ``data_dir``."""
    return f"starmart_{source_tag(data_dir)}"


def store_star(spark: SparkSession, landing: DataFrame, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Parses the landing table once and stores the six dimensions, then the fact.

    The staged lines are written to the warehouse first, with the columns that
    the star tables take, so the seven writes
    read parsed rows instead of re-parsing the landing table seven times, and
    a lost executor recomputes from that table rather than from the landed
    text.
    """
    warehouse.save(star.stage_sales(landing).select(*star.star_columns()), "staged_sales")
    staged = warehouse.load("staged_sales")
    for name, df in star.build_star(staged).items():
        warehouse.save(df, name)
    return {name: warehouse.load(name) for name in STAR_TABLES}


def stage_marts(star_tables: dict[str, DataFrame], warehouse: Warehouse) -> dict[str, DataFrame]:
    """Computes each mart once, into tables of their own beside the declared ones.

    The NOT NULL check and the load both read these rows.  The quality mart is
    a projection of the stored product mart.
    """
    staged = {}
    for name, rows in marts.build_marts(star_tables).items():
        if name != "quality_mart":
            warehouse.save(rows, f"built_marts/{name}")
            staged[name] = warehouse.load(f"built_marts/{name}")
    staged["quality_mart"] = marts.quality_mart_from_product_mart(staged["product_sales_mart"])
    return staged


def store_marts(
    spark: SparkSession,
    star_tables: dict[str, DataFrame],
    warehouse: Warehouse,
    database: str,
    *,
    allow_nulls: bool = False,
) -> dict[str, DataFrame]:
    """Builds the six marts, checks them and loads each into its declared table.

    The NOT NULL check runs before any table is touched.  By default a
    violation stops the load with ``MartNullError``; with ``allow_nulls`` the
    violations are kept as table ``mart_null_violations`` and the marts are
    loaded as built, so their totals still reconcile with the fact.
    """
    built = stage_marts(star_tables, warehouse)
    warehouse.save(checks.check_mart_not_null(built, marts.MART_SCHEMAS), "mart_null_violations")
    if not warehouse.load("mart_null_violations").isEmpty():
        if not allow_nulls:
            raise checks.MartNullError("marts hold NULLs in non-nullable columns; see table mart_null_violations")
        log.warning("loading marts with NULLs in non-nullable columns; see mart_null_violations")
    create_mart_tables(spark, warehouse, marts.MART_SCHEMAS, database)
    return {
        name: truncate_reload(
            spark, rows, f"`{database}`.`{name}`", marts.MART_SCHEMAS[name], marts.MART_KEYS[name]
        )
        for name, rows in built.items()
    }


def stored_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The stored star tables of ``data_dir``, building and storing them if any is missing."""
    warehouse = model_warehouse(spark, data_dir)
    if all(warehouse.exists(name) for name in STAR_TABLES):
        return {name: warehouse.load(name) for name in STAR_TABLES}
    return store_star(spark, read_table(spark, data_dir, "sale_records"), warehouse)


def stored_marts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The stored marts of ``data_dir``, building and loading them if any is missing."""
    database = mart_database(data_dir)
    if all(spark.catalog.tableExists(f"{database}.{name}") for name in MART_TABLES):
        return {name: spark.table(f"`{database}`.`{name}`") for name in MART_TABLES}
    return store_marts(
        spark, stored_star(spark, data_dir), model_warehouse(spark, data_dir), database, allow_nulls=True
    )
