"""Refresh jobs: landing, full refresh, resuming a stopped refresh, incremental loads.

A full refresh replaces the landing table, then the star schema, then the
marts; each stage reads what the previous one stored.  The incremental jobs
keep their own landing table, star and logs in a sub-folder of the data
folder's warehouse, so they can run beside full refreshes of the same data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import landing as landing_ops
from starmart.operators import star
from starmart.operators.relational import row_counts
from starmart.plans.incremental import IncrementalLoader, IncrementalStar
from starmart.plans.inputs import landing_files, landing_records, refresh_log
from starmart.plans.mart_jobs import MART_ROW_COUNTS_SQL
from starmart.plans.model import mart_database, model_warehouse, store_marts, store_star
from starmart.plans.star_jobs import STAR_TABLE_COUNTS_SQL
from starmart.plans.stored_marts import StoredMarts
from starmart.sources.tables import Warehouse

LANDING_TABLE = "landing"


def land(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replaces the landing table with ``records`` as unchanged text; returns the stored table."""
    warehouse.save(landing_ops.landing_rows(records), LANDING_TABLE)
    return warehouse.load(LANDING_TABLE)


def load_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands every landed line into the text-only landing table, replacing its content,
    and reports the stored row count."""
    stored = land(landing_records(spark, data_dir), model_warehouse(spark, data_dir))
    return row_counts({LANDING_TABLE: stored})


def refresh(spark: SparkSession, records: DataFrame, warehouse: Warehouse, database: str) -> DataFrame:
    """Landing, star build and mart build in order, each reading the previous stage's stored tables.

    An exception in a stage propagates before the next stage starts, so later
    targets keep their earlier content.  Every write replaces its target, so
    a rerun leaves one copy of each table.  Returns the 14 stored row counts.
    """
    landing = land(records, warehouse)
    star_tables = store_star(spark, landing, warehouse)
    marts = store_marts(spark, star_tables, warehouse, database, allow_nulls=True)
    return row_counts({LANDING_TABLE: landing, **star_tables, **marts})


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs landing, star build and mart build over the landed lines and reports every table's row count."""
    return refresh(spark, landing_records(spark, data_dir), model_warehouse(spark, data_dir), mart_database(data_dir))


def _loader(spark: SparkSession, data_dir: str, name: str) -> IncrementalLoader:
    """The incremental loader kept under ``name``, taking over the data folder's refresh log on first use."""
    loader = IncrementalLoader(model_warehouse(spark, data_dir).child(name))
    if not loader.has_log():
        loader.adopt(landing_records(spark, data_dir), landing_files(spark, data_dir), refresh_log(spark, data_dir))
    return loader


def resume_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists the landings a stopped refresh left unloaded, loads them and rebuilds star and marts.

    Returns the landings that were pending: ``file_id``, ``source_file``, ``received_at``.
    """
    loader = _loader(spark, data_dir, "resume")
    loaded = loader.load_pending(landing_records(spark, data_dir), landing_files(spark, data_dir))
    warehouse = loader.warehouse
    star_tables = store_star(spark, loader.landing(), warehouse)
    store_marts(spark, star_tables, warehouse, mart_database(data_dir) + "_resume", allow_nulls=True)
    return loaded.select("file_id", "source_file", "received_at")


def pending_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landings the refresh log does not mark as loaded, without loading them."""
    return landing_ops.pending_landings(landing_files(spark, data_dir), refresh_log(spark, data_dir))


def incremental_load_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends the lines of landings not yet loaded to the landing table, logging each load.

    Returns one row per landing loaded by this run: ``file_id``,
    ``source_file``, ``rows_loaded``; a second run returns no rows.
    """
    loader = _loader(spark, data_dir, "incremental")
    loaded = loader.load_pending(landing_records(spark, data_dir), landing_files(spark, data_dir))
    return loaded.select("file_id", "source_file", "rows_loaded")


def _loaded_star(spark: SparkSession, data_dir: str, name: str) -> IncrementalStar:
    """The star kept under ``name``; at first it covers the landings that the refresh log marks loaded."""
    stars = IncrementalStar(model_warehouse(spark, data_dir).child(name))
    if not stars.has_log():
        loaded = landing_ops.loaded_landings(landing_files(spark, data_dir), refresh_log(spark, data_dir))
        stars.adopt(landing_ops.lines_of(landing_records(spark, data_dir), loaded), loaded)
    return stars


def incremental_star_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extends the stored star with the lines of pending landings: unseen dimension members
    and new fact rows only.  Returns rows added per star table; a rerun adds none."""
    stars = _loaded_star(spark, data_dir, "star_update")
    return stars.apply(landing_records(spark, data_dir), pending_landings(spark, data_dir))


def incremental_mart_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brings the six stored marts up to date with the lines of pending landings.

    One row per mart: ``table_name``, rows added, rows updated and rows held
    afterwards.  A repeated run changes nothing and reports the same rows.
    """
    stars = _loaded_star(spark, data_dir, "mart_update")
    marts = StoredMarts(stars)
    marts.catch_up()
    pending = stars.not_applied(pending_landings(spark, data_dir))
    if not pending.isEmpty():
        stars.apply(landing_records(spark, data_dir), pending)
        marts.catch_up()
    return marts.last_report()


def fact_by_month(fact: DataFrame) -> DataFrame:
    """The fact with ``year`` and ``month`` of its sale date (NULL for undated rows)."""
    return fact.withColumns({"year": F.year("sale_date"), "month": F.month("sale_date")})


def write_fact_partitioned(fact: DataFrame, warehouse: Warehouse, name: str = "fact_sales_by_month") -> DataFrame:
    """Stores the fact partitioned by sale year and month, replacing only the partitions present.

    Rows are clustered by (year, month) before the write, so each task writes
    few partition folders; adaptive execution gives a large month to several
    tasks and joins small ones.  Undated rows go
    to the ``__HIVE_DEFAULT_PARTITION__`` folder of their own.
    """
    rows = fact_by_month(fact).hint("rebalance", "year", "month")
    warehouse.save(rows, name, partition_by=("year", "month"))
    return warehouse.load(name)


def partition_summary(stored: DataFrame) -> DataFrame:
    """Rows and exact revenue per stored (year, month) partition."""
    return stored.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("total_price").cast("decimal(18,2)").alias("revenue")
    ).select(F.col("year").cast("int"), F.col("month").cast("int"), "rows", "revenue")


def partitioned_fact_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the sales fact partitioned by sale year and month and summarises each partition."""
    fact = star.fact_sales(star.stage_sales(landing_records(spark, data_dir)))
    return partition_summary(write_fact_partitioned(fact, model_warehouse(spark, data_dir)))


# Reference SQL (DuckDB) for the landing load: every landed line lands once.
LANDED_LINE_COUNT_SQL = """
SELECT 'landing' AS table_name, count(*) AS row_count FROM sale_records
"""

# Row counts of a full refresh: the landing, the seven star tables and the six marts.
REFRESH_ROW_COUNTS_SQL = f"""
{LANDED_LINE_COUNT_SQL}
UNION ALL
SELECT * FROM ({STAR_TABLE_COUNTS_SQL})
UNION ALL
SELECT * FROM ({MART_ROW_COUNTS_SQL})
"""

# Landings that no succeeded load event covers: an event counts for the landing
# of its file received at or before it and before that file's next landing.
PENDING_LANDINGS_SQL = r"""
WITH landings AS (
    SELECT file_id, source_file, received_at,
           lead(received_at) OVER (PARTITION BY source_file ORDER BY received_at) AS next_received_at
    FROM landing_files
),
loads AS (
    SELECT source_file, logged_at
    FROM refresh_log
    WHERE lower(regexp_replace(stage, '^\s+|\s+$', '', 'g')) = 'load_raw'
      AND lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'succeeded'
)
SELECT l.file_id, l.source_file, l.received_at
FROM landings AS l
WHERE NOT EXISTS (
    SELECT 1 FROM loads AS g
    WHERE g.source_file = l.source_file
      AND g.logged_at >= l.received_at
      AND (l.next_received_at IS NULL OR g.logged_at < l.next_received_at)
)
"""

# The pending landings with the lines that belong to each.
PENDING_LANDING_LINES_SQL = f"""
WITH pending AS ({PENDING_LANDINGS_SQL}),
lines AS (
    SELECT source_file, received_at, count(*) AS rows_loaded
    FROM sale_records
    GROUP BY source_file, received_at
)
SELECT p.file_id, p.source_file, coalesce(n.rows_loaded, 0) AS rows_loaded
FROM pending AS p
LEFT JOIN lines AS n ON n.source_file = p.source_file AND n.received_at = p.received_at
"""
