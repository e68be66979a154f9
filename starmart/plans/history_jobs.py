"""Jobs over changes: the corrections merge and dimension histories.

Results are stored in the data folder's warehouse and the stored tables are
returned, so later loads read them back instead of recomputing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import corrections, price_history
from starmart.operators.landing import lines_of, loaded_landings, pending_landings
from starmart.operators.relational import union_all
from starmart.plans.inputs import landing_files, landing_records, refresh_log, sale_corrections, staged_records
from starmart.plans.model import model_warehouse
from starmart.plans.parsed_lines_sql import date_sql, integer_sql, money_sql
from starmart.plans.stored_history import CUSTOMER, PRODUCT, HistoryEntity, StoredHistory
from starmart.sources.corrected_sales import CorrectedSales


def apply_sale_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the corrections into the stored sales, which first take up any landing they lack.

    Stores the corrections that name no landed line as ``unmatched_corrections``
    and returns the sales as they stand.  A rerun changes nothing.
    """
    records, feed = landing_records(spark, data_dir), sale_corrections(spark, data_dir)
    warehouse = model_warehouse(spark, data_dir)
    warehouse.save(corrections.unmatched_corrections(records, feed), "unmatched_corrections")
    sales = CorrectedSales(warehouse)
    sales.add(records)
    sales.apply(feed)
    return sales.read()


def _up_to_date_history(spark: SparkSession, data_dir: str, entity: HistoryEntity) -> DataFrame:
    history = StoredHistory(model_warehouse(spark, data_dir), entity)
    history.add(landing_records(spark, data_dir))
    return history.versions()


def customer_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored customer history, a version per run of unchanged descriptive attributes,
    extended by the landings it does not hold yet."""
    return _up_to_date_history(spark, data_dir, CUSTOMER)


def product_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored product history, a version per run of unchanged price, rating and reviews,
    extended by the landings it does not hold yet."""
    return _up_to_date_history(spark, data_dir, PRODUCT)


def sale_price_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale with the catalogue price valid on its date, from the product's stored price history."""
    versions = _up_to_date_history(spark, data_dir, PRODUCT)
    return price_history.sale_price_against_history(staged_records(spark, data_dir), versions)


def incremental_history_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extends the stored histories of the loaded landings by the pending ones.

    One row per customer or product with a pending line: ``entity``, ``id``, its
    versions before and after, and since when its current version holds.  A
    repeated run changes nothing and reports the same rows.
    """
    records, files = landing_records(spark, data_dir), landing_files(spark, data_dir)
    log = refresh_log(spark, data_dir)
    warehouse = model_warehouse(spark, data_dir).child("history_update")
    reports = []
    for entity in (CUSTOMER, PRODUCT):
        history = StoredHistory(warehouse, entity)
        if not history.exists():
            history.add(lines_of(records, loaded_landings(files, log)))
        history.add(lines_of(records, pending_landings(files, log)), known=records)
        reports.append(history.last_report())
    return union_all(reports)


# Reference SQL (DuckDB, over the landed tables by name) for the corrections
# merge: the latest valid correction per line deletes it or replaces its
# non-NULL texts, and the resulting texts are parsed.
CORRECTED_SALES_SQL = f"""
WITH latest AS (
    SELECT source_file, id, lower(regexp_replace(action, '^\\s+|\\s+$', '', 'g')) AS action,
           sale_date, sale_quantity, sale_total_price
    FROM sale_corrections
    WHERE lower(regexp_replace(action, '^\\s+|\\s+$', '', 'g')) IN ('update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY source_file, id ORDER BY corrected_at DESC, correction_id DESC) = 1
),
merged AS (
    SELECT
        r.source_file,
        r.id,
        r.received_at,
        CASE WHEN c.action = 'update' THEN coalesce(c.sale_date, r.sale_date) ELSE r.sale_date END AS date_text,
        CASE WHEN c.action = 'update' THEN coalesce(c.sale_quantity, r.sale_quantity)
             ELSE r.sale_quantity END AS quantity_text,
        CASE WHEN c.action = 'update' THEN coalesce(c.sale_total_price, r.sale_total_price)
             ELSE r.sale_total_price END AS total_text,
        coalesce(c.action = 'update', false) AS corrected
    FROM sale_records AS r
    LEFT JOIN latest AS c ON c.source_file = r.source_file AND c.id = r.id
    WHERE c.action IS DISTINCT FROM 'delete'
)
SELECT
    source_file,
    id,
    received_at,
    {date_sql("date_text")} AS sale_date,
    {integer_sql("quantity_text")} AS quantity,
    {money_sql("total_text")} AS total_price,
    corrected
FROM merged
"""
