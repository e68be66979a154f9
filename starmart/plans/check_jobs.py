"""Jobs that check the model and the landed data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import checks, quality
from starmart.operators.marts import MART_KEYS
from starmart.functions.record import RECORD_COLUMNS
from starmart.plans.parsed_lines_sql import PARSED_SALE_LINES_SQL, date_sql, double_sql, integer_sql, money_sql
from starmart.plans.inputs import landing_files, landing_records, staged_records
from starmart.plans.model import model_warehouse, stored_marts, stored_star


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing, fact and dimension row counts side by side, flagging whether the fact kept every line."""
    return checks.reconcile_counts(landing_records(spark, data_dir), stored_star(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated or NULL primary-key values in the stored star tables and marts."""
    tables = {**stored_star(spark, data_dir), **stored_marts(spark, data_dir)}
    keys = {**checks.STAR_PRIMARY_KEYS, **MART_KEYS}
    return checks.check_primary_keys(tables, keys)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose non-NULL foreign keys have no dimension row."""
    return checks.check_foreign_keys(stored_star(spark, data_dir))


def duplicate_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines occurring more than once with identical record values."""
    return quality.duplicate_sale_lines(landing_records(spark, data_dir))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files landed more than once under the same name."""
    return quality.resent_files(landing_files(spark, data_dir), landing_records(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and revenue per arrival month and delay band."""
    return quality.late_arrivals(staged_records(spark, data_dir))


def parse_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per typed field, values present but unparseable, with the smallest failing text."""
    return quality.parse_failure_summary(landing_records(spark, data_dir))


def impossible_expiry_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose expiry date names a day that does not exist."""
    return quality.impossible_expiry_dates(landing_records(spark, data_dir))


def email_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails differing only in case or surrounding spaces, which became separate customers."""
    return quality.email_variant_groups(landing_records(spark, data_dir))


def hash_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed ids standing for more than one distinct natural key."""
    return quality.hash_key_collisions(landing_records(spark, data_dir))


def product_price_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose lines disagree on unit price."""
    return quality.product_price_conflicts(staged_records(spark, data_dir))


def reconcile_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landing's declared line count against its landed lines."""
    return quality.reconcile_file_counts(landing_files(spark, data_dir), landing_records(spark, data_dir))


def quarantine_unparseable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores lines whose sale date, quantity or total cannot be parsed in table
    ``quarantined_lines`` (raw text kept) and returns which fields failed.

    The star build goes on with those fields parsed as NULL.
    """
    warehouse = model_warehouse(spark, data_dir)
    warehouse.save(quality.quarantine_unparseable_rows(staged_records(spark, data_dir)), "quarantined_lines")
    return warehouse.load("quarantined_lines").select("source_file", "id", "received_at", "bad_columns")


def validate_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks each landing's header, storing invalid landings in table ``quarantined_landings``."""
    warehouse = model_warehouse(spark, data_dir)
    warehouse.save(quality.validate_file_headers(landing_files(spark, data_dir)), "header_checks")
    checked = warehouse.load("header_checks")
    warehouse.save(checked.where(~F.col("valid")), "quarantined_landings")
    return checked


# Reference SQL (DuckDB, over the landed tables by name) for the checks.

# Lines per arrival month and delay band, with their revenue.
LATE_ARRIVAL_BANDS_SQL = f"""
WITH {PARSED_SALE_LINES_SQL},
banded AS (
    SELECT
        CAST(year(received_at) AS INTEGER) AS arrival_year,
        CAST(month(received_at) AS INTEGER) AS arrival_month,
        CASE
            WHEN sale_day IS NULL THEN 'undated'
            WHEN CAST(received_at AS DATE) - sale_day < 0 THEN 'future'
            WHEN CAST(received_at AS DATE) - sale_day <= 7 THEN 'same_week'
            WHEN CAST(received_at AS DATE) - sale_day <= 30 THEN 'same_month'
            WHEN CAST(received_at AS DATE) - sale_day <= 365 THEN 'late'
            ELSE 'very_late'
        END AS band,
        total_price
    FROM parsed_lines
)
SELECT arrival_year, arrival_month, band, count(*) AS lines,
       CAST(sum(total_price) AS DECIMAL(18, 2)) AS revenue
FROM banded
GROUP BY ALL
"""

# Files landed more than once under one name, with all their landed lines.
RESENT_FILES_SQL = """
WITH landings AS (
    SELECT source_file, count(*) AS landings,
           min(received_at) AS first_received_at, max(received_at) AS last_received_at
    FROM landing_files
    GROUP BY source_file
    HAVING count(*) > 1
),
lines AS (
    SELECT source_file, count(*) AS landed_rows FROM sale_records GROUP BY source_file
)
SELECT l.source_file, l.landings, l.first_received_at, l.last_received_at,
       coalesce(n.landed_rows, 0) AS landed_rows
FROM landings AS l
LEFT JOIN lines AS n USING (source_file)
"""

# Each landing's declared line count against the lines that landed with it.
FILE_COUNT_RECONCILIATION_SQL = """
WITH lines AS (
    SELECT source_file, received_at, count(*) AS landed_rows
    FROM sale_records
    GROUP BY source_file, received_at
)
SELECT
    f.file_id,
    f.source_file,
    f.declared_rows,
    coalesce(n.landed_rows, 0) AS landed_rows,
    coalesce(n.landed_rows, 0) - f.declared_rows AS difference,
    coalesce(n.landed_rows, 0) - f.declared_rows = 0 AS matches
FROM landing_files AS f
LEFT JOIN lines AS n ON n.source_file = f.source_file AND n.received_at = f.received_at
"""

# Groups of landed lines equal in every record column (NULL equal to NULL),
# named by the copy that arrived first.
DUPLICATE_LINE_GROUPS_SQL = f"""
SELECT
    first(source_file ORDER BY received_at, source_file) AS source_file,
    id,
    count(*) AS copies,
    count(DISTINCT struct_pack(f := source_file, t := received_at)) AS landings
FROM sale_records
GROUP BY {", ".join(RECORD_COLUMNS)}
HAVING count(*) > 1
"""

# Landing, fact and dimension row counts: one dimension row per distinct hashed
# key, where a key is its non-NULL parts in order.
STAR_ROW_COUNTS_SQL = f"""
WITH {PARSED_SALE_LINES_SQL},
counts AS (
    SELECT 1 AS pos, 'landing' AS table_name, count(*) AS row_count FROM sale_records
    UNION ALL SELECT 2, 'fact_sales', count(*) FROM parsed_lines
    UNION ALL SELECT 3, 'dim_customer', count(DISTINCT customer_key) FROM parsed_lines
    UNION ALL SELECT 4, 'dim_seller', count(DISTINCT coalesce('email:' || seller_email, 'no email'))
        FROM parsed_lines
    UNION ALL SELECT 5, 'dim_product', count(DISTINCT list_filter(
        [product_name, product_brand, product_category, product_color, product_size], lambda x: x IS NOT NULL))
        FROM parsed_lines
    UNION ALL SELECT 6, 'dim_store', count(DISTINCT list_filter([store_name, store_city], lambda x: x IS NOT NULL))
        FROM parsed_lines
    UNION ALL SELECT 7, 'dim_supplier', count(DISTINCT list_filter([supplier_name, supplier_city], lambda x: x IS NOT NULL))
        FROM parsed_lines
    UNION ALL SELECT 8, 'dim_date', count(DISTINCT sale_day) FROM parsed_lines
)
SELECT
    table_name,
    row_count,
    (SELECT row_count FROM counts WHERE table_name = 'fact_sales')
        = (SELECT row_count FROM counts WHERE table_name = 'landing') AS fact_matches_landing
FROM counts
ORDER BY pos
"""

# Landed lines whose sale date, quantity or total is present but does not parse,
# naming the failing fields in that order.
UNPARSEABLE_LINES_SQL = f"""
SELECT source_file, id, received_at, bad_columns
FROM (
    SELECT
        source_file,
        id,
        received_at,
        list_filter([
            CASE WHEN sale_date IS NOT NULL AND {date_sql("sale_date")} IS NULL THEN 'sale_date' END,
            CASE WHEN sale_quantity IS NOT NULL AND {integer_sql("sale_quantity")} IS NULL THEN 'sale_quantity' END,
            CASE WHEN sale_total_price IS NOT NULL AND {money_sql("sale_total_price")} IS NULL
                 THEN 'sale_total_price' END
        ], lambda x: x IS NOT NULL) AS bad_columns
    FROM sale_records
)
WHERE len(bad_columns) > 0
"""

# Customer emails that differ only in case or surrounding white space.
EMAIL_VARIANTS_SQL = r"""
SELECT
    lower(regexp_replace(customer_email, '^\s+|\s+$', '', 'g')) AS normal_email,
    count(DISTINCT customer_email) AS variants,
    count(*) AS lines
FROM sale_records
WHERE customer_email IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT customer_email) > 1
"""

# Products whose expiry text has the M/d/yyyy form but names a day that does not exist.
IMPOSSIBLE_EXPIRY_DATES_SQL = """
SELECT product_name, product_brand, product_category, product_color, product_size,
       product_expiry_date, count(*) AS lines
FROM sale_records
WHERE regexp_full_match(product_expiry_date, '(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/[0-9]{4}')
  AND try_strptime(product_expiry_date, '%m/%d/%Y') IS NULL
GROUP BY ALL
"""

# Each landing's header against the 50 record columns: missing, unknown and
# repeated names, and whether it only reorders the expected columns.
_EXPECTED_COLUMNS_SQL = "[" + ", ".join(f"'{c}'" for c in RECORD_COLUMNS) + "]"
HEADER_CHECK_SQL = rf"""
WITH trimmed AS (
    SELECT file_id, source_file,
           list_transform(header, lambda h: regexp_replace(h, '^\s+|\s+$', '', 'g')) AS names,
           {_EXPECTED_COLUMNS_SQL} AS expected
    FROM landing_files
),
checked AS (
    SELECT
        file_id,
        source_file,
        names,
        expected,
        list_filter(expected, lambda e: NOT list_contains(names, e)) AS missing_columns,
        list_filter(
            names,
            lambda x, i: (x IS NULL OR NOT list_contains(expected, x))
                AND len(list_filter(names, lambda y, k: k < i AND y IS NOT DISTINCT FROM x)) = 0
        ) AS extra_columns,
        list_filter(
            names,
            lambda x, i: len(list_filter(names, lambda y, k: k < i AND y IS NOT DISTINCT FROM x)) = 0
                AND len(list_filter(names, lambda y: y IS NOT DISTINCT FROM x)) > 1
        ) AS repeated_columns
    FROM trimmed
)
SELECT
    file_id,
    source_file,
    missing_columns,
    extra_columns,
    repeated_columns,
    len(missing_columns) = 0 AND len(extra_columns) = 0 AND len(repeated_columns) = 0 AND names <> expected
        AS reordered,
    len(missing_columns) = 0 AND len(extra_columns) = 0 AND len(repeated_columns) = 0 AS valid
FROM checked
"""

# Per typed field: NULL texts, texts that fail to parse, distinct failing texts
# and the smallest failing text.
_TYPED_FIELDS = (
    ("sale_date", date_sql),
    ("product_release_date", date_sql),
    ("product_expiry_date", date_sql),
    ("sale_quantity", integer_sql),
    ("product_reviews", integer_sql),
    ("customer_age", integer_sql),
    ("sale_total_price", money_sql),
    ("product_price", money_sql),
    ("product_rating", double_sql),
    ("product_weight", double_sql),
)
PARSE_FAILURES_SQL = "\nUNION ALL\n".join(
    f"""SELECT
    '{field}' AS column_name,
    count(*) FILTER (WHERE {field} IS NULL) AS null_rows,
    count(*) FILTER (WHERE {field} IS NOT NULL AND {parse(field)} IS NULL) AS failed_rows,
    count(DISTINCT CASE WHEN {field} IS NOT NULL AND {parse(field)} IS NULL THEN {field} END) AS distinct_failures,
    min(CASE WHEN {field} IS NOT NULL AND {parse(field)} IS NULL THEN {field} END) AS example
FROM sale_records"""
    for field, parse in _TYPED_FIELDS
)
