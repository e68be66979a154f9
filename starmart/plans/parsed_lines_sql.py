"""Landed sale lines parsed in plain SQL, for the reference SQL that checks the jobs.

The helpers return DuckDB expressions that parse text with the same rules as
``starmart.functions.parsing``: ``M/d/yyyy`` dates with impossible days NULL;
trimmed plain or exponent money rounded half away from zero to cents; trimmed
integers with a fraction truncated toward zero.

``PARSED_SALE_LINES_SQL`` is a common-table expression named ``parsed_lines``
over a ``sale_records`` table.  It keeps every landing column and adds the
parsed ``sale_day``, ``total_price`` and ``quantity``, and ``customer_key``,
which stands for the hashed customer id: one value per email, and one shared
value for a NULL email.  Each reference query starts with ``WITH`` followed by
this expression.
"""

from __future__ import annotations


def _trimmed(text: str) -> str:
    return rf"regexp_replace({text}, '^\s+|\s+$', '', 'g')"


def date_sql(text: str) -> str:
    """``M/d/yyyy`` text to a date; other shapes and impossible days give NULL."""
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')"
        f" THEN CAST(try_strptime({text}, '%m/%d/%Y') AS DATE) END"
    )


def money_sql(text: str) -> str:
    """Trimmed plain or exponent number text to ``DECIMAL(18, 2)``, else NULL."""
    trimmed = _trimmed(text)
    return (
        f"CASE WHEN regexp_full_match({trimmed}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
        f" THEN TRY_CAST({trimmed} AS DECIMAL(18, 2)) END"
    )


def integer_sql(text: str) -> str:
    """Trimmed integer text (a fraction truncated, '.' being 0) to an INTEGER, else NULL."""
    trimmed = _trimmed(text)
    sign = f"regexp_extract({trimmed}, '^([+-]?)', 1)"
    digits = f"coalesce(nullif(regexp_extract({trimmed}, '^[+-]?([0-9]*)', 1), ''), '0')"
    return (
        f"CASE WHEN regexp_full_match({trimmed}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]*)')"
        f" THEN TRY_CAST({sign} || {digits} AS INTEGER) END"
    )


def double_sql(text: str) -> str:
    """Trimmed number text (with an optional d/f suffix), NaN or infinity to a DOUBLE, else NULL.

    Hexadecimal floating-point text, which Spark's cast also reads, is not
    covered.
    """
    trimmed = _trimmed(text)
    return (
        f"CASE WHEN regexp_full_match({trimmed}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?')"
        f" THEN TRY_CAST(regexp_replace({trimmed}, '[dDfF]$', '') AS DOUBLE)"
        f" WHEN regexp_full_match(lower({trimmed}), '[+-]?(nan|inf|infinity)')"
        f" THEN TRY_CAST(lower({trimmed}) AS DOUBLE) END"
    )


PARSED_SALE_LINES_SQL = f"""
parsed_lines AS (
    SELECT
        r.*,
        {date_sql("r.sale_date")} AS sale_day,
        {money_sql("r.sale_total_price")} AS total_price,
        {integer_sql("r.sale_quantity")} AS quantity,
        coalesce('email:' || r.customer_email, 'no email') AS customer_key
    FROM sale_records AS r
)
"""

# Natural keys standing for the hashed entity ids: an email (one shared value
# for NULL), or the non-NULL key parts in order, as the chained hash skips NULLs.
ENTITY_KEY_SQL = {
    "customer": "customer_key",
    "seller": "coalesce('email:' || seller_email, 'no email')",
    "product": (
        "list_filter([product_name, product_brand, product_category, product_color, product_size],"
        " lambda x: x IS NOT NULL)"
    ),
    "store": "list_filter([store_name, store_city], lambda x: x IS NOT NULL)",
    "supplier": "list_filter([supplier_name, supplier_city], lambda x: x IS NOT NULL)",
}


def mean_money_sql(total: str, count: str) -> str:
    """SQL for the exact mean of money: ``total`` (a decimal sum) over ``count`` amounts.

    Rounds half away from zero to 6 decimals and then to cents, as the money
    mean of the jobs does, working on whole cents so no double is involved.
    """
    cents = f"CAST({total} * 100 AS HUGEINT)"
    micros = f"(sign({cents}) * ((abs({cents}) * 20000 + {count}) // (2 * {count})))"
    rounded = f"sign({micros}) * ((abs({micros}) * 2 + 10000) // 20000)"
    return f"CASE WHEN {count} > 0 THEN CAST({rounded} * 0.01 AS DECIMAL(18, 2)) END"
