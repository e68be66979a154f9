"""Column expressions: surrogate keys, parsing of landed text, calendar keys."""

from starmart.functions.parsing import (
    avg_money,
    date_key,
    full_name,
    hash_key,
    normal_text,
    null_default,
    parse_date,
    parse_decimal,
    parse_double,
    parse_failed,
    parse_int,
    sum_money,
    trim_space,
)
from starmart.functions.record import (
    CUSTOMER_KEY,
    ENTITY_KEYS,
    LANDING_COLUMNS,
    PRODUCT_KEY,
    RECORD_COLUMNS,
    SELLER_KEY,
    STORE_KEY,
    SUPPLIER_KEY,
    TYPED_FIELDS,
)

__all__ = [
    "CUSTOMER_KEY",
    "ENTITY_KEYS",
    "LANDING_COLUMNS",
    "PRODUCT_KEY",
    "RECORD_COLUMNS",
    "SELLER_KEY",
    "STORE_KEY",
    "SUPPLIER_KEY",
    "TYPED_FIELDS",
    "avg_money",
    "date_key",
    "full_name",
    "hash_key",
    "normal_text",
    "null_default",
    "parse_date",
    "parse_decimal",
    "parse_double",
    "parse_failed",
    "parse_int",
    "sum_money",
    "trim_space",
]
