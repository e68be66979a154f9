"""Staging and the star schema: five entity dimensions, a date dimension and the sales fact.

All builders are ``DataFrame -> DataFrame`` and lazy.  Surrogate keys are
hashes of natural attributes, so the fact computes its foreign keys from its
own line with no lookup join and no shuffle; only the dimensions shuffle, once
each, on their key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.parsing import (
    date_key,
    hash_key,
    parse_date,
    parse_decimal,
    parse_double,
    parse_int,
)
from starmart.functions.record import (
    CUSTOMER_KEY,
    PRODUCT_KEY,
    SELLER_KEY,
    STORE_KEY,
    SUPPLIER_KEY,
)
from starmart.operators.relational import dedup_by_key, project_rename

# Name under which staging keeps the landed sale-date text, since the parsed
# date takes the name ``sale_date``.
SALE_DATE_TEXT = "sale_date_text"

# Columns of the staged view that the staging query returns, in order.
STAGED_COLUMNS: tuple[str, ...] = (
    "source_file",
    "id",
    "received_at",
    "customer_id",
    "seller_id",
    "product_id",
    "store_id",
    "supplier_id",
    "sale_date",
    "release_date",
    "expiry_date",
    "quantity",
    "reviews",
    "age",
    "total_price",
    "unit_price",
    "rating",
    "weight",
)


def key_columns(null_safe: bool = False) -> dict[str, Column]:
    """The five hashed entity keys of a landed line."""
    return {
        "customer_id": hash_key(*CUSTOMER_KEY, null_safe=null_safe),
        "seller_id": hash_key(*SELLER_KEY, null_safe=null_safe),
        "product_id": hash_key(*PRODUCT_KEY, null_safe=null_safe),
        "store_id": hash_key(*STORE_KEY, null_safe=null_safe),
        "supplier_id": hash_key(*SUPPLIER_KEY, null_safe=null_safe),
    }


def typed_columns(prefix: str = "") -> dict[str, Column]:
    """The ten parsed values of a landed line, from its text columns."""

    def c(name: str) -> Column:
        return F.col(prefix + name)

    return {
        "sale_date": parse_date(c("sale_date")),
        "release_date": parse_date(c("product_release_date")),
        "expiry_date": parse_date(c("product_expiry_date")),
        "quantity": parse_int(c("sale_quantity")),
        "reviews": parse_int(c("product_reviews")),
        "age": parse_int(c("customer_age")),
        "total_price": parse_decimal(c("sale_total_price")),
        "unit_price": parse_decimal(c("product_price")),
        "rating": parse_double(c("product_rating")),
        "weight": parse_double(c("product_weight")),
    }


def stage_sales(landing: DataFrame, null_safe: bool = False) -> DataFrame:
    """Parses and keys every landed line, dropping none.

    Keeps every landing column (the sale-date text as ``sale_date_text``) and
    adds five hashed keys and ten typed values in one projection.
    """
    derived = {**key_columns(null_safe), **typed_columns()}
    kept = [
        F.col(c).alias(SALE_DATE_TEXT) if c == "sale_date" else F.col(c)
        for c in landing.columns
        if c not in derived or c == "sale_date"
    ]
    return landing.select(*kept, *[expr.alias(name) for name, expr in derived.items()])


def staged_view(staged: DataFrame) -> DataFrame:
    """The staged columns a reader of the staging step sees, in order."""
    return staged.select(*STAGED_COLUMNS)


@dataclass(frozen=True)
class DimensionSpec:
    """An entity dimension: its table, key column and attributes taken from one line."""

    table: str
    key: str
    attributes: tuple[tuple[str, str], ...]  # (output column, staged column)

    def build(self, staged: DataFrame) -> DataFrame:
        """One row per key; every attribute comes from one and the same staged line."""
        projected = project_rename(staged, [(self.key, self.key), *self.attributes])
        return dedup_by_key(projected, [self.key])


DIM_CUSTOMER = DimensionSpec(
    "dim_customer",
    "customer_id",
    (
        ("first_name", "customer_first_name"),
        ("last_name", "customer_last_name"),
        ("age", "age"),
        ("email", "customer_email"),
        ("country", "customer_country"),
        ("postal_code", "customer_postal_code"),
        ("pet_type", "customer_pet_type"),
        ("pet_name", "customer_pet_name"),
        ("pet_breed", "customer_pet_breed"),
    ),
)

DIM_SELLER = DimensionSpec(
    "dim_seller",
    "seller_id",
    (
        ("first_name", "seller_first_name"),
        ("last_name", "seller_last_name"),
        ("email", "seller_email"),
        ("country", "seller_country"),
        ("postal_code", "seller_postal_code"),
    ),
)

DIM_PRODUCT = DimensionSpec(
    "dim_product",
    "product_id",
    (
        ("name", "product_name"),
        ("category", "product_category"),
        ("price", "unit_price"),
        ("weight", "weight"),
        ("color", "product_color"),
        ("size", "product_size"),
        ("brand", "product_brand"),
        ("material", "product_material"),
        ("description", "product_description"),
        ("rating", "rating"),
        ("reviews", "reviews"),
        ("release_date", "release_date"),
        ("expiry_date", "expiry_date"),
        ("pet_category", "pet_category"),
    ),
)

DIM_STORE = DimensionSpec(
    "dim_store",
    "store_id",
    (
        ("name", "store_name"),
        ("location", "store_location"),
        ("city", "store_city"),
        ("state", "store_state"),
        ("country", "store_country"),
        ("phone", "store_phone"),
        ("email", "store_email"),
    ),
)

DIM_SUPPLIER = DimensionSpec(
    "dim_supplier",
    "supplier_id",
    (
        ("name", "supplier_name"),
        ("contact", "supplier_contact"),
        ("email", "supplier_email"),
        ("phone", "supplier_phone"),
        ("address", "supplier_address"),
        ("city", "supplier_city"),
        ("country", "supplier_country"),
    ),
)

ENTITY_DIMENSIONS: tuple[DimensionSpec, ...] = (DIM_CUSTOMER, DIM_SELLER, DIM_PRODUCT, DIM_STORE, DIM_SUPPLIER)


def dim_customer(staged: DataFrame) -> DataFrame:
    """One row per hashed customer email (NULL emails share id 42)."""
    return DIM_CUSTOMER.build(staged)


def dim_seller(staged: DataFrame) -> DataFrame:
    """One row per hashed seller email."""
    return DIM_SELLER.build(staged)


def dim_product(staged: DataFrame) -> DataFrame:
    """One row per hashed five-part product key."""
    return DIM_PRODUCT.build(staged)


def dim_store(staged: DataFrame) -> DataFrame:
    """One row per hashed store name and city."""
    return DIM_STORE.build(staged)


def dim_supplier(staged: DataFrame) -> DataFrame:
    """One row per hashed supplier name and city."""
    return DIM_SUPPLIER.build(staged)


def calendar_columns(date_col: str = "date") -> dict[str, Column]:
    """Integer key and calendar parts of a date."""
    d = F.col(date_col)
    return {
        "date_id": date_key(d),
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
    }


def dim_date(staged: DataFrame) -> DataFrame:
    """One row per distinct parsed sale date with its key and calendar parts.

    Release and expiry dates are not included, and days without a sale do not
    appear.  The distinct is aggregated map-side, so at most one row per date
    and task crosses the shuffle.
    """
    dates = staged.select(F.col("sale_date").alias("date")).where(F.col("date").isNotNull()).distinct()
    return dates.withColumns(calendar_columns("date"))


FACT_COLUMNS: tuple[str, ...] = (
    "sale_id",
    "customer_id",
    "seller_id",
    "product_id",
    "store_id",
    "supplier_id",
    "date_id",
    "sale_date",
    "quantity",
    "total_price",
)


def fact_sales(staged: DataFrame) -> DataFrame:
    """One fact row per landed line, repeats and undated sales kept.

    ``sale_id`` is unique within one stored fact (partition number and row
    position), computed without a shuffle or a global sort.
    """
    return staged.select(
        F.monotonically_increasing_id().alias("sale_id"),
        "customer_id",
        "seller_id",
        "product_id",
        "store_id",
        "supplier_id",
        date_key("sale_date").alias("date_id"),
        "sale_date",
        "quantity",
        "total_price",
    )


def star_columns() -> list[str]:
    """The staged columns that the star tables are built from, each once."""
    of_dimensions = [c for spec in ENTITY_DIMENSIONS for c in (spec.key, *[column for _, column in spec.attributes])]
    return list(dict.fromkeys([*of_dimensions, "sale_date", "quantity", "total_price"]))


def build_star(staged: DataFrame) -> dict[str, DataFrame]:
    """All seven star tables from one staged frame, dimensions first."""
    tables = {spec.table: spec.build(staged) for spec in ENTITY_DIMENSIONS}
    tables["dim_date"] = dim_date(staged)
    tables["fact_sales"] = fact_sales(staged)
    return tables
