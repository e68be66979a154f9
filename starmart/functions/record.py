"""The landed sales record: its columns, natural keys and typed fields."""

from __future__ import annotations

# The 50 text columns of one exported sale line, in the order the landing
# table stores them.
RECORD_COLUMNS: tuple[str, ...] = (
    "id",
    "customer_first_name",
    "customer_last_name",
    "customer_age",
    "customer_email",
    "customer_country",
    "customer_postal_code",
    "customer_pet_type",
    "customer_pet_name",
    "customer_pet_breed",
    "seller_first_name",
    "seller_last_name",
    "seller_email",
    "seller_country",
    "seller_postal_code",
    "product_name",
    "product_category",
    "product_price",
    "product_quantity",
    "sale_date",
    "sale_customer_id",
    "sale_seller_id",
    "sale_product_id",
    "sale_quantity",
    "sale_total_price",
    "store_name",
    "store_location",
    "store_city",
    "store_state",
    "store_country",
    "store_phone",
    "store_email",
    "pet_category",
    "product_weight",
    "product_color",
    "product_size",
    "product_brand",
    "product_material",
    "product_description",
    "product_rating",
    "product_reviews",
    "product_release_date",
    "product_expiry_date",
    "supplier_name",
    "supplier_contact",
    "supplier_email",
    "supplier_phone",
    "supplier_address",
    "supplier_city",
    "supplier_country",
)

# Columns the landing step adds to every line: which file it came from and
# when that file landed.
LANDING_EXTRA_COLUMNS: tuple[str, ...] = ("source_file", "received_at")

LANDING_COLUMNS: tuple[str, ...] = RECORD_COLUMNS + LANDING_EXTRA_COLUMNS

# Natural keys of the five entity dimensions, parts in hashing order.
CUSTOMER_KEY = ("customer_email",)
SELLER_KEY = ("seller_email",)
PRODUCT_KEY = ("product_name", "product_brand", "product_category", "product_color", "product_size")
STORE_KEY = ("store_name", "store_city")
SUPPLIER_KEY = ("supplier_name", "supplier_city")

ENTITY_KEYS: dict[str, tuple[str, ...]] = {
    "customer": CUSTOMER_KEY,
    "seller": SELLER_KEY,
    "product": PRODUCT_KEY,
    "store": STORE_KEY,
    "supplier": SUPPLIER_KEY,
}

# Typed fields of the record: landed text column -> (parsed name, kind).
TYPED_FIELDS: dict[str, tuple[str, str]] = {
    "sale_date": ("sale_date", "date"),
    "product_release_date": ("release_date", "date"),
    "product_expiry_date": ("expiry_date", "date"),
    "sale_quantity": ("quantity", "int"),
    "product_reviews": ("reviews", "int"),
    "customer_age": ("age", "int"),
    "sale_total_price": ("total_price", "decimal"),
    "product_price": ("unit_price", "decimal"),
    "product_rating": ("rating", "double"),
    "product_weight": ("weight", "double"),
}
