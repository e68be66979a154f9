"""The six reporting marts (plus a seller mart and a NULL-safe product mart).

Each mart aggregates the fact first and only then looks up dimension
attributes, so the lookup join sees one row per key on both sides.  Every
aggregation is partial-then-final: a hot key (the walk-in customer, the
best-selling product) is combined inside each map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from starmart.functions.parsing import avg_money, full_name, sum_money
from starmart.functions.record import PRODUCT_KEY
from starmart.operators.relational import exact_money_avg

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


# Declared mart tables: column, type, nullable.  Keys and measures are declared
# non-nullable; the NOT NULL check reports rows that would break that.
MART_SCHEMAS: dict[str, StructType] = {
    "product_sales_mart": _schema(
        ("product_id", LongType(), False),
        ("product_name", StringType(), True),
        ("category", StringType(), True),
        ("total_quantity", LongType(), False),
        ("total_revenue", MONEY, False),
        ("avg_rating", DoubleType(), True),
        ("review_count", LongType(), True),
        ("order_count", LongType(), False),
    ),
    "customer_sales_mart": _schema(
        ("customer_id", LongType(), False),
        ("customer_name", StringType(), True),
        ("country", StringType(), True),
        ("total_spent", MONEY, False),
        ("order_count", LongType(), False),
        ("avg_check", MONEY, False),
    ),
    "time_sales_mart": _schema(
        ("year", IntegerType(), False),
        ("month", IntegerType(), False),
        ("total_revenue", MONEY, False),
        ("order_count", LongType(), False),
        ("avg_order_size", MONEY, False),
    ),
    "store_sales_mart": _schema(
        ("store_id", LongType(), False),
        ("store_name", StringType(), True),
        ("store_city", StringType(), True),
        ("store_country", StringType(), True),
        ("total_revenue", MONEY, False),
        ("order_count", LongType(), False),
        ("avg_check", MONEY, False),
    ),
    "supplier_sales_mart": _schema(
        ("supplier_id", LongType(), False),
        ("supplier_name", StringType(), True),
        ("supplier_country", StringType(), True),
        ("total_revenue", MONEY, False),
        ("avg_product_price", MONEY, False),
        ("order_count", LongType(), False),
    ),
    "quality_mart": _schema(
        ("product_id", LongType(), False),
        ("product_name", StringType(), True),
        ("rating", DoubleType(), True),
        ("review_count", LongType(), True),
        ("total_quantity", LongType(), False),
        ("total_revenue", MONEY, False),
    ),
}

# Sort (and primary) key of each declared mart.
MART_KEYS: dict[str, tuple[str, ...]] = {
    "product_sales_mart": ("product_id",),
    "customer_sales_mart": ("customer_id",),
    "time_sales_mart": ("year", "month"),
    "store_sales_mart": ("store_id",),
    "supplier_sales_mart": ("supplier_id",),
    "quality_mart": ("product_id",),
}


# Sums and counts that make up every measure of a mart.  They add up over any
# division of the sales, so a mart can grow by the totals of new sales.
TOTALS = ("_units", "_sum", "_priced", "_rows", "_price_sum", "_price_rows")
_TOTAL_TYPES = dict(zip(TOTALS, ("bigint", "decimal(28,2)", "bigint", "bigint", "decimal(38,2)", "bigint")))


def sales_totals(fact: DataFrame, *keys: str) -> DataFrame:
    """Per key: units, revenue, priced sales and all sales; no catalogue prices."""
    return fact.groupBy(*keys).agg(
        F.sum("quantity").cast("bigint").alias("_units"),
        F.sum("total_price").cast("decimal(28,2)").alias("_sum"),
        F.count("total_price").alias("_priced"),
        F.count(F.lit(1)).alias("_rows"),
        F.lit(None).cast("decimal(38,2)").alias("_price_sum"),
        F.lit(None).cast("bigint").alias("_price_rows"),
    )


def added_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """One row per key from several; a sum over nothing but NULLs stays NULL."""
    return totals.groupBy(*keys).agg(*[F.sum(t).cast(_TOTAL_TYPES[t]).alias(t) for t in TOTALS])


def monthly_totals(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Totals per calendar year and month.

    The fact is first reduced to one row per date key (map-side), so the
    lookup of year and month joins two calendar-sized inputs and the full fact
    is never shuffled.  Undated sales form one group with NULL year and month.
    """
    calendar = dim_date.select("date_id", "year", "month")
    return added_totals(sales_totals(fact, "date_id").join(calendar, "date_id", "left"), "year", "month")


def supplier_totals(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Totals per supplier, with the catalogue prices of the products sold.

    The price is the product dimension's kept price, counted once per sale.
    The fact is reduced to one row per (supplier, product) before the price
    lookup, so the join never sees individual sales; since a product has one
    kept price, ``price * sales`` summed and divided by the priced sales gives
    exactly the per-sale mean.
    """
    priced = sales_totals(fact, "supplier_id", "product_id").join(
        dim_product.select("product_id", "price"), "product_id", "left"
    )
    with_prices = priced.withColumns(
        {
            "_price_sum": F.col("price") * F.col("_rows"),
            "_price_rows": F.when(F.col("price").isNotNull(), F.col("_rows")).otherwise(F.lit(0)),
        }
    )
    return added_totals(with_prices, "supplier_id")


def product_mart_rows(totals: DataFrame, dim_product: DataFrame) -> DataFrame:
    """The product mart's columns beside the totals they come from."""
    dim = dim_product.select(
        "product_id",
        F.col("name").alias("product_name"),
        "category",
        F.col("rating").alias("avg_rating"),
        F.col("reviews").cast("bigint").alias("review_count"),
    )
    return totals.join(dim, "product_id", "left").withColumns(
        {
            "total_quantity": F.col("_units"),
            "total_revenue": F.col("_sum").cast(MONEY),
            "order_count": F.col("_rows"),
        }
    )


def customer_mart_rows(totals: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """The customer mart's columns beside the totals they come from."""
    name = full_name("first_name", "last_name").alias("customer_name")
    return totals.join(dim_customer.select("customer_id", name, "country"), "customer_id", "left").withColumns(
        {
            "total_spent": F.col("_sum").cast(MONEY),
            "order_count": F.col("_rows"),
            "avg_check": exact_money_avg(F.col("_sum"), F.col("_priced")),
        }
    )


def time_mart_rows(totals: DataFrame) -> DataFrame:
    """The monthly mart's columns beside the totals they come from."""
    return totals.withColumns(
        {
            "total_revenue": F.col("_sum").cast(MONEY),
            "order_count": F.col("_rows"),
            "avg_order_size": exact_money_avg(F.col("_sum"), F.col("_priced")),
        }
    )


def store_mart_rows(totals: DataFrame, dim_store: DataFrame) -> DataFrame:
    """The store mart's columns beside the totals they come from."""
    dim = dim_store.select(
        "store_id",
        F.col("name").alias("store_name"),
        F.col("city").alias("store_city"),
        F.col("country").alias("store_country"),
    )
    return totals.join(dim, "store_id", "left").withColumns(
        {
            "total_revenue": F.col("_sum").cast(MONEY),
            "order_count": F.col("_rows"),
            "avg_check": exact_money_avg(F.col("_sum"), F.col("_priced")),
        }
    )


def supplier_mart_rows(totals: DataFrame, dim_supplier: DataFrame) -> DataFrame:
    """The supplier mart's columns beside the totals they come from."""
    dim = dim_supplier.select(
        "supplier_id",
        F.col("name").alias("supplier_name"),
        F.col("country").alias("supplier_country"),
    )
    return totals.join(dim, "supplier_id", "left").withColumns(
        {
            "total_revenue": F.col("_sum").cast(MONEY),
            "order_count": F.col("_rows"),
            "avg_product_price": exact_money_avg(F.col("_price_sum"), F.col("_price_rows")),
        }
    )


def product_sales_mart(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per product: units, revenue and sale count; name, category, rating and reviews from the dimension."""
    rows = product_mart_rows(sales_totals(fact, "product_id"), dim_product)
    return rows.select(*MART_SCHEMAS["product_sales_mart"].names)


def quality_mart_from_product_mart(product_mart: DataFrame) -> DataFrame:
    """The quality mart is a projection of the product mart; reusing it saves a second aggregation."""
    return product_mart.withColumn("rating", F.col("avg_rating")).select(*MART_SCHEMAS["quality_mart"].names)


def quality_mart(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per product: rating and review count beside units sold and revenue."""
    return quality_mart_from_product_mart(product_sales_mart(fact, dim_product))


def customer_sales_mart(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per customer: total spent, sale count and mean check, with full name and country."""
    rows = customer_mart_rows(sales_totals(fact, "customer_id"), dim_customer)
    return rows.select(*MART_SCHEMAS["customer_sales_mart"].names)


def time_sales_mart(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per calendar year and month with sales: revenue, sale count and mean sale amount."""
    return time_mart_rows(monthly_totals(fact, dim_date)).select(*MART_SCHEMAS["time_sales_mart"].names)


def store_sales_mart(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Per store: revenue, sale count and mean check, with name, city and country."""
    return store_mart_rows(sales_totals(fact, "store_id"), dim_store).select(*MART_SCHEMAS["store_sales_mart"].names)


def supplier_sales_mart(fact: DataFrame, dim_product: DataFrame, dim_supplier: DataFrame) -> DataFrame:
    """Per supplier: revenue, mean catalogue price of the products sold, and sale count."""
    rows = supplier_mart_rows(supplier_totals(fact, dim_product), dim_supplier)
    return rows.select(*MART_SCHEMAS["supplier_sales_mart"].names)


def seller_sales_mart(fact: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Per seller: revenue, sale count and mean check, with name, email and country."""
    agg = fact.groupBy("seller_id").agg(
        sum_money("total_price").alias("total_revenue"),
        F.count(F.lit(1)).alias("order_count"),
        avg_money("total_price").alias("avg_check"),
    )
    dim = dim_seller.select(
        "seller_id",
        full_name("first_name", "last_name").alias("seller_name"),
        F.col("email").alias("seller_email"),
        "country",
    )
    return agg.join(dim, "seller_id", "left").select(
        "seller_id", "seller_name", "seller_email", "country", "total_revenue", "order_count", "avg_check"
    )


def null_safe_product_sales_mart(staged: DataFrame) -> DataFrame:
    """Product mart keyed by the five natural-key parts with NULL as a value of its own.

    ``(a, NULL)`` and ``(NULL, a)`` stay two products.  Rating and review
    count come together from one line of the group (the smallest pair).
    """
    agg = staged.groupBy(*PRODUCT_KEY).agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        sum_money("total_price").alias("total_revenue"),
        F.min(F.struct("rating", "reviews")).alias("_kept"),
        F.count(F.lit(1)).alias("order_count"),
    )
    return agg.select(
        "product_name",
        F.col("product_brand").alias("brand"),
        F.col("product_category").alias("category"),
        F.col("product_color").alias("color"),
        F.col("product_size").alias("size"),
        "total_quantity",
        "total_revenue",
        F.col("_kept.rating").alias("avg_rating"),
        F.col("_kept.reviews").cast("bigint").alias("review_count"),
        "order_count",
    )


def build_marts(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six declared marts from the seven star tables."""
    fact = star["fact_sales"]
    product = product_sales_mart(fact, star["dim_product"])
    return {
        "product_sales_mart": product,
        "customer_sales_mart": customer_sales_mart(fact, star["dim_customer"]),
        "time_sales_mart": time_sales_mart(fact, star["dim_date"]),
        "store_sales_mart": store_sales_mart(fact, star["dim_store"]),
        "supplier_sales_mart": supplier_sales_mart(fact, star["dim_product"], star["dim_supplier"]),
        "quality_mart": quality_mart_from_product_mart(product),
    }
