"""Each sale beside the catalogue price that was valid on its day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.asof import carry_last_known

SALE_COLUMNS = ("source_file", "id", "received_at", "product_id", "sale_date", "quantity", "total_price")


def sale_price_against_history(staged: DataFrame, versions: DataFrame) -> DataFrame:
    """Every staged line with the ``version`` and ``valid_price`` of its product on the sale date, and the discount.

    The version is the last that began on or before that day; both are NULL
    for undated sales and for sales before the product's first version.  An
    ordered merge carries versions along to the sales, so a product with very
    many sales is spread over tasks.
    """
    known = versions.select(
        "product_id",
        F.to_date("valid_from").alias("_day"),
        F.col("version").alias("_turn"),
        F.struct("version", F.col("price").alias("valid_price")).alias("_known"),
    )
    last_turn = F.lit((1 << 31) - 1)
    sales = staged.select(*SALE_COLUMNS, F.col("sale_date").alias("_day"), last_turn.alias("_turn"))
    merged = known.unionByName(sales, allowMissingColumns=True)
    order = [F.col("_day").asc_nulls_first(), F.col("_turn").asc()]
    priced = carry_last_known(merged, "product_id", order, "_known", "_valid").where(F.col("_turn") == last_turn)
    discount = F.col("quantity").cast("decimal(10,0)") * F.col("_valid.valid_price") - F.col("total_price")
    return priced.select(*SALE_COLUMNS, "_valid.version", "_valid.valid_price", discount.cast("decimal(38,2)").alias("discount"))
