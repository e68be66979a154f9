"""Exact distinct customers for every combination of a few attributes, with all subtotals."""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.tables import stored

CUBE_COLUMNS = ("store_country", "product_category", "customer_pet_type", "sale_year")
SUBSETS = [s for n in range(len(CUBE_COLUMNS) + 1) for s in combinations(CUBE_COLUMNS, n)]


def _cells(value: Callable[[str], Column]) -> list[Column]:
    """The sixteen cells that a combination of values counts in, one per subset of the columns."""
    types = dict.fromkeys(CUBE_COLUMNS, "string") | {"sale_year": "int"}
    return [
        F.struct(
            F.lit(",".join(subset) or "total").alias("grouped_by"),
            *[(value(c) if c in subset else F.lit(None).cast(types[c])).alias(c) for c in CUBE_COLUMNS],
        )
        for subset in SUBSETS
    ]


def customer_count_cube(staged: DataFrame) -> DataFrame:
    """Customers and lines for each subset of ``CUBE_COLUMNS``; ``grouped_by`` names the subset.

    Each customer's combinations of values are brought together once.  The
    customer then counts once in every cell that they touch, so what crosses
    the last shuffle is one row per cell and task.
    """
    rows = staged.select("customer_id", *CUBE_COLUMNS[:3], F.year("sale_date").alias("sale_year"))
    lines = stored(rows.groupBy("customer_id", *CUBE_COLUMNS).agg(F.count("*").alias("lines")), "customer-combinations")
    bought = lines.groupBy("customer_id").agg(F.collect_list(F.struct(*CUBE_COLUMNS)).alias("bought"))
    # As text, cells are compared by hash: a customer with very many combinations costs no pairwise comparisons.
    touched = F.flatten(F.transform("bought", lambda b: F.array(*[F.to_json(cell) for cell in _cells(b.getField)])))
    customers = (
        bought.select(F.explode(F.array_distinct(touched)).alias("cell")).groupBy("cell").agg(F.count("*").alias("customers"))
    )
    combinations_sold = lines.groupBy(*CUBE_COLUMNS).agg(F.sum("lines").alias("lines"))
    sales = (
        combinations_sold.select(F.explode(F.array(*_cells(F.col))).alias("cell"), "lines")
        .groupBy("cell")
        .agg(F.sum("lines").alias("sales"))
        .select(F.to_json("cell").alias("text"), "cell", "sales")
    )
    return sales.join(customers.withColumnRenamed("cell", "text"), "text").select("cell.*", "customers", "sales")
