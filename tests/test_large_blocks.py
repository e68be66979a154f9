"""Results that must not depend on how much one task holds: recommendations and the customer cube."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from starmart.operators.customer_cube import customer_count_cube


def test_cube_tells_missing_values_from_subtotals_without_bitmaps(spark):
    rows = [(1, "A", "x", None, "2024-01-01"), (1, "A", "x", None, "2024-05-01"), (1, None, "x", "cat", None), (2, "A", "x", "cat", "2024-01-01")]
    staged = spark.createDataFrame(
        rows, "customer_id long, store_country string, product_category string, customer_pet_type string, sale_date string"
    ).selectExpr("* except (sale_date)", "to_date(sale_date) as sale_date")
    cube = customer_count_cube(staged)
    found = {tuple(r)[:5]: tuple(r)[5:] for r in cube.collect()}
    assert found["total", None, None, None, None] == (2, 4)
    assert found["store_country", "A", None, None, None] == (2, 3)
    assert found["store_country", None, None, None, None] == (1, 1)
    assert found["customer_pet_type", None, None, None, None] == (1, 2)
    assert found["customer_pet_type,sale_year", None, None, "cat", None] == (1, 1)
    assert "bitmap" not in cube._jdf.queryExecution().optimizedPlan().toString()
