"""The six marts kept up to date with a growing star schema.

Beside its columns, every stored mart row keeps the totals they come from.  New
sales are aggregated by themselves, their totals are added to those of the
rows they touch, and only the buckets of these rows are written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import marts
from starmart.operators.relational import union_all
from starmart.plans.incremental import IncrementalStar
from starmart.sources.keyed_table import KeyedTable, same_key
from starmart.sources.tables import stored


def new_totals(name: str, fact: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
    """Totals of the given sales per key of mart ``name``."""
    if name == "time_sales_mart":
        return marts.monthly_totals(fact, star["dim_date"])
    if name == "supplier_sales_mart":
        return marts.supplier_totals(fact, star["dim_product"])
    return marts.sales_totals(fact, *marts.MART_KEYS[name])


def mart_rows(name: str, totals: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
    """The columns of mart ``name`` beside the totals."""
    if name == "time_sales_mart":
        return marts.time_mart_rows(totals)
    if name == "customer_sales_mart":
        return marts.customer_mart_rows(totals, star["dim_customer"])
    if name == "store_sales_mart":
        return marts.store_mart_rows(totals, star["dim_store"])
    if name == "supplier_sales_mart":
        return marts.supplier_mart_rows(totals, star["dim_supplier"])
    rows = marts.product_mart_rows(totals, star["dim_product"])
    return rows.withColumn("rating", F.col("avg_rating")) if name == "quality_mart" else rows


class StoredMarts:
    """The marts over an incremental star, stored beside it."""

    def __init__(self, stars: IncrementalStar):
        self.stars, self.warehouse = stars, stars.warehouse
        self.tables = {
            name: KeyedTable(self.warehouse, f"marts/{name}", keys) for name, keys in marts.MART_KEYS.items()
        }

    def read(self, name: str) -> DataFrame:
        """Mart ``name`` with its declared columns."""
        return self.tables[name].read().select(*marts.MART_SCHEMAS[name].names)

    def catch_up(self) -> None:
        """Adds the sales of every star run that a mart does not hold yet.

        Each mart commits by itself and notes the run, so after a stop the next
        call goes on with the marts that are behind.
        """
        runs = self.stars.log().select(F.col("run_id").alias("source")).distinct()
        star = self.stars.star()
        for name, table in self.tables.items():
            for row in table.new_sources(runs).orderBy("source").collect():
                self._add(name, table, star, row.source)

    def _add(self, name: str, table: KeyedTable, star: dict[str, DataFrame], run: str) -> None:
        keys = marts.MART_KEYS[name]
        new = stored(new_totals(name, self.stars.tables["fact_sales"].read([run]), star), "new-totals")
        columns = (*marts.MART_SCHEMAS[name].names, *marts.TOTALS)
        updated, held = 0, 0
        if not table.exists():
            table_rows = mart_rows(name, new, star).select(*columns)
            write = table.replace
        else:
            current = table.read()
            held = current.count()
            old = stored(current.join(new, same_key(current, new, keys), "left_semi"), "old-totals")
            updated = old.count()
            both = old.select(*keys, *marts.TOTALS).unionByName(new.select(*keys, *marts.TOTALS))
            table_rows = mart_rows(name, marts.added_totals(both, *keys), star).select(*columns)
            write = table.merge
        added = new.count() - updated
        numbers = {"added_rows": added, "updated_rows": updated, "row_count": held + added}
        report = self.warehouse.spark.range(1).select(
            F.lit(name).alias("table_name"), *[F.lit(n).cast("bigint").alias(c) for c, n in numbers.items()]
        )
        self.warehouse.save(report, f"marts/{name}/reports/{run}")
        write(table_rows, run)

    def last_report(self) -> DataFrame:
        """Per mart: rows that its last run added and updated, and rows held afterwards."""
        last = {n: t.log().orderBy(F.col("commit_no").desc()).first().source for n, t in self.tables.items()}
        return union_all(self.warehouse.load(f"marts/{name}/reports/{run}") for name, run in last.items())
