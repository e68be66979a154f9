"""Buying spells per customer, kept current while sale lines stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.parsing import MONEY_TYPE, hash_key, parse_date, parse_decimal
from starmart.functions.record import CUSTOMER_KEY
from starmart.sources.keyed_table import KeyedTable
from starmart.sources.tables import Warehouse, stored

GAP_DAYS = 30
#: The landed columns that spells are drawn from.
SPELL_COLUMNS = (*CUSTOMER_KEY, "sale_date", "sale_total_price")


def customer_days(lines: DataFrame) -> DataFrame:
    """Sales and revenue per customer and sale date; undated lines are left out."""
    sold = lines.select(
        hash_key(*CUSTOMER_KEY).alias("customer_id"),
        parse_date("sale_date").alias("sale_date"),
        parse_decimal("sale_total_price").alias("total_price"),
    )
    return sold.where(F.col("sale_date").isNotNull()).groupBy("customer_id", "sale_date").agg(
        F.count("*").alias("sales"), F.sum("total_price").cast(MONEY_TYPE).alias("revenue")
    )


def buying_spells(days: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """Groups of a customer's days in which each follows the one before by at most ``gap_days``.

    A customer has at most one row per calendar day here, so no window grows with the sales.
    """
    by_day = Window.partitionBy("customer_id").orderBy("sale_date")
    begins = F.date_diff("sale_date", F.lag("sale_date").over(by_day)) > gap_days
    numbered = days.withColumn("_begins", F.coalesce(begins, F.lit(True)).cast("int")).withColumn(
        "_spell", F.sum("_begins").over(by_day)
    )
    return (
        numbered.groupBy("customer_id", "_spell")
        .agg(
            F.min("sale_date").alias("spell_start"),
            F.max("sale_date").alias("spell_end"),
            F.count("*").alias("active_days"),
            F.sum("sales").alias("sales"),
            F.sum("revenue").cast(MONEY_TYPE).alias("revenue"),
        )
        .drop("_spell")
    )


class SpellKeeper:
    """Stored spells and the customer days they come from.

    A late line may lengthen a spell, join two, or open one in the past, so the
    spells of every customer in a micro-batch are drawn anew from the stored
    days.  Both tables note the micro-batches they hold; one that is replayed
    after a stop is not counted again.
    """

    def __init__(self, warehouse: Warehouse, buckets: int = 32):
        self.buckets = buckets
        self.days = KeyedTable(warehouse, "customer_days", ("customer_id", "sale_date"), (F.col("customer_id"),))
        self.spells = KeyedTable(warehouse, "buying_spells", ("customer_id",))

    def read(self) -> DataFrame:
        """The spells as of the last micro-batch."""
        return self.spells.read()

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Takes up one micro-batch of landed lines."""
        new, source = stored(customer_days(batch), "new-days"), f"batch {batch_id}"
        named = batch.sparkSession.createDataFrame([(source,)], "source string")
        touched = new.select("customer_id").distinct()
        if not self.days.new_sources(named).isEmpty():
            if self.days.exists():
                same_day = self.days.read().join(new, ["customer_id", "sale_date"], "left_semi")
                both = same_day.unionByName(new).groupBy("customer_id", "sale_date")
                self.days.merge(both.agg(F.sum("sales").alias("sales"), F.sum("revenue").cast(MONEY_TYPE).alias("revenue")), source)
            else:
                self.days.replace(new, source, self.buckets)
        if not self.spells.new_sources(named).isEmpty():
            drawn = buying_spells(self.days.read().join(touched, "customer_id", "left_semi"))
            if self.spells.exists():
                self.spells.merge(drawn, source)
            else:
                self.spells.replace(drawn, source, self.buckets)
