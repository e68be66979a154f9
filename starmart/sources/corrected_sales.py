"""The stored sales with their corrections merged in, shared by the batch merge and the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.record import LANDING_EXTRA_COLUMNS
from starmart.operators import corrections
from starmart.sources.keyed_table import KeyedTable
from starmart.sources.tables import Warehouse, stored


class CorrectedSales:
    """One stored row per landed line, with the correction that counts for it."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = KeyedTable(warehouse, "corrected_sales", corrections.LINE_KEY)

    def read(self) -> DataFrame:
        """The sales as they stand: updates applied, deleted lines left out."""
        return self.table.read().where(~F.col("deleted")).select(*corrections.CORRECTED_SALE_COLUMNS)

    def add(self, records: DataFrame) -> None:
        """Takes up the landings of ``records`` that are not stored yet, uncorrected.

        Corrections applied before don't reach them by themselves: apply the
        feed again afterwards.
        """
        if not self.table.exists():
            self.table.replace(corrections.stored_sales(records))
            return
        held = self.table.read()
        new = records.join(held.select(*LANDING_EXTRA_COLUMNS).distinct(), list(LANDING_EXTRA_COLUMNS), "left_anti")
        new = stored(corrections.stored_sales(new), "new-sales")
        if not new.isEmpty():
            same_line = held.join(new.select(*corrections.LINE_KEY).distinct(), list(corrections.LINE_KEY), "left_semi")
            self.table.merge(new.unionByName(same_line))

    def apply(self, feed: DataFrame) -> None:
        """Merges a batch of corrections; those already applied, and older ones, change nothing.

        All rows of a corrected line carry the same correction, unless a copy of
        the line was added since.
        """
        held = self.table.read()
        changed = stored(corrections.newly_corrected(held, feed), "newly-corrected")
        if changed.isEmpty():
            return
        lines = changed.select(*corrections.LINE_KEY).distinct()
        made = F.struct("corrected_at", "correction_id")
        latest = changed.groupBy(*corrections.LINE_KEY).agg(F.max(made).alias("_latest"))
        untouched = (
            held.join(lines, list(corrections.LINE_KEY), "left_semi")
            .join(latest, list(corrections.LINE_KEY))
            .where(made == F.col("_latest"))
            .drop("_latest")
        )
        self.table.merge(changed.unionByName(untouched))
