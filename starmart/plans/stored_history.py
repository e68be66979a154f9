"""Type-2 histories kept in storage and extended landing by landing, in any order."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.record import LANDING_EXTRA_COLUMNS
from starmart.operators import history
from starmart.operators.landing import lines_of
from starmart.operators.star import stage_sales
from starmart.sources.keyed_table import KeyedTable
from starmart.sources.tables import Warehouse, stored

#: Versions of one entity that share a bucket, so that a long history is not rewritten to close its last version.
VERSIONS_PER_BUCKET = 1024


@dataclass(frozen=True)
class HistoryEntity:
    """What a history follows: the entity's name, its key, the tracked columns and how lines give them."""

    name: str
    key: str
    tracked: tuple[str, ...]
    lines: Callable[[DataFrame], DataFrame]


CUSTOMER = HistoryEntity("customer", "customer_id", history.CUSTOMER_TRACKED, history.customer_lines)
PRODUCT = HistoryEntity("product", "product_id", history.PRODUCT_TRACKED, history.product_lines)


class StoredHistory:
    """The versions of one entity in a warehouse, with the landings they cover."""

    def __init__(self, warehouse: Warehouse, entity: HistoryEntity):
        self.warehouse, self.entity = warehouse, entity
        self.name = f"{entity.name}_history"
        chunk = F.floor(F.col("version") / VERSIONS_PER_BUCKET)
        self.table = KeyedTable(warehouse, self.name, (entity.key, "version"), (F.col(entity.key), chunk))

    def exists(self) -> bool:
        return self.table.exists()

    def versions(self) -> DataFrame:
        """One row per version, with ``valid_from``, ``valid_to`` and ``is_current``."""
        e = self.entity
        return self.table.read().select(e.key, "version", *e.tracked, "valid_from", "valid_to", "is_current")

    def landings(self) -> DataFrame:
        """The landings covered: those of committed runs."""
        runs = self.table.log().select(F.col("source").alias("run")).distinct()
        return self.warehouse.load(f"{self.name}/landings").join(runs, "run", "left_semi").select(*LANDING_EXTRA_COLUMNS)

    def last_report(self) -> DataFrame:
        """What the last run did: per entity touched, its versions before and after and the start of the current one."""
        last = self.table.log().orderBy(F.col("commit_no").desc()).first().source
        return self.warehouse.load(f"{self.name}/reports/{last}")

    def add(self, records: DataFrame, known: DataFrame | None = None) -> None:
        """Adds the landed lines of ``records``; lines of landings already covered are left out.

        ``known`` holds the lines covered so far (``records`` itself unless
        given).  Only those that landed at or after the first new line are read.
        A run stopped part-way shows nothing, and its rerun adds the same lines.
        """
        e, run = self.entity, uuid.uuid4().hex[:16]
        landings = records.select(*LANDING_EXTRA_COLUMNS).distinct()
        first_build = not self.exists()
        if not first_build:
            landings = landings.join(self.landings(), list(LANDING_EXTRA_COLUMNS), "left_anti")
        landings = stored(landings, "new-landings")
        first = landings.agg(F.min("received_at").alias("at")).first().at
        if first is None and not first_build:
            return
        lines = stored(e.lines(stage_sales(lines_of(records, landings))), "new-lines")
        if first_build:
            versions = stored(history.version_history(lines, e.key, e.tracked, ("source_file", "id")), "versions")
            before = versions.limit(0)
        else:
            covered = lines_of(records if known is None else known, self.landings())
            later = e.lines(stage_sales(covered.where(F.col("received_at") >= F.lit(first))))
            open_since = F.col("is_current") | (F.col("valid_to") >= F.lit(first))
            before = self.table.read().where(open_since).join(lines.select(e.key).distinct(), e.key, "left_semi")
            before = stored(before, "open-versions")
            versions = stored(history.extended_versions(before, later, lines, e.key, e.tracked), "versions")
        self.warehouse.save(self._report(before, versions), f"{self.name}/reports/{run}")
        self.warehouse.append(landings.withColumn("run", F.lit(run)), f"{self.name}/landings")
        if first_build:
            self.table.replace(versions, run)
        else:
            self.table.merge(versions, run)

    def _report(self, before: DataFrame, after: DataFrame) -> DataFrame:
        key = self.entity.key
        earlier = before.groupBy(key).agg(F.max("version").alias("_before"))
        return after.where("is_current").join(earlier, key, "left").select(
            F.lit(self.entity.name).alias("entity"),
            F.col(key).alias("id"),
            F.coalesce("_before", F.lit(0)).cast("bigint").alias("versions_before"),
            F.col("version").cast("bigint").alias("versions_after"),
            F.col("valid_from").alias("current_from"),
        )
