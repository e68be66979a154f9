"""Incremental loading: append only new landings to the landing table and the star schema.

Both pipelines follow one commit rule: rows are appended first, under a fresh
batch id, and a log entry naming that batch is written last.  Readers see only
batches named in the log, so a run stopped at any point leaves no visible
partial load, and a rerun loads what is still pending exactly once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import landing as landing_ops
from starmart.operators import star
from starmart.operators.relational import union_all
from starmart.plans.model import STAR_TABLES
from starmart.sources.tables import BatchedTable, Warehouse, stored

LOAD_LOG = "load_log"
LANDING = "landing"
STAR_LOG = "star_log"


def new_batch_id(kind: str) -> str:
    return f"{kind}-{uuid.uuid4().hex[:16]}"


class IncrementalLoader:
    """The landing table and load log of one warehouse, loaded landing by landing."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.landing_table = BatchedTable(warehouse, LANDING)

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def has_log(self) -> bool:
        return self.warehouse.exists(LOAD_LOG)

    def log(self) -> DataFrame:
        return self.warehouse.load(LOAD_LOG)

    def committed_batches(self) -> list[str]:
        """Run ids with succeeded load events: one short string per run, read from the log."""
        rows = (
            self.log()
            .where(
                (F.lower(F.trim("stage")) == landing_ops.LOAD_STAGE)
                & (F.lower(F.trim("status")) == landing_ops.SUCCEEDED)
            )
            .select("run_id")
            .distinct()
            .collect()
        )
        return [r.run_id for r in rows]

    def landing(self) -> DataFrame:
        """The committed landing table."""
        return self.landing_table.read(self.committed_batches())

    def adopt(self, records: DataFrame, landing_files: DataFrame, log: DataFrame) -> None:
        """Takes over an existing load log: lands the lines of the landings it marks loaded.

        The earlier log is kept as it is, followed by one ``succeeded`` event
        that commits the adopted lines, so later runs continue where the
        earlier ones stopped.
        """
        batch = new_batch_id("adopted")
        loaded = landing_ops.loaded_landings(landing_files, log)
        self.landing_table.append(landing_ops.landing_rows(landing_ops.lines_of(records, loaded)), batch)
        earlier = log.select(
            *landing_ops.LOG_COLUMNS, F.lit(None).cast("timestamp_ntz").alias(landing_ops.LANDING_TIME)
        )
        commit = self.spark.range(1).select(
            F.lit(landing_ops.next_entry_id(log)).cast("bigint").alias("entry_id"),
            F.lit(batch).alias("run_id"),
            F.lit(landing_ops.LOAD_STAGE).alias("stage"),
            F.lit(None).cast("string").alias("source_file"),
            F.lit(landing_ops.SUCCEEDED).alias("status"),
            F.localtimestamp().alias("logged_at"),
            F.lit(None).cast("bigint").alias("rows_written"),
            F.lit(None).cast("timestamp_ntz").alias(landing_ops.LANDING_TIME),
        )
        self.warehouse.save(earlier.unionByName(commit), LOAD_LOG)

    def load_pending(self, records: DataFrame, landing_files: DataFrame) -> DataFrame:
        """Appends the lines of every pending landing and logs the load.

        Returns the stored list of landings loaded by this run: ``file_id``,
        ``source_file``, ``received_at``, ``rows_loaded``.
        """
        run_id = new_batch_id("load")
        pending = landing_ops.lines_per_landing(records, landing_ops.pending_landings(landing_files, self.log()))
        self.warehouse.save(pending, f"runs/{run_id}")
        pending = self.warehouse.load(f"runs/{run_id}")
        now = F.localtimestamp()
        started = landing_ops.load_events(pending, run_id, landing_ops.STARTED, landing_ops.next_entry_id(self.log()), now)
        self.warehouse.append(started, LOAD_LOG)
        lines = landing_ops.lines_of(records, pending)
        self.landing_table.append(landing_ops.landing_rows(lines), run_id)
        succeeded = landing_ops.load_events(
            pending, run_id, landing_ops.SUCCEEDED, landing_ops.next_entry_id(self.log()), now
        )
        self.warehouse.append(succeeded, LOAD_LOG)
        return pending


class IncrementalStar:
    """A star schema extended batch by batch with the lines of new landings.

    The star log holds one row per landing applied, with the run that applied
    it and the next free sale id after that run.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.tables = {name: BatchedTable(warehouse, name) for name in STAR_TABLES}

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def has_log(self) -> bool:
        return self.warehouse.exists(STAR_LOG)

    def log(self) -> DataFrame:
        return self.warehouse.load(STAR_LOG)

    def committed_batches(self) -> list[str]:
        return [r.run_id for r in self.log().select("run_id").distinct().collect()]

    def star(self) -> dict[str, DataFrame]:
        """The committed star tables."""
        batches = self.committed_batches()
        return {name: table.read(batches) for name, table in self.tables.items()}

    def next_sale_id(self) -> int:
        top = self.log().agg(F.max("next_sale_id").alias("top")).first()["top"]
        return 0 if top is None else int(top)

    def _append(self, staged: DataFrame, run_id: str, first_sale_id: int, existing: dict[str, DataFrame] | None) -> None:
        built = star.build_star(stored(staged.select(*star.star_columns()), "staged-batch"))
        for spec in star.ENTITY_DIMENSIONS:
            rows = built[spec.table]
            if existing is not None:
                rows = rows.join(existing[spec.table].select(spec.key), spec.key, "left_anti")
            self.tables[spec.table].append(rows, run_id)
        dates = built["dim_date"]
        if existing is not None:
            dates = dates.join(existing["dim_date"].select("date"), "date", "left_anti")
        self.tables["dim_date"].append(dates, run_id)
        fact = built["fact_sales"].withColumn("sale_id", F.col("sale_id") + F.lit(first_sale_id))
        self.tables["fact_sales"].append(fact, run_id)

    def _commit(self, applied: DataFrame, run_id: str, first_sale_id: int) -> None:
        batch_fact = self.tables["fact_sales"].read([run_id])
        top = batch_fact.agg(F.max("sale_id").alias("top")).first()["top"]
        next_id = first_sale_id if top is None else int(top) + 1
        entries = applied.select(
            F.lit(run_id).alias("run_id"),
            "file_id",
            "source_file",
            "received_at",
            F.localtimestamp().alias("applied_at"),
            F.lit(next_id).cast("bigint").alias("next_sale_id"),
        )
        if applied.isEmpty():
            entries = self.spark.createDataFrame(
                [(run_id, None, None, None, None, next_id)],
                "run_id string, file_id bigint, source_file string, received_at timestamp_ntz, "
                "applied_at timestamp_ntz, next_sale_id bigint",
            ).withColumn("applied_at", F.localtimestamp())
        self.warehouse.append(entries, STAR_LOG)

    def adopt(self, landing: DataFrame, landings: DataFrame) -> None:
        """Builds the star over an existing landing table whose lines came from ``landings``."""
        run_id = new_batch_id("adopted")
        self._append(star.stage_sales(landing), run_id, 0, None)
        self._commit(landings, run_id, 0)

    def not_applied(self, pending: DataFrame) -> DataFrame:
        """Those of the ``pending`` landings whose lines the star does not hold."""
        applied = self.log().where(F.col("file_id").isNotNull()).select("file_id")
        return pending.join(applied, "file_id", "left_anti")

    def apply(self, records: DataFrame, pending: DataFrame) -> DataFrame:
        """Adds the lines of the ``pending`` landings not yet applied; returns rows added per table."""
        run_id = new_batch_id("star")
        todo = self.not_applied(pending)
        self.warehouse.save(todo.select("file_id", "source_file", "received_at"), f"runs/{run_id}")
        todo = self.warehouse.load(f"runs/{run_id}")
        first_sale_id = self.next_sale_id()
        existing = self.star()
        self._append(star.stage_sales(landing_ops.lines_of(records, todo)), run_id, first_sale_id, existing)
        self._commit(todo, run_id, first_sale_id)
        return union_all(
            table.read([run_id]).agg(F.count(F.lit(1)).alias("added_rows")).select(
                F.lit(name).alias("table_name"), "added_rows"
            )
            for name, table in self.tables.items()
        )
