"""Merging the corrections feed into the sales.

A correction names a landed line by ``source_file`` and ``id`` and either
deletes it or restates some of its sale fields.  Only the latest valid
correction per line counts: largest ``corrected_at``, then largest
``correction_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.parsing import normal_text, parse_date, parse_decimal, parse_int

LINE_KEY = ("source_file", "id")
ACTIONS = ("update", "delete")
CORRECTED_FIELDS = ("sale_date", "sale_quantity", "sale_total_price")

CORRECTED_SALE_COLUMNS = ("source_file", "id", "received_at", "sale_date", "quantity", "total_price", "corrected")


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """The latest valid correction per line: ``source_file``, ``id``, when it was made, ``action`` and new texts.

    A ``max`` over a struct led by (corrected_at, correction_id) picks the
    latest; it aggregates map-side, so a line corrected many times costs one
    partial row per task.
    """
    valid = corrections.withColumn("action", normal_text("action")).where(F.col("action").isin(*ACTIONS))
    latest = valid.groupBy(*LINE_KEY).agg(
        F.max(F.struct("corrected_at", "correction_id", "action", *CORRECTED_FIELDS)).alias("_c")
    )
    return latest.select(*LINE_KEY, "_c.*")


# A stored sale keeps its landed texts and the correction applied to it, so that
# a later correction starts from what landed and an older one changes nothing.
STORED_SALE_COLUMNS = (
    *CORRECTED_SALE_COLUMNS,
    *(f"landed_{c}" for c in CORRECTED_FIELDS),
    "deleted",
    "corrected_at",
    "correction_id",
)


def stored_sales(records: DataFrame) -> DataFrame:
    """Landed lines as stored sales without any correction."""
    return _with_measures(
        records.select(
            *LINE_KEY,
            "received_at",
            *[F.col(c).alias(f"landed_{c}") for c in CORRECTED_FIELDS],
            F.lit(None).cast("timestamp_ntz").alias("corrected_at"),
            F.lit(None).cast("bigint").alias("correction_id"),
            F.lit(None).cast("string").alias("action"),
            *[F.lit(None).cast("string").alias(f"new_{c}") for c in CORRECTED_FIELDS],
        )
    )


def _with_measures(sales: DataFrame) -> DataFrame:
    """Stored sales from their landed texts and the correction (``action`` and ``new_`` texts) that counts."""
    text = {c: F.coalesce(f"new_{c}", f"landed_{c}") for c in CORRECTED_FIELDS}
    return sales.withColumns(
        {
            "sale_date": parse_date(text["sale_date"]),
            "quantity": parse_int(text["sale_quantity"]),
            "total_price": parse_decimal(text["sale_total_price"]),
            "corrected": F.coalesce(F.col("action") == "update", F.lit(False)),
            "deleted": F.coalesce(F.col("action") == "delete", F.lit(False)),
        }
    ).select(*STORED_SALE_COLUMNS)


def newly_corrected(sales: DataFrame, corrections: DataFrame) -> DataFrame:
    """The stored ``sales`` that ``corrections`` change, as they stand afterwards.

    A correction no later than the one a sale already carries changes nothing,
    so corrections may come in any order and more than once.  A deleted sale
    stays as a marked row, which a later update brings back.
    """
    latest = latest_corrections(corrections).select(
        *LINE_KEY,
        F.struct("corrected_at", "correction_id").alias("_made"),
        "action",
        *[F.col(c).alias(f"new_{c}") for c in CORRECTED_FIELDS],
    )
    carried = F.struct("corrected_at", "correction_id")
    newer = sales.join(latest, list(LINE_KEY)).where(F.col("correction_id").isNull() | (F.col("_made") > carried))
    return _with_measures(newer.drop("corrected_at", "correction_id").select("*", "_made.*"))


def corrected_lines(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """Every landed line after the corrections: deleted lines removed, updated fields replaced.

    The latest corrections (one row per corrected line) are joined to the
    lines on (source_file, id); adaptive execution broadcasts them when they
    are small and shuffles both sides otherwise.
    """
    latest = latest_corrections(corrections).select(
        *LINE_KEY, "corrected_at", "correction_id", "action", *[F.col(c).alias(f"new_{c}") for c in CORRECTED_FIELDS]
    )
    landed = records.select(*LINE_KEY, "received_at", *[F.col(c).alias(f"landed_{c}") for c in CORRECTED_FIELDS])
    merged = _with_measures(landed.join(latest, list(LINE_KEY), "left"))
    return merged.where(~F.col("deleted")).select(*CORRECTED_SALE_COLUMNS)


def unmatched_corrections(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """Corrections whose (source_file, id) names no landed line."""
    return corrections.join(records.select(*LINE_KEY).distinct(), list(LINE_KEY), "left_anti")
