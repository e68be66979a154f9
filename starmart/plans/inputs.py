"""Lazy inputs shared by the jobs: the landing table, its staged form, the star and the marts.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the landed
tables as Parquet (``sale_records``, ``landing_files``, ``sale_corrections``,
``refresh_log``).  Nothing here runs a Spark action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.marts import build_marts
from starmart.operators.star import build_star, stage_sales
from starmart.sources.tables import read_table


def landing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed sale line: 50 text columns plus ``source_file`` and ``received_at``."""
    return read_table(spark, data_dir, "sale_records")


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landing of an export file, with its header and declared line count."""
    return read_table(spark, data_dir, "landing_files")


def sale_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later restatements (updates and deletes) of landed lines."""
    return read_table(spark, data_dir, "sale_corrections")


def refresh_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events written by earlier refresh runs."""
    return read_table(spark, data_dir, "refresh_log")


def staged_records(spark: SparkSession, data_dir: str, null_safe: bool = False) -> DataFrame:
    """The landing table parsed and keyed."""
    return stage_sales(landing_records(spark, data_dir), null_safe=null_safe)


def star_frames(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The seven star tables, unstored."""
    return build_star(staged_records(spark, data_dir))


def mart_frames(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The six marts over an unstored star."""
    return build_marts(star_frames(spark, data_dir))
