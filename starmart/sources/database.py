"""Reading the landing table from, and loading marts into, an external database over JDBC.

Reads split the table into ``num_partitions`` ranges of a numeric column, so
each executor task holds one connection and one slice.  Mart loads empty
each target table with ``TRUNCATE`` (its declared types and engine stay) and
then insert with parallel writers, one connection per task; a rerun
replaces the rows instead of adding copies.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.marts import MART_KEYS


def range_read_options(
    table: str, partition_column: str, lower: int, upper: int, num_partitions: int, fetch_size: int = 10_000
) -> dict[str, str]:
    """Options of a JDBC read split into ``num_partitions`` ranges of ``partition_column``."""
    return {
        "dbtable": table,
        "partitionColumn": partition_column,
        "lowerBound": str(lower),
        "upperBound": str(upper),
        "numPartitions": str(max(1, num_partitions)),
        "fetchsize": str(fetch_size),
    }


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: Mapping[str, str]) -> tuple[int, int]:
    """Smallest and largest value of a numeric column, computed by the database."""
    row = (
        spark.read.format("jdbc")
        .options(url=url, query=f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}", **properties)
        .load()
        .first()
    )
    return (int(row["lo"] or 0), int(row["hi"] or 0))


def read_table_in_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    num_partitions: int,
    properties: Mapping[str, str],
) -> DataFrame:
    """A whole database table read in parallel ranges; every row is read once."""
    lower, upper = column_bounds(spark, url, table, partition_column, properties)
    options = range_read_options(table, partition_column, lower, upper + 1, num_partitions)
    return spark.read.format("jdbc").options(url=url, **options, **properties).load()


def read_landing_from_database(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    num_partitions: int,
    properties: Mapping[str, str],
) -> DataFrame:
    """The landing table from a database, with every record column as text, like the file landing."""
    raw = read_table_in_ranges(spark, url, table, partition_column, num_partitions, properties)
    return raw.select(
        *[
            F.col(c).cast("timestamp").alias(c) if c == "received_at" else F.col(c).cast("string").alias(c)
            for c in raw.columns
        ]
    )


def truncate_statement(table: str) -> str:
    return f"TRUNCATE TABLE {table}"


def run_statement(spark: SparkSession, url: str, statement: str, properties: Mapping[str, str]) -> None:
    """Runs one statement over a connection of its own, made as Spark makes its connections."""
    jvm = spark.sparkContext._jvm
    if "driver" in properties:
        jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(properties["driver"])
    settings = jvm.java.util.Properties()
    for name, value in properties.items():
        settings.setProperty(name, value)
    connection = jvm.java.sql.DriverManager.getConnection(url, settings)
    try:
        connection.createStatement().execute(statement)
    finally:
        connection.close()


def replace_table_rows(
    df: DataFrame, url: str, table: str, properties: Mapping[str, str], num_partitions: int = 8, batch_size: int = 10_000
) -> None:
    """Empties ``table``, keeping its declared columns and types, and inserts ``df`` with parallel writers.

    The table is emptied by a statement of our own: Spark's overwrite drops and
    recreates a table unless it knows that the database truncates safely.
    """
    run_statement(df.sparkSession, url, truncate_statement(table), properties)
    (
        df.write.format("jdbc")
        .mode("append")
        .options(
            url=url,
            dbtable=table,
            numPartitions=str(max(1, num_partitions)),
            batchsize=str(batch_size),
            **properties,
        )
        .save()
    )


def export_marts_to_database(
    marts: Mapping[str, DataFrame], url: str, properties: Mapping[str, str], num_partitions: int = 8
) -> dict[str, DataFrame]:
    """Loads each mart into the database table of the same name, emptying it first.

    Each mart is sorted by its key within the writers' partitions so the
    database receives rows in key order, as the target tables are ordered.
    Returns the row counts the database now holds, read back per table.
    """
    counts = {}
    for name, mart in marts.items():
        keys = MART_KEYS.get(name, ())
        ordered = mart.sortWithinPartitions(*keys) if keys else mart
        replace_table_rows(ordered, url, name, properties, num_partitions)
        counts[name] = (
            mart.sparkSession.read.format("jdbc")
            .options(url=url, query=f"SELECT COUNT(*) AS row_count FROM {name}", **properties)
            .load()
        )
    return counts
