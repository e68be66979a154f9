"""Slowly changing dimensions with history (type 2): one row per version of an entity.

A version is a maximal run of consecutive lines of one entity with equal
tracked values, in landing order.  The runs are found without a window over
each entity, which would put all lines of a hot entity (the walk-in
customer) into one task: each line's global position in landing order minus
its global position in (values, landing) order is constant exactly along a
run, so a run is a group of (entity, values, difference), aggregated
map-side.  Versions are then numbered by global position, too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.asof import carry_last_known
from starmart.operators.relational import global_positions


def landing_order(id_col: str = "id", latest_first: bool = False) -> list[Column]:
    """Lines in landing order: received_at, source_file, then the line id as a number
    (ids that are not numbers after the numbers, by text)."""
    id_number = F.col(id_col).try_cast("decimal(38,0)")
    if latest_first:
        return [
            F.col("received_at").desc_nulls_last(),
            F.col("source_file").desc_nulls_last(),
            id_number.isNull().desc(),
            id_number.desc_nulls_first(),
            F.col(id_col).desc_nulls_last(),
        ]
    return [
        F.col("received_at").asc_nulls_first(),
        F.col("source_file").asc_nulls_first(),
        id_number.isNull().asc(),
        id_number.asc_nulls_last(),
        F.col(id_col).asc_nulls_first(),
    ]


def version_history(
    lines: DataFrame, key: str, tracked: Sequence[str], first_line: Sequence[str] = ()
) -> DataFrame:
    """One row per version: ``key``, ``version``, the tracked values, ``valid_from``,
    ``valid_to``, ``is_current`` and the ``first_line`` columns of the line that began it.

    ``lines`` needs ``key``, the ``tracked`` columns, ``received_at``,
    ``source_file`` and ``id``.  Tracked values compare NULL-equal and
    NaN-equal, as grouping does.
    """
    order = landing_order()
    values = [F.col(c).asc_nulls_first() for c in tracked]
    base = lines.select(key, *tracked, "received_at", "source_file", "id")
    by_time = global_positions(base, [F.col(key).asc(), *order, *values], "_pos_time")
    by_value = global_positions(by_time, [F.col(key).asc(), *values, *order, F.col("_pos_time")], "_pos_value")
    runs = by_value.groupBy(key, *tracked, (F.col("_pos_time") - F.col("_pos_value")).alias("_run")).agg(
        F.min("_pos_time").alias("_first_pos"),
        F.min("received_at").alias("valid_from"),
        *[F.min_by(c, "_pos_time").alias(c) for c in first_line],
    )
    numbered = global_positions(runs, [F.col(key).asc(), F.col("_first_pos").asc()], "_run_pos")
    starts = numbered.groupBy(key).agg(F.min("_run_pos").alias("_key_start"))
    versions = numbered.join(starts, key).select(
        key,
        (F.col("_run_pos") - F.col("_key_start") + 1).cast("int").alias("version"),
        *tracked,
        "valid_from",
        *first_line,
    )
    following = versions.select(
        key, (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"), F.lit(False).alias("_has_next")
    )
    return versions.join(following, [key, "version"], "left").select(
        key,
        "version",
        *tracked,
        "valid_from",
        "valid_to",
        F.coalesce("_has_next", F.lit(True)).alias("is_current"),
        *first_line,
    )


LINE_PLACE = ("received_at", "source_file", "id")
CUSTOMER_TRACKED = ("first_name", "last_name", "country", "postal_code", "pet_type", "pet_name", "pet_breed")
PRODUCT_TRACKED = ("price", "rating", "reviews")


def customer_lines(staged: DataFrame) -> DataFrame:
    """What each landed line says about its customer: names, country, postal code and pet."""
    return staged.select(
        "customer_id",
        F.col("customer_first_name").alias("first_name"),
        F.col("customer_last_name").alias("last_name"),
        F.col("customer_country").alias("country"),
        F.col("customer_postal_code").alias("postal_code"),
        F.col("customer_pet_type").alias("pet_type"),
        F.col("customer_pet_name").alias("pet_name"),
        F.col("customer_pet_breed").alias("pet_breed"),
        *LINE_PLACE,
    )


def product_lines(staged: DataFrame) -> DataFrame:
    """What each landed line says about its product: parsed price, rating and review count."""
    return staged.select("product_id", F.col("unit_price").alias("price"), "rating", "reviews", *LINE_PLACE)


def customer_history(staged: DataFrame) -> DataFrame:
    """Customer versions over the landed lines' names, country, postal code and pet."""
    return version_history(customer_lines(staged), "customer_id", CUSTOMER_TRACKED)


def product_history(staged: DataFrame) -> DataFrame:
    """Product versions over the landed lines' parsed price, rating and review count."""
    return version_history(product_lines(staged), "product_id", PRODUCT_TRACKED)


def extended_versions(
    versions: DataFrame, later_lines: DataFrame, new_lines: DataFrame, key: str, tracked: Sequence[str]
) -> DataFrame:
    """The versions that ``new_lines`` add or change, given the stored ``versions`` of the lines known so far.

    New lines may lie anywhere in landing order.  A new line can only begin a
    version itself or make the known line that follows it begin one.  So the
    lines that began the stored versions, the new lines and the known lines
    next to them give the same versions as all lines together.

    ``versions`` holds, for every key of ``new_lines``, the versions from the
    one in force at the first new line on, each with the ``source_file`` and
    ``id`` that began it.  ``later_lines`` holds the known lines that landed at
    or after the first new line.
    """
    latest_first = [*landing_order(latest_first=True), *[F.col(c).desc_nulls_last() for c in tracked]]
    columns = [key, *tracked, *LINE_PLACE]
    known = later_lines.join(new_lines.select(key).distinct(), key, "left_semi").select(*columns)
    line = F.struct(*tracked, *LINE_PLACE)
    mixed = known.withColumn("_known", line).unionByName(
        new_lines.select(*columns).withColumn("_known", F.lit(None).cast(known.select(line).schema[0].dataType))
    )
    followed = carry_last_known(mixed, key, latest_first, "_known", "_next")
    next_known = followed.where(F.col("_known").isNull() & F.col("_next").isNotNull()).select(key, "_next.*").distinct()
    begun = versions.withColumn("received_at", F.col("valid_from"))
    lines = begun.select(*columns).unionByName(new_lines.select(*columns)).unionByName(next_known.select(*columns))
    before = versions.groupBy(key).agg((F.min("version") - 1).alias("_before"))
    spliced = version_history(lines, key, tracked, ("source_file", "id"))
    return (
        spliced.join(before, key, "left")
        .withColumn("version", (F.col("version") + F.coalesce("_before", F.lit(0))).cast("int"))
        .drop("_before")
    )
