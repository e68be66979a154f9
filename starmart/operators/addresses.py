"""Customers recorded at one address during overlapping periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.history import LINE_PLACE, version_history

ADDRESS = ("country", "postal_code")
#: Stays at one address that may share a join key; a busier address is cut into periods.
STAYS_PER_PERIOD = 200


def customer_stays(staged: DataFrame) -> DataFrame:
    """Per customer with an email, each maximal run of lines at one country and postal code, with its start and end.

    The last stay has no end.
    """
    lines = staged.where(F.col("customer_email").isNotNull()).select(
        "customer_id",
        F.col("customer_country").alias("country"),
        F.col("customer_postal_code").alias("postal_code"),
        *LINE_PLACE,
    )
    runs = version_history(lines, "customer_id", ADDRESS)
    return runs.select("customer_id", *ADDRESS, F.col("valid_from").alias("start"), F.col("valid_to").alias("end"))


def customers_sharing_address(stays: DataFrame) -> DataFrame:
    """Every two stays of different customers at one address that overlap for some time.

    Of two overlapping stays, the later one starts within the earlier one.  So
    a stay is looked up by its start alone, among the stays that cover the
    period of that start, and every overlap is found once.  The more stays an
    address has, the shorter its periods.
    """
    known = stays.where(
        F.col("country").isNotNull() & F.col("postal_code").isNotNull() & (F.col("end").isNull() | (F.col("end") > F.col("start")))
    )
    seconds = F.unix_seconds(F.col("start").cast("timestamp"))
    busy = (
        known.groupBy(*ADDRESS)
        .agg(F.count("*").alias("stays"), F.min(seconds).alias("first"), F.max(seconds).alias("last"))
        .where("stays > 1")
        .select(
            *ADDRESS,
            "first",
            "last",
            F.greatest(F.lit(1), F.ceil((F.col("last") - F.col("first") + 1) * STAYS_PER_PERIOD / F.col("stays"))).alias("width"),
        )
    )
    placed = known.join(busy, list(ADDRESS))

    def period(moment: Column) -> Column:
        return F.floor((F.unix_seconds(moment.cast("timestamp")) - F.col("first")) / F.col("width"))

    end = F.coalesce(F.least(period(F.col("end")), period(F.timestamp_seconds("last"))), period(F.timestamp_seconds("last")))
    earlier = placed.select(
        *ADDRESS,
        F.explode(F.sequence(period(F.col("start")), F.greatest(end, period(F.col("start"))))).alias("period"),
        F.col("customer_id").alias("one"),
        F.col("start").alias("one_start"),
        F.col("end").alias("one_end"),
    )
    later = placed.select(
        *ADDRESS,
        period(F.col("start")).alias("period"),
        F.col("customer_id").alias("other"),
        F.col("start").alias("other_start"),
        F.col("end").alias("other_end"),
    )
    starts_first = (F.col("one_start") < F.col("other_start")) | (
        (F.col("one_start") == F.col("other_start")) & (F.col("one") < F.col("other"))
    )
    overlap = (F.col("one") != F.col("other")) & starts_first & (F.col("one_end").isNull() | (F.col("other_start") < F.col("one_end")))
    return earlier.join(later, [*ADDRESS, "period"]).where(overlap).select(
        F.least("one", "other").alias("customer_a"),
        F.greatest("one", "other").alias("customer_b"),
        *ADDRESS,
        F.col("other_start").alias("shared_from"),
        F.least("one_end", "other_end").alias("shared_to"),
    )
