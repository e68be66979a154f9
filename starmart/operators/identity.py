"""Customer identity resolution: emails that belong to one person.

Two raw emails belong together when they are equal after trimming and
lower-casing, or when some line of each carries the same trimmed,
lower-cased first and last name and the same trimmed postal code.  People are
the connected components of that relation.

The graph is bipartite: normalised emails on one side, (first name, last
name, postal code) triples on the other, one edge per distinct pair seen on a
line.  No pair of emails is ever materialised, so a shared account with
thousands of names costs one edge per name, not one per pair of emails.
Components come from min-label propagation with pointer jumping: every round
is two grouped minimums over the edge list and one self-join of the labels,
each round's labels are checkpointed to cut the lineage, and the loop ends
when no label moves.  Only a row count reaches the driver per round.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.parsing import normal_text, trim_space
from starmart.sources.tables import checkpoint_dir

PERSON_PARTS = ("_first", "_last", "_postal")


def _edges(landing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw-to-normalised emails, and distinct normalised-email–person edges."""
    lines = landing.where(F.col("customer_email").isNotNull()).select(
        F.col("customer_email").alias("email"),
        normal_text("customer_email").alias("norm"),
        normal_text("customer_first_name").alias("_first"),
        normal_text("customer_last_name").alias("_last"),
        trim_space("customer_postal_code").alias("_postal"),
    )
    emails = lines.select("email", "norm").distinct()
    edges = (
        lines.where(F.col("_first").isNotNull() & F.col("_last").isNotNull() & F.col("_postal").isNotNull())
        .select("norm", *PERSON_PARTS)
        .distinct()
    )
    return emails, edges


def _propagate(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """One round: spread the smallest label across each person triple, then jump pointers."""
    person_min = edges.join(labels, "norm").groupBy(*PERSON_PARTS).agg(F.min("label").alias("label"))
    reached = edges.join(person_min, list(PERSON_PARTS)).groupBy("norm").agg(F.min("label").alias("reached"))
    hooked = labels.join(reached, "norm", "left").select(
        "norm", F.least("label", F.coalesce("reached", "label")).alias("label")
    )
    # Pointer jumping: take the label of one's label, halving path lengths per round.
    parent = hooked.select(F.col("norm").alias("_parent"), F.col("label").alias("_grand"))
    return hooked.join(parent, hooked["label"] == parent["_parent"], "left").select(
        "norm", F.least("label", F.coalesce("_grand", "label")).alias("label")
    )


def connected_email_labels(emails: DataFrame, edges: DataFrame) -> DataFrame:
    """Normalised email → smallest normalised email of its component, until no label moves."""
    checkpoint_dir(emails.sparkSession)
    edges = edges.persist(StorageLevel.MEMORY_AND_DISK)
    labels = emails.select("norm").distinct().select("norm", F.col("norm").alias("label")).checkpoint()
    while True:
        updated = _propagate(labels, edges).checkpoint()
        moved = (
            updated.alias("u")
            .join(labels.alias("o"), "norm")
            .where(F.col("u.label") != F.col("o.label"))
            .count()
        )
        labels = updated
        if moved == 0:
            break
    edges.unpersist()
    return labels


def customer_identity_resolution(landing: DataFrame) -> DataFrame:
    """One row per raw customer email: its person key and the number of raw emails of that person.

    ``person_key`` is the smallest normalised email of the component by code
    point (Spark compares strings by UTF-8 bytes, which orders as code points).
    """
    emails, edges = _edges(landing)
    labels = connected_email_labels(emails, edges)
    resolved = emails.join(labels, "norm").select("email", F.col("label").alias("person_key"))
    sizes = resolved.groupBy("person_key").agg(F.count(F.lit(1)).alias("component_size"))
    return resolved.join(sizes, "person_key").select("email", "person_key", "component_size")
