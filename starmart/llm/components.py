"""Connected components of a graph given as members of groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.tables import stored



def components(groups: DataFrame) -> DataFrame:
    """Each ``node`` with the smallest node it is connected to, as ``root``.

    ``groups`` has columns ``node`` and ``hub``: nodes that share a hub are
    connected.  In each round every hub hands the smallest root of its nodes to
    all of them, and every node then follows its root to that one's own root.
    Only minima move, so a hub or root with many nodes is reduced before each
    shuffle.
    """
    groups = stored(groups.distinct(), "groups")
    roots = stored(groups.select("node", F.col("node").alias("root")).distinct(), "roots")
    while True:
        least = groups.join(roots, "node").groupBy("hub").agg(F.min("root").alias("least"))
        reached = groups.join(least, "hub").groupBy("node").agg(F.min("least").alias("reached"))
        onward = reached.select(F.col("node").alias("reached"), F.col("reached").alias("onward"))
        updated = stored(
            reached.join(onward, "reached").select("node", F.least("reached", "onward").alias("root")), "roots"
        )
        moved = updated.join(roots.withColumnRenamed("root", "before"), "node").where("root <> before")
        roots = updated
        if moved.isEmpty():
            return roots
