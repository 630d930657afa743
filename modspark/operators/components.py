"""Connected components of links between ids, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modspark.session import scratch_table


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b) but the smallest of each component.

    ``component`` is the smallest id reachable. Each round hangs the neighbours of
    an id under the smallest among them, first the larger ones, then the smaller;
    the links become stars in about as many rounds as the logarithm of the longest
    path. Ids with many links are safe: minima combine before the shuffle and
    joins may split an id's rows. Links from an id to itself, repeated links and
    an empty table are fine."""
    tree = scratch_table(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    state = None
    while True:
        seen = tree.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if seen == state or not seen[0]:
            return tree.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = seen
        both = tree.unionByName(tree.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (larger.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
                         .select("x.*").where("a > b").distinct())
        tree = scratch_table(smaller, "links")
