"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``edges`` (a, b).

    Passes alternate between tying larger neighbours and then smaller neighbours
    of each node to the smallest one seen, until all edges are stars. Each pass
    halves long chains, and sums and joins are dealt by node, so a node with many
    links is split like any skewed join. Joins always merge: stored links are a
    fraction of their size in memory, and would be sent out whole through the
    driver as long as their files are small.
    """
    links = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(),
                   "links")
    sums = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
    before = sums(links)
    while True:
        both = links.union(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        nearest = both.groupBy(F.col("hi").alias("node")).agg(F.least(F.min("lo"), F.first("hi")).alias("least"))
        large = (both.join(nearest.hint("merge"), F.col("hi") == F.col("node")).filter("lo > hi")
                 .select(F.col("lo").alias("hi"), F.col("least").alias("lo")).distinct())
        large = stored(large, "links")
        nearest = large.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("least"))
        joined = large.join(nearest.hint("merge"), F.col("hi") == F.col("node"))
        small = (joined.select(F.explode(F.array(F.struct("hi", F.col("least").alias("lo")),
                                                 F.struct(F.col("lo").alias("hi"), F.col("least").alias("lo")))).alias("e"))
                 .select("e.*").filter("hi != lo").distinct())
        small = stored(small, "links")
        after = sums(small)
        if after == before:
            break
        links, before = small, after
    return small.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        small.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())
