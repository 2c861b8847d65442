"""Connected components of a graph given as a table of links.

Alternating "star" steps hang every node under the smallest node it can see
until nothing moves, which takes a number of steps that grows with the
logarithm of the longest chain.  A node with very many links is reduced by
partial aggregation and joined by key, so no task gathers its neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.sources.staging import stage


def _step(links: DataFrame, upward: bool) -> DataFrame:
    """Move links to the smallest neighbour: those to larger nodes if ``upward``, else those to smaller ones."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    seen = both if upward else both.where("b < a")
    least = seen.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    moved = both.where("b > a" if upward else "b < a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not upward:
        moved = moved.unionByName(least.select("a", F.col("low").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) for every node of ``links``.

    ``links`` has two columns of the same orderable type, named ``a`` and
    ``b``; direction, repeats, self-links and links with a null are ignored.
    A node without a link to another node is not in the result.
    """
    state = stage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        mark = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = mark
        state = stage(_step(_step(state, upward=True), upward=False), "links")
