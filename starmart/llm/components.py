"""Connected components of a graph held as a table of links.

Links are rewired in rounds until each component is a star around its smallest
node: first every node links its larger neighbours to its smallest neighbour,
then its smaller ones. The number of rounds grows with the logarithm of the
graph's size, not with the length of its chains. No node's neighbours are ever
gathered in one place: minima are pre-aggregated, and rows meet them by a join
whose hot keys adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import stage

MOST_ROUNDS = 60


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return (both.where("b > a").join(smallest, "a")
            .select(F.col("low").alias("a"), "b").where("a <> b").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("b").agg(F.min("a").alias("low"))
    others = links.join(smallest, "b").where("a <> low").select(F.col("low").alias("a"), F.col("a").alias("b"))
    return others.union(smallest.select(F.col("low").alias("a"), "b")).distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links lead to.

    ``links`` has ``a`` and ``b`` with a < b. Nodes without links, and each
    component's smallest node, have no row: they are their own component.
    """
    links = stage(links.select("a", "b").distinct(), "links")
    before = None
    for _ in range(MOST_ROUNDS):
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("b").alias("node"), F.col("a").alias("component"))
        before = now
        links = stage(_small_star(_large_star(links)), "links")
    raise RuntimeError(f"components did not settle in {MOST_ROUNDS} rounds")
