"""Where chains of links end, for links that lead from each node to one other.

Every round doubles the reach of all links at once, so a chain of n links takes
about log2(n) rounds, however many chains there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import stage


def chain_ends(links: DataFrame) -> DataFrame:
    """``node``, ``end`` and ``steps``: the last node that each node's chain leads to.

    ``links`` has ``node`` and ``to``, each node once and no cycles. Nodes
    without a link have no row: they end chains.
    """
    reached = stage(links.select("node", F.col("to").alias("end"), F.lit(1).cast("long").alias("steps")), "chains")
    longest = 1
    # After r rounds a node has either arrived or gone 2^r steps.
    while reached.where(F.col("steps") == longest).limit(1).count():
        further = reached.select(F.col("node").alias("_at"), F.col("end").alias("_end"), F.col("steps").alias("_steps"))
        reached = stage(reached.join(further, F.col("end") == F.col("_at"), "left").select(
            "node", F.coalesce("_end", "end").alias("end"),
            (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps")), "chains")
        longest *= 2
    return reached
