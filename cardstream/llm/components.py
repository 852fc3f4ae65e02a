"""Connected components of a graph given as a table of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardstream.llm.batches import saved


def _large_star(links: DataFrame) -> DataFrame:
    """Tie each node's greater neighbours to the least node among the node and its neighbours."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the least of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", "least"))


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Give each linked node (``node``) the least node that links reach from it (``root``).

    Nodes may be numbers or texts. Links with a null end and links of a node to itself count for
    nothing; the least node of a component is listed with itself. Links of a busy node are reduced
    before they are shuffled, the number of rounds grows with the logarithm of the longest path,
    and each round is stored in the shared checkpoint folder.
    """
    whole = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    ordered = whole.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    links = saved(ordered.where("high > low").distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = saved(_small_star(_large_star(links).distinct()).distinct())
    roots = links.select(F.col("low").alias("node")).distinct()
    return links.toDF("node", "root").union(roots.select("node", F.col("node").alias("root")))
