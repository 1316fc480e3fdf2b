"""Connected components of a graph held in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link every node's neighbours to the smallest node it knows.

    ``links`` point from a larger node ``a`` to a smaller node ``b``. The large
    star rewires the neighbours above each node, the small star the others.
    """
    if large:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    met = links.join(least, "a")
    if large:
        met = met.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        met = met.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return met.distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for each linked node; the root is its component's smallest node.

    ``links`` has two columns of one comparable type, with no duplicates needed and
    in any direction. Large and small stars alternate until nothing changes, which
    takes about log n rounds even for long chains. Each round is checkpointed, so a
    lost executor repeats one round at most. Minima are combined before they are
    shuffled. Links meet their node's minimum in a join, where adaptive execution splits
    a node with very many of them.
    """
    one, two = links.columns
    now = (links.where(F.col(one) != F.col(two))
           .select(F.greatest(one, two).alias("a"), F.least(one, two).alias("b")).distinct().checkpoint())
    state = None
    while True:
        digest = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if digest == state:
            break
        state = digest
        now = _star(_star(now, large=True), large=False).checkpoint()
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
