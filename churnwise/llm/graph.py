"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node, component.

    ``links`` has two columns of node ids, in any order and with repeats. This is a
    distributed union-find: each round first hangs every node's larger neighbours, then its
    smaller ones, below the smallest of them, until only stars are left. The number of rounds
    grows with the logarithm of the longest chain. A node without links to others is not returned.
    """
    links = stored(_ordered(links.toDF("a", "b")), "links")
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.hash("a", "b"))).first()) != before:
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        up = _ordered(up)
        least = up.groupBy("a").agg(F.min("b").alias("least"))
        down = up.join(least, "a")
        links = stored(_ordered(down.select("b", "least").union(least)), "links")
    return links.toDF("node", "component")


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller one."""
    first, second = links.columns
    return links.where(F.col(first) != F.col(second)).select(
        F.greatest(first, second).alias("a"), F.least(first, second).alias("b")
    ).distinct()
