"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.storage import stored


# Up to so many links are cheaper to hook in one task than to shuffle.
ONE_TASK = 200_000


def _hook(links: DataFrame, larger: bool, gather: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Link every neighbour of a node to the least of its neighbourhood.

    ``larger`` moves the neighbours above the node, otherwise the node itself
    and the neighbours below it.  The least neighbour is aggregated before the
    shuffle and joined back, so a node with very many links needs no task of
    its own.
    """
    if larger:
        sides = gather(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
        least = sides.groupBy("a").agg(F.min("b").alias("least"))
        least = least.select("a", F.least("a", "least").alias("least"))
        moved = sides.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = gather(moved.unionByName(least.select("a", F.col("least").alias("b"))))
    return moved.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, root)`` for every node that has a link; root is the component's least node.

    Alternates the two hooking steps until the links no longer change: each
    component is then a star around its least node.  The number of steps grows
    with the logarithm of the longest chain.  Links with a null end and links
    of a node to itself are ignored; an empty table gives an empty table.
    """
    now = links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    now = stored(now.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    mark = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if seen == mark or not seen[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        mark = seen
        gather = (lambda df: df.coalesce(1)) if seen[0] <= ONE_TASK else (lambda df: df)
        now = stored(_hook(_hook(gather(now), True, gather), False, gather), "links")
