"""Connected components of a graph of links, in Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.frames import materialize


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link every node, and its neighbours, to the smallest node among them."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    near = both.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return near.unionByName(least.select("a", F.col("least").alias("b"))).where("a <> b") \
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(links: DataFrame, purpose: str = "components") -> DataFrame:
    """``node, component`` for every node of ``links`` (longs ``a`` and ``b``).

    The component is named after its smallest node.  Each round replaces links by
    links to smaller nodes until all of a component point to one; the number of
    rounds grows with the logarithm of the longest chain.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                     F.least("a", "b").alias("b")).distinct(), purpose)
    while True:
        # Done when every node has one link and no link leads on to another.
        inner = links.select(F.col("b").alias("a")).distinct().join(links, "a", "left_semi")
        nodes = links.agg(F.count("*"), F.count_distinct("a")).first()
        if nodes[0] == nodes[1] and inner.isEmpty():
            break
        links = materialize(_to_smallest(links), purpose)
    tops = links.select(F.col("b").alias("a"), "b").distinct()
    return links.unionByName(tops).select(F.col("a").alias("node"), F.col("b").alias("component"))
