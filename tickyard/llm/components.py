"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickyard.session import materialize


def root_links(links: DataFrame) -> DataFrame:
    """One link (a, b) from every node of the links (a, b) to the smallest node of its component, which has none itself.

    In each turn a node is handed on to the smallest neighbour of its smallest neighbour, and its other smaller
    neighbours are linked to the smallest. A chain of n links settles in about log2(n) turns.
    """
    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    while True:
        ends = links.select(F.posexplode(F.array("a", "b")).alias("below", "node"))
        ways = ends.groupBy("node").agg(F.count_if(F.col("below") == 0).alias("up"), F.max("below").alias("below"))
        if ways.where("up + below > 1").isEmpty():
            return links
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        moved = least.join(least.toDF("m", "above"), "m", "left").select("a", F.coalesce("above", "m").alias("b"))
        others = links.join(least, "a").where("b != m").select("b", "m")
        links = materialize(moved.union(others).distinct())


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b), with the smallest node of its component as root."""
    links = root_links(links)
    return links.toDF("node", "root").union(links.select("b", "b").distinct())
