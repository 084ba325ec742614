"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitrend.settings import stored


def connected(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is its smallest node.

    Each pass hangs the larger neighbours of every node, then the smaller ones, on the
    smallest node around it, until each component is a star around its smallest node. The
    number of passes grows with the logarithm of the graph's size. Nodes with very many edges
    are summed where the edges lie before anything is moved. Edges with a null end are ignored.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = stored(links.distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum("b"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(links.select("b", "b")).distinct())
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        larger = (links.select(F.col("b").alias("a"), F.col("a").alias("other")).join(least, "a")
                  .select(F.col("other").alias("a"), F.col("root").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(least, "a").where("b != root").select(F.col("b").alias("a"), "root")
        links = stored(smaller.union(least).toDF("a", "b").distinct(), "links")
