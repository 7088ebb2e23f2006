"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.sources.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach, from ``links`` (a, b) of long ids.

    Alternates two steps until nothing changes: every node hooks its larger
    neighbours to its smallest one, then its smaller neighbours too. Both are a
    grouped minimum and a join, so a node with very many links is pre-aggregated,
    and each round at least halves the distance to the root in practice.
    Returns (node, root); nodes without links to another node are absent.
    """
    edges = stored(_canonical(links.select("a", "b")), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy(F.col("hi").alias("lo")).agg(F.min("lo").alias("_m")).select("lo", F.least("lo", "_m").alias("_m"))
        edges = _canonical(edges.join(least, "lo").select(F.col("hi").alias("a"), F.col("_m").alias("b")))
        least = edges.groupBy("hi").agg(F.min("lo").alias("_m"))
        hooked = edges.join(least, "hi").select(F.col("lo").alias("a"), F.col("_m").alias("b"))
        edges = stored(_canonical(hooked.unionByName(least.select(F.col("hi").alias("a"), F.col("_m").alias("b")))), "links")
    roots = edges.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
    return roots.unionByName(edges.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct())


def _canonical(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
