"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the smallest id it can reach.

    Alternates two steps until nothing changes: every id hands its larger neighbours to
    its smallest neighbour, then its smaller ones.  Paths shorten to stars in a number of
    rounds that grows with the logarithm of the longest path.  Neighbours are never
    gathered: a round takes their minimum, which Spark combines before it shuffles, and
    joins it back.  Each round is written to the shared folder.
    """

    def attach(edges: DataFrame) -> DataFrame:
        """Edges (a, b), read as "b is a neighbour of a", with a's smallest neighbour."""
        least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("m", "a"))
        return edges.join(least, "a")

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges, before = stored(edges, "components"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = attach(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Edges now point from a larger to a smaller id.
        small = attach(large.where("a > b").distinct())
        small = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        edges = stored(small, "components")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
