"""Connected components of a graph given as a table of edges.

Edges are rewritten into stars round by round: every vertex first hangs its
larger neighbours under the smallest vertex it knows, then its smaller ones.
The number of rounds grows with the logarithm of a component's size, not with
the length of its longest chain.  The smallest neighbour is a grouped minimum,
which combines before its shuffle, so a vertex with very many edges is not
gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.session import cut_lineage


def _hang(edges: DataFrame, keep: str) -> DataFrame:
    """Replace every edge (a, b) that satisfies ``keep`` by (b, smallest of a and its neighbours)."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.where(keep).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) of every vertex that has an edge to another one.

    ``edges`` has two columns of the same orderable type; direction, repeated
    edges, loops and nulls do not matter.  ``component`` is the smallest vertex
    that can be reached.
    """
    a, b = edges.columns
    stars = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    stars, before = cut_lineage(stars), None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hang(both, "b > a").where("a > b").distinct()
        # Downward edges only: the vertex itself and its smaller neighbours all go under the smallest.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
        stars = cut_lineage(small.union(least.select("a", F.col("m").alias("b"))).distinct())
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = stars.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
