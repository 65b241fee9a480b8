"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as columns ``node`` and ``component``.

    ``links`` has columns ``a`` and ``b``.  Two steps alternate until nothing
    changes: every node's larger neighbours are linked to its smallest neighbour,
    then its smaller ones are.  The graph turns into stars, and the number of
    rounds grows with the logarithm of the longest chain.  Each round is written
    out, so a lost executor costs a read and not the rounds before.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .where("u > v").distinct())
    before = None
    while True:
        size = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if size == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        before = size
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v")
        large = large.distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(
            F.inline(F.array(F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))))
        edges = materialize(small.where("u > v").distinct())
