"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.session import materialize


def _least(pairs: DataFrame) -> DataFrame:
    """For each ``u`` the smallest ``v``, joined back to all its pairs."""
    return pairs.join(pairs.groupBy(F.col("u").alias("at")).agg(F.min("v").alias("m")), F.col("u") == F.col("at")).drop("at")


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id: ``id, component``.

    ``links`` has two columns of ids, in any order; repeated links and links
    to oneself are harmless, links with a null are ignored. Each pass hangs
    the larger neighbours of every id, then the smaller ones, on its smallest
    neighbour; the number of passes grows with the logarithm of the longest
    chain. Minima are aggregated before the shuffle, so an id with very many
    links costs one row per task.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    seen = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        hung = _least(both).where("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct()
        near = _least(hung)
        edges = near.select("u", F.col("m").alias("v")).union(near.select(F.col("v").alias("u"), F.col("m").alias("v"))).where("u <> v").distinct()
        edges = materialize(edges, "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
        seen = now
