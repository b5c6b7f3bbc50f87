"""Connected components of an undirected graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerwise.config import write_once


def connected_components(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Label every vertex with the least vertex name of its component.

    ``edges`` has columns ``src`` and ``dst``; ``vertices`` a column ``vertex``
    of the same type (vertices without edges are their own component). Edges with
    a NULL end link nothing.

    Each round links the larger neighbours of every vertex to the least vertex of
    its neighbourhood (large star), then does the same with the smaller ones
    (small star). Both keep components as they are and at least halve long paths,
    so a chain of n vertices needs about log2(n) rounds. At the fixpoint every
    edge leads from a vertex to its label. Each round is written to the shared
    folder, so a lost executor costs part of one round.
    """
    links = write_once(
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("v"), F.least("src", "dst").alias("m"))
        .distinct(),
        "components",
    )
    state = _digest(links)
    while state[0]:
        links = write_once(_small_star(_large_star(links)), "components")
        before, state = state, _digest(links)
        if state == before:
            break
    return vertices.select("vertex").distinct().join(links.withColumnRenamed("v", "vertex"), "vertex", "left").select(
        "vertex", F.coalesce("m", "vertex").alias("label")
    )


def _digest(links: DataFrame) -> tuple:
    """Row count and order-free checksum, to see whether a round changed anything."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("v", "m"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link each neighbour above a vertex to the least vertex of the neighbourhood."""
    both = links.union(links.select(F.col("m").alias("v"), F.col("v").alias("m"))).toDF("u", "n")
    least = both.groupBy("u").agg(F.least(F.min("n"), F.col("u")).alias("least"))
    return both.filter("n > u").join(least, "u").select(F.col("n").alias("v"), F.col("least").alias("m")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each vertex and its smaller neighbours to the least of them."""
    least = links.groupBy("v").agg(F.min("m").alias("least"))
    others = links.join(least, "v").filter("m > least").select(F.col("m").alias("v"), F.col("least").alias("m"))
    return others.union(least.toDF("v", "m")).distinct()
