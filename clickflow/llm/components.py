"""Connected components of a link table that never leaves the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Alternates the large-star and small-star steps (Kiveris et al., 2014): each round hangs the
    neighbours of a node on their smallest member, which halves the depth of what is left, and
    keeps at most as many links as before. Minima are combined map-side and met again by a
    join that adaptive execution can split, so a node with very many links is no single task.
    Links of a node with itself count as a component of one; rows with a null end are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a IS NOT NULL AND b IS NOT NULL").checkpoint()
    edges = _distinct_pairs(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")))
    before = None
    while True:
        edges = _small_star(_large_star(edges)).checkpoint()
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        if now == before:
            break
        before = now
    roots = edges.select("low").distinct().select(F.col("low").alias("node"), F.col("low").alias("component"))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)


def _distinct_pairs(edges: DataFrame) -> DataFrame:
    return edges.distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Hangs the larger neighbours of each node on the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.where("high > low").select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.min("low").alias("root"))
    smallest = smallest.select("high", F.least("high", "root").alias("root"))
    # A node's larger neighbours are the rows with the node as their low end.
    moved = (edges.join(smallest.withColumnRenamed("high", "low"), "low")
             .select("high", F.col("root").alias("low")))
    return _distinct_pairs(moved)


def _small_star(edges: DataFrame) -> DataFrame:
    """Hangs each node and its smaller neighbours on the smallest of these neighbours."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("root"))
    moved = (edges.join(smallest, "high").where("low > root")
             .select(F.col("low").alias("high"), F.col("root").alias("low")))
    own = smallest.select("high", F.col("root").alias("low"))
    return _distinct_pairs(own.unionByName(moved))
