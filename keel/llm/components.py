"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keel.session import shared_root


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest vertex that each vertex of ``edges`` (``a``, ``b``: long) reaches.

    Returns ``vertex`` and ``component`` for all vertices but the smallest of
    each component.  Every round links the neighbours of a vertex to its
    smallest neighbour, first the larger ones and then the smaller ones, until
    each component is a star; the rounds grow with the logarithm of its length.
    """
    shared_root(edges.sparkSession)  # where checkpoints go
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        inner = edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = inner.union(lowest.select("a", F.col("low").alias("b"))).where("a <> b").distinct().checkpoint()
