"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostpulse.llm.common import join_groups


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Every vertex of ``edges`` (u, v) with its smallest neighbour or itself, and its degree."""
    return edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("smallest"), F.count("*").alias("degree"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(vertex, component)`` for every vertex in ``edges`` (long columns ``a`` and ``b``).

    The component is its smallest vertex. Edges are rewired in turn towards the
    smallest neighbour, first from each vertex's larger neighbours and then
    from its smaller ones, until every vertex hangs directly on its component's
    smallest one. The number of turns grows with the logarithm of the longest
    chain; no turn makes more edges than it was given, and no vertex's edges
    have to fit in one task. Rows with a null end are ignored.
    """
    current = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    before = None
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == before:
            return current.select(F.col("u").alias("vertex"), F.col("v").alias("component")).union(
                current.select("v", "v").distinct()
            )
        before = mark
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        outward = join_groups(both, _to_smallest(both), "u", "degree", "v").where("v > u").select(F.col("v").alias("u"), F.col("smallest").alias("v"))
        outward = outward.where("u <> v").distinct().checkpoint()
        inward = join_groups(outward, _to_smallest(outward), "u", "degree", "v")
        inward = inward.select(F.col("v").alias("u"), F.col("smallest").alias("v")).union(inward.select("u", F.col("smallest").alias("v")))
        current = inward.where("u <> v").distinct().checkpoint()
