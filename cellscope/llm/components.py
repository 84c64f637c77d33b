"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stages import stage


def _nearest(edges: DataFrame) -> DataFrame:
    """Each ``u`` with the smallest value among itself and its neighbours."""
    return edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))


def components(edges: DataFrame) -> DataFrame:
    """Label each vertex of ``edges`` (u, v: long) with the smallest vertex it can reach.

    Alternates large-star and small-star steps, which turn every component
    into a star around its smallest vertex in a number of rounds that grows
    with the logarithm of the graph. Every step is a grouped minimum and a join
    on the vertex, so a vertex with very many neighbours is combined map-side
    and its join partition can be split. Returns (vertex, component) for the
    vertices of edges; loops, repeated edges and null ends add nothing.
    """
    edges = stage(
        edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges"
    )
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_nearest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        low = _nearest(large)
        small = (
            large.join(low, "u")
            .select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("e"))
            .select(F.col("e.v").alias("u"), F.col("e.m").alias("v"))
            .where("u <> v")
            .distinct()
        )
        edges = stage(small, "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
    stars = edges.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
    return stars.union(edges.select("v", "v").distinct())
