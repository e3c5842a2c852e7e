"""Connected components of a table of links, by alternating star steps.

Each step sends every node's links to the smallest node it knows. All work is
joins and minima that combine before they shuffle, so neither a node with very
many links nor a very large component meets in one task. No side of a join is
broadcast, as all grow with the links. Every step is written
to the shared checkpoint folder, which keeps plans short and survives lost
executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.session import materialize


def _linked(edges: DataFrame, keep: str) -> DataFrame:
    """Links from the smallest neighbour of each ``u`` (itself included) to the
    neighbours ``v`` that ``keep`` selects."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (edges.hint("merge").join(least, "u").where(keep).select(F.col("v").alias("u"), F.col("m").alias("v"))
            .where("u != v"))


def _state(edges: DataFrame) -> tuple[int, int]:
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node
    that the links, pairs ``a`` and ``b`` of comparable ids, join to another.

    Repeated links, links in both directions and links of a node to itself
    change nothing; links with a null end are left out.
    """
    edges = materialize(links.where("a != b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = materialize(_linked(both, "v > u").distinct(), "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.hint("merge").join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(moved.unionByName(least.withColumnRenamed("m", "v")).distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
