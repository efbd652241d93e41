"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.text import save


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v") % 1_000_000_007)).first())


def components(edges: DataFrame, write: Callable[[DataFrame, str], DataFrame] = save) -> DataFrame:
    """The least node that each node of ``edges`` (``u``, ``v``, both long) can reach: ``node``, ``root``.

    Every round points nodes at the least neighbour they know, first among greater nodes,
    then among smaller ones, until only stars around the least nodes are left; the number of
    rounds grows with the logarithm of the longest chain.  Each round's edges are written to
    the shared folder by ``write``.  Nodes without an edge to another node do not appear.
    """
    now = write(edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    before = None
    while (state := _state(now)) != before:
        before = state
        both = now.union(now.select("v", "u"))
        # written first, so that the join below can split the many edges of one node over tasks
        least = write(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "least")
        large = write(both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "edges")
        least = write(large.groupBy("u").agg(F.min("v").alias("m")), "least")
        now = write(large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
                   .union(least).distinct(), "edges")
    return now.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        now.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
