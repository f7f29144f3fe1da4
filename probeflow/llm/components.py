"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probeflow.llm.text import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges(a, b)`` can reach.

    Returns ``(node, component)`` for every node but the smallest of its
    component.  Each round hangs nodes below the smallest neighbour, first
    larger neighbours, then smaller ones, until every component is a star; long
    chains shrink by half or more a round.  Self-loops, repeated edges and
    edges with a null end change nothing.
    """
    current = saved(_links(edges), "components")
    before = None
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        around = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("m"))
        up = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        up = saved(_links(up), "components")
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        current = saved(_links(down.unionByName(least.withColumnRenamed("m", "b"))), "components")


def _links(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger end."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
