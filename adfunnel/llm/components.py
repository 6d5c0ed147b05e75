"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.batches import saved


def nearest(edges: DataFrame) -> DataFrame:
    """The edges ``a``, ``b`` with ``low``, the smallest neighbour of ``a``."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("low")), "a")


def components(edges: DataFrame) -> DataFrame:
    """``a`` and the smallest node ``b`` that it reaches, for every node but the smallest of its component.

    ``edges`` has the long columns ``a`` and ``b``. Alternating large and small
    stars hang each node's neighbours under the smallest of them, which takes
    few passes even for long chains. Each pass is written to the shared folder.
    """
    spark = edges.sparkSession
    edges = saved(spark, edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges
        before = state
        both = edges.union(edges.select("b", "a"))
        large = nearest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        hung = nearest(large).select("a", "low", F.explode(F.array("a", "b")).alias("node"))
        edges = saved(spark, hung.where("node <> low").select(F.col("node").alias("a"), F.col("low").alias("b")).distinct(), "edges")
