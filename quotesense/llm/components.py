"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotesense.llm.common import saved


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them and itself: only the larger ones, or only the smaller."""
    around = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))  # a > b throughout
    if larger:
        around = around.unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = around.join(least, "u")
    moved = linked.filter("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")) if larger else \
        linked.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return moved.filter("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node it can reach: ``node``, ``component``.

    ``links`` has two integer columns ``a`` and ``b``, in any order and with repeats.  Each
    round is written to the session's shared folder; the number of rounds grows with the
    logarithm of the longest chain.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .filter("a > b").distinct(), "links")
    state = None
    while True:
        digest = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if digest == state:
            break
        state = digest
        edges = saved(_stars(_stars(edges, larger=True), larger=False), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
