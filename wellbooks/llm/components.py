"""Connected components of links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellbooks.sources.sinks import store_step


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """node and root (its component's smallest node) for every node of ``links`` (a, b).

    Large-star and small-star steps in turn: each node hangs its larger neighbours, then its
    smaller ones, below the smallest node it knows, until all hang below their root. No
    neighbourhood is gathered in one place. Each step is stored below ``folder``.
    """
    def star(edges: DataFrame, large: bool) -> DataFrame:
        both = edges.union(edges.select("b", "a")).toDF("u", "v") if large else edges.select(
            F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        hung = both.join(least, "u").filter(F.col("v") > F.col("u") if large else F.col("v") != F.col("m")).select(
            F.col("v").alias("a"), F.col("m").alias("b"))
        if not large:
            hung = hung.union(least.select("u", "m"))
        return hung.filter("a <> b").distinct()

    edges = store_step(links.select("a", "b").filter("a <> b").distinct(), f"{folder}/links")
    state, step = None, 0
    while True:
        edges = store_step(star(star(edges, True), False), f"{folder}/step-{step}")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state:
            break
        state, step = now, step + 1
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
