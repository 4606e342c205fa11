"""Connected groups of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxset.session import stage


def connected_groups(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``node`` and ``group`` (its smallest node) for edges ``a``, ``b`` of longs.

    Each round hangs the neighbours of every node on the smallest of them, first
    the larger ones, then the smaller ones, until only stars around the
    smallest nodes are left. The number of rounds grows with the logarithm of
    the longest path. Nodes only linked to themselves are left out."""
    def state(df):
        row = df.agg(F.count("*").alias("n"), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 40)))
                     .alias("h")).first()
        return row["n"], row["h"]

    edges = stage(edges.where("a != b").select(F.greatest("a", "b").alias("a"),
                                              F.least("a", "b").alias("b")).distinct(), "edges")
    before = state(edges)
    for _ in range(max_rounds):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stage(small.unionByName(least.withColumnRenamed("m", "b")).distinct(), "edges")
        now = state(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("group")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("group")).distinct())
