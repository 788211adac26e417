"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import cut_lineage

ROWS_PER_FILE = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is linked to, for each node of ``a``-``b`` edges.

    Alternates two steps until no edge changes: every node hangs its larger
    neighbours, then its smaller ones and itself, on the least node next to it.
    A node of any number of edges stays spread over tasks, since each step takes a
    minimum by key, with partial minima before the shuffle, and joins it back.
    """
    now = cut_lineage(edges.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _digest(now)
    while True:
        parts = state[0] // ROWS_PER_FILE + 8  # no step adds edges, so few edges stay in few files
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = cut_lineage(large.distinct().coalesce(parts))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b")
        now = cut_lineage(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct().coalesce(parts))
        before, state = state, _digest(now)
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
