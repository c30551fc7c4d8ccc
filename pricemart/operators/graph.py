"""Connected components of links and of "shares a key" relations.

Components are found by alternating star contraction. One half-step links all
larger neighbours of a node to its least neighbour, the other does the same
with the node and its smaller neighbours. Paths shorten by a factor at each
step, so the number of passes grows with the logarithm of the longest chain.
Nodes that share a key are linked through the key's least node: pairs of nodes
are never formed, so a key shared by millions of nodes costs one partial
aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.tables import checkpoint_root


def linked_components(links: DataFrame) -> DataFrame:
    """(`a`, `b`) links -> (`node`, `component`), the component being the least
    node reachable. Links to null or to the node itself count for nothing, so
    a node without another link is not in the result."""
    checkpoint_root(links.sparkSession)
    pair = lambda a, b: (F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    stars = links.where("a != b").select(*pair("a", "b")).distinct().checkpoint()
    mark = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = both.join(least, "a").where("b > a").select("b", F.least("a", "least").alias("least")).where("b != least")
        large = large.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        moved = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        # The same set of links as before: every node points at its component.
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        mark = now


def connected_components(memberships: DataFrame) -> DataFrame:
    """(`node`, `key`) memberships -> (`node`, `component`), the component being
    the least node (by code point) reachable through shared keys."""
    held = memberships.select("node", "key").distinct()
    least = held.groupBy("key").agg(F.min("node").alias("least"))
    links = held.join(least, "key").select(F.col("node").alias("a"), F.col("least").alias("b"))
    found = linked_components(links)
    return held.select("node").distinct().join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
