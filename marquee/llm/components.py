"""Connected components of a graph given as a table of links.

Each round links every node's larger neighbours to its smallest one and then does the same
with its smaller neighbours (the large-star and small-star steps). The table never grows
beyond one row per link, nodes with very many links are combined before they are shuffled,
and the number of rounds grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.snapshots import materialize


def _link_to_least(links: DataFrame) -> DataFrame:
    """Replaces (node, other) by (other, least), where least is the smallest of node and
    its neighbours in ``links``."""
    least = links.groupBy("node").agg(F.min("other").alias("low")) \
        .select(F.col("node").alias("of"), F.least("node", "low").alias("least"))
    return links.join(least, F.col("node") == F.col("of")).select("node", "other", "least")


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a bigint, b bigint) to (node, component): the smallest node reachable.

    Only nodes with a link to another node appear, and no component's smallest node does.
    """
    current = materialize(links.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct())
    before = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if tuple(state) == before:
            return current.select("node", F.col("other").alias("component"))
        before = tuple(state)
        both = current.unionByName(current.select(F.col("other").alias("node"),
                                                  F.col("node").alias("other")))
        large = _link_to_least(both).where("other > node") \
            .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        small = _link_to_least(large)
        current = materialize(
            small.select(F.col("other").alias("node"), F.col("least").alias("other"))
            .unionByName(small.select("node", F.col("least").alias("other")))
            .where("node != other").distinct())
