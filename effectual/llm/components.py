"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectual.llm.common import cut


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge.

    ``edges`` has the columns ``src`` and ``dst`` of one orderable type; null
    ends, loops and repeats are ignored.  Returns ``node`` and ``component``,
    the smallest node that ``node`` is connected with.

    Each turn links the larger neighbours of a node to its smallest neighbour,
    then the smaller ones (the large-star and small-star steps), until every
    component is a star around its smallest node.  The number of turns grows
    with the logarithm of the longest path.  Neighbours are never gathered:
    a node's smallest one comes from a pre-aggregated minimum that is joined
    back, so a node with very many edges is only a skewed join key.
    """
    links = cut(_downward(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))))
    state = _state(links)
    while state[0]:
        nearest = (links.union(links.select("b", "a")).groupBy("a").agg(F.min("b").alias("low"))
                   .select(F.col("a").alias("b"), F.least("a", "low").alias("low")))
        large = links.join(nearest, "b").select("a", F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = cut(_downward(small.union(lowest)))
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    """Number and checksum of the links, which stay the same once nothing moves."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
