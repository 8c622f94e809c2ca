"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node of `links`.

    `links` has long columns a and b. Alternates two steps until nothing
    changes: every node passes its smallest neighbour to its larger
    neighbours, then to its smaller ones. Links are replaced, not added, so
    the table never grows, and long chains halve with each turn.
    """
    edges = materialize(_down(links.select(F.greatest("a", "b").alias("u"),
                                           F.least("a", "b").alias("v"))))
    state = _state(edges)
    while True:
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = (both.filter("v > u").join(lowest, "u")
                  .select(F.col("v").alias("u"), F.col("m").alias("v")))
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u")
        edges = materialize(_down(
            smaller.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(smaller.select("u", F.col("m").alias("v")))))
        previous, state = state, _state(edges)
        if state == previous:
            break
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(edges.select("v", "v")).distinct())


def _down(edges: DataFrame) -> DataFrame:
    return edges.filter("u > v").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
