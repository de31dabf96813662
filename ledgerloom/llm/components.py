"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.frames import store, store_result


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``edges``.

    A distributed union-find: each round points a node's larger neighbours, then its
    smaller ones, to its smallest neighbour, until every component is a star.  The number
    of rounds grows with the logarithm of the nodes.  Minima are combined before the
    shuffle, so a node with very many edges is no burden.  Self-loops and repeated edges
    are allowed; edges with a null end are ignored; no edges give no rows.
    """
    return store_result("components", lambda: _stars(edges, a, b))


def _stars(edges: DataFrame, a: str, b: str) -> DataFrame:
    loops = edges.where(F.col(a) == F.col(b)).select(F.col(a).alias("node"))
    current = store(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct(),
        "component-edges",
    )
    state = _state(current)
    while state[0]:
        both = current.select(F.col("high").alias("u"), F.col("low").alias("v")).union(current.select("low", "high"))
        smallest = both.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("m"))
        large = both.join(smallest, "u").where("v > u").select(F.col("v").alias("high"), F.col("m").alias("low"))
        target = large.groupBy("high").agg(F.min("low").alias("m"))
        small = large.join(target, "high").select(F.col("low").alias("high"), F.col("m").alias("low"))
        following = store(
            small.where("high != low").union(target.select("high", F.col("m").alias("low"))).distinct(),
            "component-edges",
        )
        previous, state = state, _state(following)
        current = following
        if state == previous:
            break
    stars = current.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = current.select(F.col("low").alias("node")).union(loops).distinct().join(stars, "node", "left_anti")
    return stars.union(roots.select("node", F.col("node").alias("component")))
