"""Connected components of a link table, computed with joins in a few rounds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkwing.operators.layout import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every id that occurs in ``links`` (a, b: long).

    Returns (id, root) with root the smallest id reachable.  Links to itself,
    repeated links, either direction and nulls are fine; an empty table gives
    an empty result.  Each round hangs neighbours under their smallest
    neighbour, first from larger ids and then from smaller ones, until the
    table no longer changes; rounds grow with the logarithm of the longest
    chain.  A node with many links is an ordinary skewed join key: its minimum
    is pre-aggregated and only (id, minimum) rows are joined back."""
    ids = links.where("a IS NOT NULL AND b IS NOT NULL")
    edges = materialize(ids.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .distinct(), "components")
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = edges.select(F.col("v").alias("u"), F.col("u").alias("v")).join(low, "u").select(
            F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        larger = materialize(larger, "components")
        low = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(smaller.union(low.select("u", F.col("m").alias("v"))).distinct(), "components")
        before, state = state, _state(edges)
        if state == before:
            break
    nodes = ids.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    return nodes.join(edges, nodes.id == edges.u, "left").select("id", F.coalesce("v", "id").alias("root"))


def _state(edges: DataFrame) -> tuple:
    """Row count and content hash: equal when a round changed nothing."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
    return tuple(row)


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n-1 linked by pairs (a[i], b[i]): each node's smallest reachable node."""
    root = np.arange(n)
    while len(a):
        ra, rb = root[a], root[b]
        open_ = ra != rb
        a, b, ra, rb = a[open_], b[open_], ra[open_], rb[open_]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := root[root], root):
            root = up
    return root
