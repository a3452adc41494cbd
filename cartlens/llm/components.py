"""Distributed connected components for graphs too large for a single machine.

Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the
neighbour ranked first in a pseudo-random ordering. Each new ordering is expected to remove a constant
fraction of the nodes, regardless of topology. Adjacency lists are never collected, so even a node
adjacent to a third of the graph only requires a partial aggregation and a skew join that Spark can split.
"""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.columns import scratch_tables
from cartlens.operators.spreading import prepare_for_skew_join
from cartlens.runtime import checkpoint

# Reusing an ordering contracts a star or dense cluster in two or three passes; a new ordering would only halve it.
_PASSES_PER_ORDER = 4


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column holding the minimum ``name`` in each node's connected component.

    ``nodes`` has a unique, non-null ``node`` and a ``name``. ``edges`` has undirected endpoints ``a``
    and ``b``, and may contain duplicates and self-loops. Null names are ignored.
    """
    with scratch_tables(nodes.sparkSession, "components") as materialize:
        edges = materialize(_normalize_edges(edges))
        merges = []
        for iteration in count():
            if edges.isEmpty():
                break
            merges.append(
                materialize(_find_merge_roots(edges, iteration // _PASSES_PER_ORDER))
            )
            edges = materialize(
                _normalize_edges(
                    _replace_with_roots(
                        _replace_with_roots(edges, "a", merges[-1]), "b", merges[-1]
                    )
                )
            )
        if not merges:
            return nodes.withColumn("component", F.col("name"))

        roots = merges.pop()
        while merges:
            roots = _replace_with_roots(merges.pop(), "root", roots)
        members = materialize(nodes.select("node", "name").join(roots, "node"))
        labels = members.groupBy("root").agg(F.min("name").alias("component"))
        components = checkpoint(
            members.join(prepare_for_skew_join(labels, "root"), "root").select(
                "node", "component"
            )
        )
    return nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "name")
    )


def spanning_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's local edges to one per non-root node, preserving the connected components."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = endpoints[: len(a)], endpoints[len(a) :]
    roots = np.arange(len(nodes))
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        a, b = roots[a], roots[b]
        a, b = a[a != b], b[a != b]
    is_merged = roots != np.arange(len(nodes))
    return nodes[is_merged], nodes[roots[is_merged]]


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical_edges.filter(F.col("a") != F.col("b")).distinct()


def _find_merge_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` that has an edge to the ``root`` it merges into, which may be itself."""
    hash_a, hash_b = (F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab")
    min_endpoint = F.when(hash_a <= hash_b, F.col("a")).otherwise(F.col("b"))
    endpoints = edges.select("a", "b", F.explode(F.array("a", "b")).alias("node"))
    return endpoints.groupBy("node").agg(
        F.min_by(min_endpoint, F.least(hash_a, hash_b)).alias("root")
    )


def _replace_with_roots(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their roots, leaving unmapped nodes unchanged."""
    root_lookup = merges.select(
        F.col("node").alias(column), F.col("root").alias("moved")
    )
    return (
        df.join(root_lookup, column, "left")
        .withColumn(column, F.coalesce("moved", column))
        .drop("moved")
    )
