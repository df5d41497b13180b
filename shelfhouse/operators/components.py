"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020): each
node picks the lowest-hashing node among itself and its neighbours as its representative, and the
edges are contracted onto the representatives. Each iteration is expected to remove at least a
quarter of the nodes, so even a long chain takes O(log n) iterations, each over a smaller graph.
"""

from itertools import count

import pyarrow
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from shelfhouse.operators.joins import join_dimension
from shelfhouse.sources.scratch import materialize, release

SINGLE_TASK_MAX_EDGES = 200_000


def connected_components(
    edges: DataFrame, single_task_max_edges: int = SINGLE_TASK_MAX_EDGES
) -> DataFrame:
    """Return the ``component`` id of each ``node`` in ``edges`` (bigint columns ``a`` and ``b``).

    Once at most ``single_task_max_edges`` edges remain, a single task processes them, which avoids
    a long tail of tiny iterations. High-degree nodes are salted, and the result is materialized.
    """
    mappings = []
    for seed in count():
        mappings.append(materialize(_find_min_neighbours(edges, seed)))
        previous_edges = edges
        edges = materialize(_contract_edges(edges, mappings[-1]))
        if seed:
            release(previous_edges)
        if edges.count() <= single_task_max_edges:
            break

    components = materialize(_union_find_components(edges))
    for mapping in reversed(mappings):
        resolved = join_dimension(
            mapping, components.toDF("joined", "component"), "joined", "left"
        )
        component = coalesce("component", "joined").alias("component")
        components = materialize(resolved.select("node", component))
    return components


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: str) -> Column:
        return xxhash64(lit(seed), node)

    min_endpoint = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", hash_node("offer")).alias("joined")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    remapped = join_dimension(edges, mapping.toDF("a", "new_a"), "a")
    remapped = join_dimension(remapped, mapping.toDF("b", "new_b"), "b")
    endpoints = least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias(
        "b"
    )
    return remapped.filter(col("new_a") != col("new_b")).select(*endpoints).distinct()


def _union_find_components(edges: DataFrame) -> DataFrame:
    """Compute the components of a small graph with union-find in a single task."""

    def union_find(batches):
        parent = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = node = parent[parent[node]]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                parent[find_root(a)] = find_root(b)
        if parent:
            nodes = list(parent)
            yield pyarrow.record_batch(
                {"node": nodes, "component": [find_root(n) for n in nodes]}
            )

    return edges.coalesce(1).mapInArrow(union_find, "node long, component long")
