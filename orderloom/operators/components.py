"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration rehashes the nodes and merges each one into its lowest-hash neighbour, unless its own
hash is lowest. This removes a constant fraction of the nodes regardless of graph shape, so even a
long chain needs only a logarithmic number of progressively cheaper iterations. All steps are
partial aggregations and lookup joins, so a high-degree node's neighbours are never collected in one
task. Once so few edges remain that overhead would dominate, a single task merges the rest.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from orderloom.operators.joins import lookup_join
from orderloom.storage.scratch import materialize, materialize_with_count

MAX_LOCAL_EDGES = 250_000


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return one row per ``node`` in the edges ``a``, ``b``, with its ``component`` label.

    The label is one of the component's nodes. The graph is contracted until it has at most
    ``max_local_edges`` edges.
    """
    edges = materialize(edges.select("a", "b"))
    merge_maps = []
    while True:
        merge_maps.append(
            materialize(_choose_merge_targets(edges, seed=len(merge_maps)))
        )
        edges, num_edges = materialize_with_count(
            _contract_edges(edges, merge_maps[-1])
        )
        if num_edges <= max_local_edges:
            break

    labels = _find_local_components(edges)
    for merge_map in reversed(merge_maps):
        joined = lookup_join(merge_map, labels.toDF("target", "component"), "target")
        labels = joined.select(
            "node", coalesce("component", "target").alias("component")
        )
    return labels


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``target`` it merges into."""

    def hash_rank(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("hash"), col(node_col).alias("id")
        )

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(hash_rank("a"), hash_rank("b")).alias("rank"),
    )
    return endpoints.groupBy("node").agg(F.min("rank")["id"].alias("target"))


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = lookup_join(
            edges, merge_map.toDF(endpoint, f"new_{endpoint}"), endpoint
        )
    non_loop_edges = edges.where(col("new_a") != col("new_b"))
    endpoint_cols = ("new_a", "new_b")
    return non_loop_edges.select(
        least(*endpoint_cols).alias("a"), greatest(*endpoint_cols).alias("b")
    ).distinct()


def _find_local_components(edges: DataFrame) -> DataFrame:
    """Map each node ``a`` of a small graph to its component's minimum node ``b``, in one task."""

    def union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parents = {}

        def find_root(node):
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = parents[parent]
                node = parent
            return node

        for batch in batches:
            for edge in batch.itertuples(index=False):
                min_root, max_root = sorted(map(find_root, edge))
                parents[max_root] = min_root
        yield pd.DataFrame(
            [(node, find_root(node)) for node in parents], columns=["a", "b"]
        )

    return edges.coalesce(1).mapInPandas(union_find, edges.schema)
