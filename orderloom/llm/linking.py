"""Link similar nodes within buckets and find the resulting connected components.

Candidate pairs are never materialized as rows. Each task compares them in memory, one tile at a
time, and emits each linked node's link count and component root within that tile. Buckets too large
for one tile are split into blocks, with a tile for every pair of blocks, so no pair is missed.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from orderloom.llm.batches import rebatch_by_group
from orderloom.llm.steps import settled
from orderloom.operators.components import connected_components
from orderloom.operators.joins import lookup_join

BLOCK_ROWS = 512
NO_CLIQUE = -1

# Takes a tile's rows and its left and right slices, and returns a boolean matrix of linked pairs.
PairPredicate = Callable[[pa.RecordBatch, slice, slice], np.ndarray]


def link_in_buckets(
    members: DataFrame,
    bucket_cols: Sequence[str],
    predicate: PairPredicate,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compare the pairs in each bucket and return ``node``, ``root`` and ``links`` per tile.

    ``members`` has one row per ``node`` and bucket. ``links`` is the sum of ``copies`` over the
    node's neighbours in the tile, and ``root`` is the root of its component in that tile.
    Nodes with the same ``crowd``, other than ``NO_CLIQUE``, form a known clique. The caller is
    responsible for pairs within a clique.
    """
    tile_cols = [*bucket_cols, "low", "high"]

    def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, tile_cols):
            tiles = (
                batch[start:stop]
                for start, stop in pairwise(offsets)
                if stop - start > 1
            )
            if link_batches := [
                links for tile in tiles if (links := _link_tile(tile, predicate))
            ]:
                yield pa.concat_batches(link_batches)

    # Compute cost grows much faster than row count, so prevent coalescing of small partitions.
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiled_df = _assign_tiles(members, bucket_cols, block_rows).repartition(
        num_partitions, *tile_cols
    )
    sorted_df = tiled_df.sortWithinPartitions(*tile_cols, "block", "node")
    return settled(sorted_df.mapInArrow(link_tiles, "node long, root long, links long"))


def assign_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each linked ``node`` a ``component_id``: the minimum ``first_id`` in its component."""
    edges_df = (
        links.filter("node != root").select("node", "root").distinct().toDF("a", "b")
    )
    labels_df = settled(
        lookup_join(
            connected_components(edges_df), nodes.select("node", "first_id"), "node"
        )
    )
    min_ids_df = labels_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return settled(
        lookup_join(labels_df, min_ids_df, "component").select("node", "component_id")
    )


def _assign_tiles(
    members: DataFrame, bucket_cols: Sequence[str], block_rows: int
) -> DataFrame:
    """Assign each member a ``block`` and replicate it to that block's (``low``, ``high``) tiles.

    A bucket's largest clique gets its own *inner* blocks, which pair only with the *outer* blocks.
    """
    clique_size = when(col("crowd") != NO_CLIQUE, col("count"))
    clique_counts_df = members.groupBy(*bucket_cols, "crowd").count()
    bucket_sizes_df = clique_counts_df.groupBy(*bucket_cols).agg(
        F.sum("count").alias("rows"),
        max_by("crowd", clique_size).alias("main_crowd"),
        zeroifnull(F.max(clique_size)).alias("inner_rows"),
    )
    layouts_df = bucket_sizes_df.filter(col("rows") > block_rows).select(
        *bucket_cols,
        "main_crowd",
        ceil(col("inner_rows") / block_rows).alias("inner"),
        ceil((col("rows") - col("inner_rows")) / block_rows).alias("outer"),
    )

    num_inner = zeroifnull("inner")
    num_outer = coalesce("outer", lit(1))
    is_inner = col("crowd") == col("main_crowd")
    node_hash = xxhash64("node")
    assigned_df = lookup_join(members, settled(layouts_df), bucket_cols).select(
        *members.columns,
        when(is_inner, num_outer + pmod(node_hash, num_inner))
        .otherwise(pmod(node_hash, num_outer))
        .alias("block"),
        when(is_inner, num_outer).otherwise(num_outer + num_inner).alias("partners"),
    )
    other_block = explode(sequence(lit(0), col("partners") - 1))
    paired_df = assigned_df.filter("partners > 0").withColumn("other", other_block)
    tile_coords = {"low": least("block", "other"), "high": greatest("block", "other")}
    return paired_df.withColumns(tile_coords).drop("partners", "other")


def _link_tile(tile: pa.RecordBatch, predicate: PairPredicate) -> pa.RecordBatch | None:
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    right_start = int(np.searchsorted(tile["block"].to_numpy(), high))
    left = slice(0, len(tile) if low == high else right_start)
    src, dst = np.nonzero(predicate(tile, left, slice(right_start, len(tile))))
    dst = dst + right_start
    cliques = tile["crowd"].to_numpy()
    is_new = (src < dst) & (
        (cliques[src] != cliques[dst]) | (cliques[src] == NO_CLIQUE)
    )
    src, dst = src[is_new], dst[is_new]
    if not len(src):
        return None

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])
    roots = nodes[_find_component_roots(len(tile), src, dst)]
    return pa.record_batch({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's connected component, given an edge list."""
    labels = np.arange(num_nodes)
    while (is_unmerged := labels[src] != labels[dst]).any():
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
