"""Detect near-duplicate documents using SimHash (Charikar, 2002) and a pivot distance table.

Each fingerprint maps to a row of Hamming distances to 64 fixed pivots. By the triangle inequality,
the largest coordinate difference between two rows is a lower bound on the distance between their
fingerprints. Candidate pairs are pruned on this bound, and only the rest are compared bit by bit.

The table also provides the bucket keys for candidate generation. The pivots form 32 pairs, each
differing in its own two bits, so flipping one fingerprint bit changes the distance gap of exactly
one pivot pair. With the pivot pairs split into groups, fingerprints within ``r`` bits have equal
gaps in all but at most ``r`` groups. Each combination that omits ``r`` groups yields a bucket key,
so every close pair shares at least one bucket and the search is exact.
"""

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    coalesce,
    col,
    count,
    explode,
    format_string,
    lit,
)

from orderloom.llm.linking import (
    BLOCK_ROWS,
    NO_CLIQUE,
    link_in_buckets,
    assign_components,
)
from orderloom.llm.steps import (
    settled,
    repartition_for_text,
    sanitized_text,
    filter_by_ids,
    exclude_ids,
)
from orderloom.operators.joins import lookup_join

HASH_SEED = 42

_NUM_PIVOT_PAIRS = 32
_GAP_COLLISION_PROBABILITY = 3 / 8
_MAX_MATCHING_GROUPS = 5
_DENSE_PIVOTS = 8
_SHINGLE_BATCH_SIZE = 50_000

_ELDER_TWINS, _GAP_MIXERS = np.random.default_rng(0).integers(
    2**64, size=(2, _NUM_PIVOT_PAIRS), dtype="u8"
)
_PIVOT_PAIR_MASKS = np.uint64(0b11) << np.arange(0, 2 * _NUM_PIVOT_PAIRS, 2, dtype="u8")
_PIVOTS = np.concatenate([_ELDER_TWINS, _ELDER_TWINS ^ _PIVOT_PAIR_MASKS])


def cluster_by_simhash(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row.

    Texts are split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set
    in the XXH64 hash of more than half the shingles, including duplicates. Fingerprints within
    Hamming distance ``max_distance`` are linked, and ``component_id`` is the minimum id in the
    connected component.

    A text shorter than a shingle counts as one shingle. A null text or one with no words has a zero
    fingerprint, which is linked like any other. Texts are never truncated. Each row is clustered by
    its own text, even if its id is duplicated or null. Other columns are ignored, and empty input
    produces empty output.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    fingerprint = compute_fingerprints(sanitized_text().cast("binary")).alias(
        "fingerprint"
    )
    fingerprints_df = settled(
        repartition_for_text(documents).select("doc_id", fingerprint)
    )
    hex_fingerprint = format_string("%016x", "fingerprint")
    return cluster_fingerprints(fingerprints_df, max_distance).withColumn(
        "fingerprint", hex_fingerprint
    )


def cluster_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 3, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and 64-bit ``fingerprint``."""
    if not 0 <= max_distance < _NUM_PIVOT_PAIRS:
        raise ValueError(f"max_distance must be from 0 to {_NUM_PIVOT_PAIRS - 1}")
    doc_nodes = fingerprints_df.select("doc_id", col("fingerprint").alias("node"))
    distinct_nodes = settled(
        doc_nodes.groupBy("node").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("copies")
        )
    )
    num_groups = _choose_num_groups(distinct_nodes.count(), max_distance, block_rows)

    @arrow_udf("array<long>")
    def compute_bucket_keys(fingerprints: pa.Array) -> pa.Array:
        keys = compute_pivot_buckets(
            pivot_table(fingerprints.to_numpy()), num_groups, max_distance
        )
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
        )

    members = distinct_nodes.select(
        "node", "copies", explode(compute_bucket_keys("node")).alias("cell")
    )
    members = members.withColumn("crowd", lit(NO_CLIQUE))
    edges = link_in_buckets(
        members, ["cell"], partial(_find_close_pairs, max_distance), block_rows
    )
    node_components = lookup_join(
        distinct_nodes, assign_components(distinct_nodes, edges), "node"
    )
    return lookup_join(doc_nodes, node_components, "node").select(
        "doc_id",
        col("node").alias("fingerprint"),
        coalesce("component_id", "first_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the lowest-id document in each ``cluster_by_simhash`` cluster, with all its columns.

    Rows with the same id and text are deduplicated. Rows that share only an id are all kept if that
    id represents a cluster. Rows with a null id are kept.
    """
    clusters = cluster_by_simhash(documents, shingle_words, max_distance)
    id_flags = clusters.groupBy("doc_id").agg(
        bool_and(col("doc_id") != col("component_id")).alias("follows"),
        (count("*") > 1).alias("repeats"),
    )
    duplicate_ids = settled(id_flags.filter("follows OR repeats"))
    unique_documents = exclude_ids(documents, duplicate_ids)
    ids_to_deduplicate = duplicate_ids.filter("follows IS NOT TRUE")
    if ids_to_deduplicate.isEmpty():
        return unique_documents
    return unique_documents.union(
        filter_by_ids(documents, settled(ids_to_deduplicate)).dropDuplicates(
            ["doc_id", "text"]
        )
    )


def pivot_table(fingerprints: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from each fingerprint (row) to each pivot (column)."""
    return np.bitwise_count(fingerprints.view("u8")[:, None] ^ _PIVOTS).view(np.int8)


def compute_pivot_buckets(
    pivot_distances: np.ndarray, num_groups: int, max_distance: int
) -> np.ndarray:
    """Return each row's bucket keys, one per combination that omits ``max_distance`` groups."""
    gaps = (
        pivot_distances[:, :_NUM_PIVOT_PAIRS] - pivot_distances[:, _NUM_PIVOT_PAIRS:]
    ) * _GAP_MIXERS.view(np.int64)
    group_hashes = [
        group.sum(axis=1) for group in np.array_split(gaps, num_groups, axis=1)
    ]
    subsets = combinations(group_hashes, num_groups - max_distance)
    return np.stack([sum(subset) + i for i, subset in enumerate(subsets)], axis=1)


def _choose_num_groups(
    fingerprints: int, max_distance: int, target_bucket_rows: int
) -> int:
    """Choose the number of pivot groups for the target bucket size.

    More groups produce more buckets per fingerprint, each smaller. The edges found are the same.
    """
    for num_matching in range(
        1, min(_MAX_MATCHING_GROUPS, _NUM_PIVOT_PAIRS - max_distance) + 1
    ):
        num_groups = max_distance + num_matching
        if (
            fingerprints
            * _GAP_COLLISION_PROBABILITY
            ** (_NUM_PIVOT_PAIRS * num_matching / num_groups)
            <= target_bucket_rows
        ):
            break
    return num_groups


def _find_close_pairs(
    max_distance: int, rows: pa.RecordBatch, left: slice, right: slice
) -> np.ndarray:
    fingerprints = rows["node"].to_numpy().view("u8")
    pivot_distances = pivot_table(fingerprints)
    left_distances = pivot_distances[left]
    right_distances = pivot_distances[right]
    # The first few pivots prune nearly all pairs, so check the others only for remaining pairs.
    dense_distances = np.ascontiguousarray(pivot_distances[:, :_DENSE_PIVOTS].T)
    is_close = (
        np.abs(dense_distances[:, left, None] - dense_distances[:, None, right]).max(
            axis=0
        )
        <= max_distance
    )
    left_idx, right_idx = np.nonzero(is_close)
    is_candidate = (
        np.abs(left_distances[left_idx] - right_distances[right_idx]).max(axis=1)
        <= max_distance
    )
    is_close[left_idx, right_idx] = is_candidate
    left_idx = left_idx[is_candidate]
    right_idx = right_idx[is_candidate]
    hamming_distances = np.bitwise_count(
        fingerprints[left][left_idx] ^ fingerprints[right][right_idx]
    )
    is_close[left_idx, right_idx] = hamming_distances <= max_distance
    return is_close


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )
