"""Tests for near-duplicate embeddings and texts against a brute-force all-pairs comparison."""

import math
import random
import re

import numpy as np
import pytest
import xxhash

from orderloom.llm import simhash
from orderloom.llm.embeddings import LshTables, cluster_embeddings
from orderloom.llm.linking import link_in_buckets
from orderloom.operators.combine import create_literal_df
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.llm.corpus import (
    make_edge_case_text,
    documents,
    load_sample_texts,
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
)


def reference_component_labels(ids, adjacency):
    labels = np.array([math.inf if node_id is None else node_id for node_id in ids])
    while (
        labels
        != (
            next_labels := np.minimum(
                labels, np.where(adjacency, labels, np.inf).min(1)
            )
        )
    ).any():
        labels = next_labels
    return [int(label) if label < math.inf else None for label in labels]


def hamming_adjacency_matrix(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= max_distance


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "vec_id long, embedding array<double>")
    )


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64(" ".join(words[start : start + 3]), seed=42).intdigest()
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@pytest.mark.parametrize("shuffle_bytes", [0, 1 << 30], ids=["in passes", "at once"])
def test_embedding_clusters_match_brute_force_on_skewed_data(
    spark, monkeypatch, shuffle_bytes
):
    monkeypatch.setattr("orderloom.llm.embeddings._SHUFFLE_BYTES", shuffle_bytes)
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((300, 32))
    noise_scales = np.repeat([[0.02], [0.2]], [190, 10], axis=0)
    near_duplicates = base_vectors[0] + noise_scales * rng.standard_normal((200, 32))
    chain = np.pad(
        [[math.cos(0.3 * n), math.sin(0.3 * n)] for n in range(9)], ((0, 0), (0, 30))
    )
    matrix = np.vstack(
        [
            base_vectors,
            near_duplicates,
            chain,
            near_duplicates[:30],
            7 * base_vectors[5:30],
        ]
    )
    ids = rng.permutation(len(matrix)).tolist()
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    expected = zip(
        ids,
        adjacency.sum(axis=1) - 1,
        reference_component_labels(ids, adjacency),
        strict=True,
    )
    input_df = make_embeddings_df(spark, zip(ids, matrix.tolist(), strict=True))
    result = cluster_embeddings(input_df, recall=0.9999, block_rows=48)
    assert_rows_equal(
        result,
        [
            (vec_id, degree, label, vec_id == label)
            for vec_id, degree, label in expected
        ],
    )


def test_links_pairs_just_above_cosine_threshold_but_not_below(spark):
    rng, rows = np.random.default_rng(2), []
    for cosine in [0.9001, 0.8999] * 1000:
        base, orthogonal = np.linalg.qr(rng.standard_normal((64, 2))).Q.T
        rows += (
            base.tolist(),
            (cosine * base + math.sqrt(1 - cosine**2) * orthogonal).tolist(),
        )
    result = cluster_embeddings(make_embeddings_df(spark, enumerate(rows)))
    avg_links = dict(
        to_sorted_rows(result.groupBy(result.vec_id % 4 < 2).avg("n_links"))
    )
    assert avg_links[True] >= 0.98 and avg_links[False] == 0


def test_lsh_projections_and_tables_grow_with_row_count():
    small, large = (LshTables.sized_for(size, 0.9, 0.99) for size in (10**4, 10**8))
    assert large.projections > small.projections and large.tables > small.tables


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    valid_rows = [
        (20, [1e300, 0.0]),
        (20, [1e300, 0.0]),
        (None, [1e-300, 0.0]),
        (21, [1.0, 0.0, 0.0]),
    ]
    assert_rows_equal(
        cluster_embeddings(
            make_embeddings_df(spark, [*enumerate(invalid_vectors), *valid_rows])
        ),
        [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 21)]
        + [(20, 2, 20, True), (20, 2, 20, True), (None, 2, 20, False)],
    )
    assert_rows_equal(cluster_embeddings(make_embeddings_df(spark, [])), [])


@pytest.mark.parametrize(("loners", "crowd"), [(600, 0), (30, 5000), (0, 5000)])
def test_oversized_bucket_is_compared_in_bounded_tiles_without_missing_pairs(
    spark, loners, crowd
):
    def link_all_pairs(rows, left, right):
        if len(rows) > 160:
            raise MemoryError
        return np.ones((len(rows), len(rows)), bool)[left, right]

    columns = (
        "id AS node",
        "1L AS copies",
        "0 AS bucket",
        f"if(id < {loners}, -1, 7) AS crowd",
    )
    members = spark.range(loners + crowd).selectExpr(*columns)
    links = link_in_buckets(members, ["bucket"], link_all_pairs, block_rows=50)
    expected = [loners + crowd - 1] * loners + [loners] * crowd
    assert_rows_equal(
        links.groupBy("node").sum("links"),
        [row for row in enumerate(expected) if row[1]],
    )
    assert links.filter(links.node >= loners).count() <= crowd


def test_simhash_clusters_match_brute_force(spark, tiny_exports):
    short_texts = ["One", "one", "one\ttwo", "ONE two", "É b c", "é b c"]
    extra_rows = enumerate(
        [*short_texts, *(make_edge_case_text(seed, 80) for seed in range(20))], 1000
    )
    rows = [*load_sample_texts(tiny_exports), *extra_rows, *make_edge_case_rows()]
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_simhash(text) for _, text in rows]
    hex_fingerprints = [f"{value:016x}" for value in fingerprints]
    labels = reference_component_labels(ids, hamming_adjacency_matrix(fingerprints, 3))
    expected = list(zip(ids, hex_fingerprints, labels, strict=True))
    assert_rows_equal(simhash.cluster_by_simhash(documents(spark, rows)), expected)
    assert_rows_equal(simhash.cluster_by_simhash(documents(spark, [])), [])


@pytest.mark.parametrize("bits", [0, 3, 6])
def test_links_fingerprints_at_hamming_threshold_but_not_above(spark, bits):
    rng = random.Random(bits)
    fingerprints = [0, 2**64 - 1]
    for _ in range(1500):
        flipped_bits = rng.sample(range(64), bits + rng.randint(0, 1))
        fingerprints.append(
            rng.choice([fingerprints[0], *fingerprints[-2:]])
            ^ sum(1 << bit for bit in flipped_bits)
        )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_literal_df(
        spark, enumerate(signed), "doc_id long, fingerprint long"
    )
    result = simhash.cluster_fingerprints(fingerprints_df, bits, block_rows=64).drop(
        "fingerprint"
    )
    assert_rows_equal(
        result,
        list(
            enumerate(
                reference_component_labels(
                    range(len(fingerprints)),
                    hamming_adjacency_matrix(fingerprints, bits),
                )
            )
        ),
    )


@pytest.mark.parametrize("groups", range(4, 9))
def test_similar_fingerprints_share_a_bucket_for_each_group_count(groups):
    rng = np.random.default_rng(groups)
    fingerprints = rng.integers(2**64, size=20_000, dtype="u8")
    flip_masks = np.uint64(1) << rng.integers(
        64, size=(3, len(fingerprints)), dtype="u8"
    )
    tables = map(
        simhash.pivot_table,
        (fingerprints, fingerprints ^ np.bitwise_or.reduce(flip_masks)),
    )
    original_buckets, flipped_buckets = (
        simhash.compute_pivot_buckets(table, groups, 3) for table in tables
    )
    assert (original_buckets == flipped_buckets).any(axis=1).all()
    assert (original_buckets == np.roll(flipped_buckets, 1, axis=0)).any(
        axis=1
    ).mean() < 0.005


def test_deduplication_keeps_one_document_per_cluster_and_preserves_columns(spark):
    rows = [
        (2, make_random_text(1, 40)),
        (1, make_random_text(1, 40).upper()),
        *make_edge_case_rows(),
    ]
    input_df = documents(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(
        input_df.select(input_df.columns[::-1])
    )
    assert deduplicated_df.columns == input_df.columns[::-1]
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        list(zip([1, 9001, 9004, 9005, 9006, 9006, None])),
    )
