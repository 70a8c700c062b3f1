"""Find near-duplicate vectors with p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

For unit vectors, high cosine similarity means a short Euclidean distance. Each hash table projects
the vectors onto several Gaussian directions and quantizes the results, so similar vectors tend to
share a bucket (``cell``). Exact cosine similarity is computed only within buckets. Identical vectors
are deduplicated first. In oversized buckets, vectors so close to a representative that they must
all be linked form a clique (``crowd``), whose pairs are counted rather than compared.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    exists,
    forall,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    size,
    xxhash64,
    zeroifnull,
)

from orderloom.llm.linking import (
    BLOCK_ROWS,
    NO_CLIQUE,
    link_in_buckets,
    assign_components,
)
from orderloom.llm.steps import settled
from orderloom.operators.combine import union_all
from orderloom.operators.joins import lookup_join
from orderloom.operators.skew import estimate_size_bytes

_FALSE_CANDIDATES_PER_BUCKET = 128
_MIN_PROJECTIONS = 4
_HASH_BATCH_SIZE = 1024
_TABLES_PER_PASS = 3
_MAX_CLIQUES = 256
_ROUNDING_TOLERANCE = 1e-9
_SHUFFLE_BYTES = 1 << 30
# Dot products of multiples of this step are exact, so a vector gets the same buckets in every task.
_QUANTIZATION_STEP = 2.0**-20


@dataclass
class LshTables:
    """A set of LSH ``tables``, each with ``projections`` random projections binned by ``width``."""

    tables: int
    projections: int
    width: float
    seed: int = 0

    def __post_init__(self) -> None:
        self._drawn = {}

    @classmethod
    def sized_for(
        cls, num_vectors: int, min_cosine: float, recall: float, seed: int = 0
    ) -> Self:
        """Choose enough projections for small buckets and tables for ``recall`` at the threshold."""
        distance = max(math.sqrt(2 - 2 * min_cosine), 0.01)
        width = 4 * distance
        p_near, p_unrelated = (
            _collision_probability(width / d) for d in (distance, math.sqrt(2))
        )
        required = math.ceil(
            math.log(_FALSE_CANDIDATES_PER_BUCKET / max(num_vectors, 1), p_unrelated)
        )
        projections = max(required, _MIN_PROJECTIONS)
        tables = math.ceil(math.log1p(-recall) / math.log1p(-(p_near**projections)))
        return cls(tables, projections, width, seed)

    def cells(self, vectors: np.ndarray, tables: range) -> np.ndarray:
        """Return the bucket id of each vector (row) in each of the given tables (column)."""
        span = slice(tables.start * self.projections, tables.stop * self.projections)
        directions, offsets, multipliers = (
            param[..., span] for param in self._draw(vectors.shape[1])
        )
        unit_vectors = _quantize(
            vectors / np.sqrt(np.square(vectors).sum(axis=1, keepdims=True))
        )
        bins = np.floor((unit_vectors @ directions) / self.width + offsets).astype(
            np.int64
        )
        return (
            (bins * multipliers)
            .reshape(len(vectors), len(tables), self.projections)
            .sum(axis=2)
        )

    def _draw(self, dimension: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if dimension not in self._drawn:
            rng = np.random.default_rng(self.seed)
            count = self.tables * self.projections
            directions = _quantize(rng.standard_normal((dimension, count)))
            offsets = rng.random(count)
            multipliers = rng.integers(2**63, size=count)
            self._drawn[dimension] = directions, offsets, multipliers
        return self._drawn[dimension]


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.995,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    ``n_links`` counts the other rows found with a cosine similarity of at least ``min_cosine``,
    computed in double precision. ``component_id`` is the smallest id in the row's connected
    component, and the vector with that id is marked ``kept``.

    An ``embedding`` that is null, empty or zero, or has a null or non-finite element, has no links.
    Vectors of different dimensions are never linked. Duplicate rows are linked to each other. A row
    with a null id is linked as usual but never kept. Other columns are ignored, and empty input
    produces empty output.

    Args:
        embeddings: DataFrame with ``vec_id`` and ``embedding``.
        min_cosine: Minimum cosine similarity for a link. Must be above 0.
        recall: Probability of finding a pair at exactly ``min_cosine``, regardless of input size.
            More similar pairs are found with higher probability.
        seed: Seed for the random projections.
        block_rows: Buckets with more vectors than this are split across tasks.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine must be in (0, 1] and recall in (0, 1)")
    rows = embeddings.select("vec_id", "embedding")
    nodes = settled(
        rows.filter(_is_finite_nonzero("embedding"))
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    hashing = LshTables.sized_for(nodes.count(), min_cosine, recall, seed)
    nodes = _assign_cliques(nodes, hashing, min_cosine, block_rows)

    # Each hash table shuffles all vectors, so process only a few tables per pass on large inputs.
    per_pass = max(
        _TABLES_PER_PASS, _SHUFFLE_BYTES // max(estimate_size_bytes(nodes), 1)
    )
    passes = (
        range(hashing.tables)[i : i + per_pass]
        for i in range(0, hashing.tables, per_pass)
    )
    bucket_key = ["table", "dimension", "cell"]
    find_links = partial(_find_new_links, hashing, min_cosine)
    bucketed_dfs = (_assign_buckets(nodes, hashing, tables) for tables in passes)
    bucket_links = [
        link_in_buckets(df, bucket_key, find_links, block_rows) for df in bucketed_dfs
    ]
    links = union_all([_build_clique_links(nodes), *bucket_links])

    with_counts = lookup_join(
        nodes, links.groupBy("node").agg(F.sum("links").alias("links")), "node"
    )
    with_components = lookup_join(with_counts, assign_components(nodes, links), "node")
    component = coalesce("component_id", "first_id", "vec_id").cast("long")
    return lookup_join(rows, with_components, "embedding").select(
        "vec_id",
        (zeroifnull(col("copies") - 1) + zeroifnull("links")).alias("n_links"),
        component.alias("component_id"),
        coalesce(col("vec_id") == component, lit(False)).alias("kept"),
    )


def _is_finite_nonzero(column: str) -> Column:
    is_finite = forall(column, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return is_finite & exists(column, lambda x: x != 0)


def _assign_cliques(
    nodes: DataFrame, hashing: LshTables, min_cosine: float, block_rows: int
) -> DataFrame:
    """Assign a clique (``crowd``) to vectors within half the threshold angle of a bucket's leader.

    Only the largest oversized buckets get a leader (a representative vector). All other pairs are
    compared as usual.
    """
    buckets = _assign_buckets(nodes, hashing, range(1)).groupBy("dimension", "cell")
    leader = min_by("embedding", xxhash64("embedding")).alias("leader")
    oversized = buckets.agg(F.count("*").alias("rows"), leader).filter(
        col("rows") > block_rows
    )
    largest = oversized.orderBy(desc("rows"), "cell").limit(_MAX_CLIQUES).toArrow()
    leaders = largest["leader"].combine_chunks()
    min_leader_cosine = math.sqrt((1 + min_cosine) / 2) + _ROUNDING_TOLERANCE

    @arrow_udf("int")
    def find_cliques(vectors: pa.Array) -> pa.Array:
        clique_ids = np.full(len(vectors), NO_CLIQUE, np.int32)
        for (indices, matrix), (leader_ids, leader_matrix) in product(
            _batch_by_dimension(vectors), _batch_by_dimension(leaders)
        ):
            if matrix.shape[1] == leader_matrix.shape[1]:
                is_near = (
                    _cosine_similarities(matrix, leader_matrix) >= min_leader_cosine
                )
                clique_ids[indices] = np.where(
                    is_near.any(axis=1), leader_ids[is_near.argmax(axis=1)], NO_CLIQUE
                )
        return pa.array(clique_ids)

    if not len(leaders):
        return nodes.withColumn("crowd", lit(NO_CLIQUE))
    return settled(nodes.withColumn("crowd", find_cliques("embedding")))


def _build_clique_links(nodes: DataFrame) -> DataFrame:
    """Build the links within each clique, where all pairs match by the triangle inequality."""
    members = nodes.filter(col("crowd") != NO_CLIQUE)
    cliques = members.groupBy("crowd").agg(
        F.min("node").alias("root"), F.sum("copies").alias("n")
    )
    return lookup_join(members, cliques, "crowd").selectExpr(
        "node", "root", "n - copies AS links"
    )


def _assign_buckets(nodes: DataFrame, hashing: LshTables, tables: range) -> DataFrame:
    """Emit each row once per hash ``table``, with its ``dimension`` and bucket id (``cell``)."""

    @arrow_udf("array<long>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        buckets = np.empty((len(vectors), len(tables)), np.int64)
        for indices, matrix in _batch_by_dimension(vectors):
            buckets[indices] = hashing.cells(matrix, tables)
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * len(tables), buckets.ravel()
        )

    hashed = nodes.select(
        "*", posexplode(hash_vectors("embedding")).alias("table", "cell")
    )
    key_columns = {"table": col("table") + tables.start, "dimension": size("embedding")}
    return hashed.withColumns(key_columns)


def _find_new_links(
    hashing: LshTables,
    min_cosine: float,
    rows: pa.RecordBatch,
    left: slice,
    right: slice,
) -> np.ndarray:
    """Flag similar pairs that share no bucket in an earlier table, so each is counted once."""
    vectors = _to_scaled_matrix(rows["embedding"])
    linked = _cosine_similarities(vectors[left], vectors[right]) >= min_cosine
    if left == right:
        np.fill_diagonal(linked, False)
    if linked.any():
        left_mask = linked.any(axis=1)
        right_mask = linked.any(axis=0)
        earlier_tables = range(rows["table"][0].as_py())
        is_new = linked[np.ix_(left_mask, right_mask)]
        left_buckets = hashing.cells(vectors[left][left_mask], earlier_tables)
        right_buckets = hashing.cells(vectors[right][right_mask], earlier_tables)
        for table in earlier_tables:
            is_new &= left_buckets[:, table, None] != right_buckets[:, table]
            if not is_new.any():
                break
        linked[np.ix_(left_mask, right_mask)] = is_new
    return linked


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_norm_products = np.outer(
        np.square(left).sum(axis=1), np.square(right).sum(axis=1)
    )
    return (left @ right.T) / np.sqrt(squared_norm_products)


def _batch_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield size-limited batches of same-dimension vectors as ``(indices, matrix)`` pairs."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        for batch_indices in np.array_split(
            indices, math.ceil(len(indices) / _HASH_BATCH_SIZE)
        ):
            yield batch_indices, _to_scaled_matrix(vectors.take(batch_indices))


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack same-dimension vectors as rows, scaled by powers of two so squares cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.round(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP


def _collision_probability(ratio: float) -> float:
    """Return a pair's collision probability for one projection, given bin width / distance."""
    return (
        math.erf(ratio / 2**0.5)
        + math.expm1(-(ratio**2) / 2) * (2 / math.pi) ** 0.5 / ratio
    )
