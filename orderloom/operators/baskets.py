"""Find the exact set of item pairs that co-occur in at least two baskets of any size.

Pair generation is quadratic in basket size, so a size threshold separates small and large baskets.
The threshold is raised until the number of baskets above it is at most the threshold itself (the
h-index of the sizes, after Eppstein and Spiro, 2009). Both a small basket's items and an item's
large baskets then fit in a bounded array. Small baskets generate pairs directly. Large baskets are
counted by intersecting the two items' arrays, and generate candidate pairs only where they overlap.
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    ceil,
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from orderloom.operators.joins import (
    lookup_join,
    semi_join,
    repartitioned_join,
    anti_join,
)
from orderloom.storage.scratch import materialize

MAX_SMALL_BASKET_SIZE = 256

_MIN_PAIRS_PER_MEMBER_TO_PRUNE = 4


@dataclass(frozen=True)
class Baskets:
    """Item sets for co-occurrence analysis. In every item pair, ``a`` sorts before ``b``.

    Attributes:
        count: The number of baskets.
        limit: The maximum size of a small basket, which also bounds the number of large baskets.
        members: One row per ``basket`` and ``item``.
        small_members: The members of small baskets. Items that cannot be in a repeated pair may
            be pruned.
        large_baskets: The IDs of each ``item``'s ``large`` baskets, largest basket first. None if
            there are no large baskets.
    """

    count: int
    limit: int
    members: DataFrame
    small_members: DataFrame
    large_baskets: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        basket_col: str,
        item_col: str,
        small_basket_size: int = MAX_SMALL_BASKET_SIZE,
    ) -> Self:
        """Group distinct ``item_col`` values by ``basket_col``. Both columns must be non-null."""
        members = materialize(
            df.select(basket_col, item_col).toDF("basket", "item").distinct()
        )
        sizes = members.groupBy("basket").agg(F.count("*").alias("size"))
        # Safe to collect: N members have fewer than sqrt(2N) distinct basket sizes.
        histogram = dict(sizes.groupBy("size").count().collect())
        count = sum(histogram.values())
        limit = max(small_basket_size, _h_index(histogram))
        pruned_members = _prune_singleton_items(
            members, {size: n for size, n in histogram.items() if size <= limit}
        )
        if max(histogram, default=0) <= limit:
            return cls(count, limit, members, pruned_members, None)

        sizes_with_id = sizes.withColumn("number", monotonically_increasing_id())
        large_basket_sizes = materialize(sizes_with_id.filter(col("size") > limit))
        sorted_baskets = sort_array(collect_list(struct("size", "number")), asc=False)
        grouped_by_item = lookup_join(
            members, large_basket_sizes, "basket", "inner"
        ).groupBy("item")
        large_baskets = materialize(
            grouped_by_item.agg(sorted_baskets["number"].alias("large"))
        )
        return cls(
            count,
            limit,
            members,
            anti_join(pruned_members, large_basket_sizes, "basket"),
            large_baskets,
        )

    def item_counts(self) -> DataFrame:
        """Return the ``count`` of baskets containing each ``item``."""
        return self.members.groupBy("item").count()

    def repeated_pairs(self) -> DataFrame:
        """Return pairs ``a``, ``b`` found in at least two baskets, with their ``shared`` count."""
        candidates = self._small_pairs()
        if self.large_baskets is not None:
            overlap_candidates = self._overlapping_pairs().withColumn("shared", lit(0))
            candidates = candidates.unionByName(overlap_candidates)
        return self._keep_repeated(candidates)

    def spanning_pairs(self) -> DataFrame:
        """Return a subset of the repeated pairs ``a``, ``b`` with the same connected components.

        Items common to two large baskets are linked to their minimum item instead of pairwise.
        """
        pairs = self._keep_repeated(self._small_pairs()).select("a", "b")
        if self.large_baskets is None:
            return pairs
        overlaps = _explode_pairs(self.large_baskets, "large").toDF(
            "b", "first", "second"
        )
        min_items = overlaps.groupBy("first", "second").agg(F.min("b").alias("a"))
        star_edges = lookup_join(overlaps, min_items, ["first", "second"]).filter(
            col("a") < col("b")
        )
        return pairs.unionByName(star_edges.select("a", "b")).distinct()

    def _small_pairs(self) -> DataFrame:
        items = sort_array(collect_list("item")).alias("items")
        baskets = self.small_members.groupBy("basket").agg(items).select("items")
        return _explode_pairs(baskets, "items").withColumn("shared", lit(1))

    def _overlapping_pairs(self) -> DataFrame:
        """Return a superset of the pairs that share two large baskets.

        Such a pair still shares a basket after each item's largest basket is dropped, which
        eliminates a single oversized basket entirely. The remaining baskets are split into blocks,
        and pairs are generated from two blocks at a time.
        """
        remaining_baskets = F.slice("large", 2, self.limit)
        members = self.large_baskets.select(
            "item", explode(remaining_baskets).alias("basket")
        )
        block_counts = members.groupBy("basket").agg(
            ceil(F.count("*") / self.limit).alias("blocks")
        )
        blocks = (
            lookup_join(members, block_counts, "basket")
            .groupBy(
                "basket", "blocks", pmod(xxhash64("item"), "blocks").alias("block")
            )
            .agg(collect_list("item").alias("items"))
        )
        block_ids = explode(sequence(lit(0), col("blocks") - 1)).alias("block")
        replicated_blocks = blocks.select(
            "basket", col("items").alias("visitors"), block_ids
        )
        return (
            repartitioned_join(replicated_blocks, blocks, ["basket", "block"])
            .select(explode("visitors").alias("a"), "items")
            .select("a", explode("items").alias("b"))
            .filter(col("a") < col("b"))
        )

    def _keep_repeated(self, candidates: DataFrame) -> DataFrame:
        """Sum each candidate's small and large basket counts and keep pairs with at least two."""
        pairs = candidates.groupBy("a", "b").agg(F.sum("shared").alias("shared"))
        if self.large_baskets is not None:
            for side in "ab":
                pairs = lookup_join(
                    pairs, self.large_baskets.toDF(side, f"large_{side}"), side
                )
            shared_large_count = zeroifnull(
                array_size(array_intersect("large_a", "large_b"))
            )
            pairs = pairs.select(
                "a", "b", (col("shared") + shared_large_count).alias("shared")
            )
        return pairs.filter(col("shared") >= 2)


def _prune_singleton_items(members: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Drop items that appear in only one basket, since they cannot be in a repeated pair.

    Pruning requires a shuffle, so it is skipped unless there would be several pairs per member.
    """
    num_pairs = sum(
        num_baskets * math.comb(size, 2) for size, num_baskets in histogram.items()
    )
    if num_pairs <= _MIN_PAIRS_PER_MEMBER_TO_PRUNE * sum(
        num_baskets * size for size, num_baskets in histogram.items()
    ):
        return members
    return semi_join(
        members, members.groupBy("item").count().filter("count > 1"), "item"
    )


def _h_index(histogram: dict[int, int]) -> int:
    """Return the largest h such that h baskets have at least h items each."""
    h_index = cumulative_count = 0
    for size in sorted(histogram, reverse=True):
        cumulative_count += histogram[size]
        h_index = max(h_index, min(size, cumulative_count))
    return h_index


def _explode_pairs(df: DataFrame, array_col: str) -> DataFrame:
    """Explode a bounded array column into all element pairs where ``a`` precedes ``b``."""
    passthrough_cols = [name for name in df.columns if name != array_col]
    exploded = df.select(
        *passthrough_cols, array_col, posexplode(array_col).alias("index", "a")
    )
    remaining_elements = F.slice(array_col, col("index") + 2, F.size(array_col))
    return exploded.select(
        *passthrough_cols, "a", explode(remaining_elements).alias("b")
    )
