"""Drop rows matching a key set that is too large to broadcast, without shuffling the table.

A Bloom filter of bounded size is probed during the scan. Only the keys that pass are shuffled, to
identify false positives. The result is therefore exact, however saturated the filter is.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    bit_or,
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    lit,
    shiftrightunsigned,
    sort_array,
    when,
    xxhash64,
)

from orderloom.operators.combine import union_all
from orderloom.operators.joins import sparse_lookup_join
from orderloom.operators.skew import is_broadcastable
from orderloom.storage.scratch import materialize

# A key sets one bit in each word of its block. At this load, the false positive rate is under 0.1%.
_KEYS_PER_BLOCK = 24
_MOST_BLOCKS = 1 << 18
_WORDS = tuple(f"_word{number}" for number in range(7))
_HASH_BITS_PER_WORD = 6
_KEY_SET_MARKER = -1


@dataclass(frozen=True)
class _BloomFilter:
    """A blocked Bloom filter over a ``_key`` column, with ``size`` blocks."""

    blocks: DataFrame
    size: int

    @classmethod
    def of(cls, keys_df: DataFrame) -> Self:
        num_blocks = min(1 + keys_df.count() // _KEYS_PER_BLOCK, _MOST_BLOCKS)
        hashes = keys_df.select(xxhash64("_key").alias("_hash")).withColumn(
            "_block", _block_index(num_blocks)
        )
        word_aggs = (bit_or(mask).alias(word) for word, mask in _bit_masks().items())
        # Shuffling the hashes is cheaper than shuffling a sparse partial filter from every task.
        return cls(
            materialize(hashes.repartition("_block").groupBy("_block").agg(*word_aggs)),
            num_blocks,
        )

    def tested(self, df: DataFrame) -> DataFrame:
        """Add ``_passes``, which is false only if the row's key is definitely not in the filter."""
        hashed = df.withColumn("_hash", xxhash64("_key"))
        joined = hashed.join(
            broadcast(self.blocks), _block_index(self.size) == col("_block"), "left"
        )
        bit_checks = (
            col(word).bitwiseAND(mask).eqNullSafe(mask)
            for word, mask in _bit_masks().items()
        )
        return joined.withColumn("_passes", reduce(and_, bit_checks)).drop(
            "_hash", "_block", *_WORDS
        )


@dataclass(frozen=True)
class KeySet:
    """A key set whose membership test is exact for the tables passed to ``find``.

    Attributes:
        bloom: A Bloom filter containing all the keys.
        lookalikes: The filter's false positives among the tables' keys.
        holders: The indices of the tables that contain any of the keys.
    """

    bloom: _BloomFilter
    lookalikes: DataFrame
    holders: list[int]

    @classmethod
    def find(cls, keys_df: DataFrame, *tables: DataFrame) -> Self:
        """Search all the tables for the keys in a single shuffle. Null keys match each other.

        Each DataFrame must contain only the key column, with the same type.
        """
        bloom = _BloomFilter.of(keys_df := keys_df.toDF("_key"))
        members = keys_df.withColumn("_table", lit(_KEY_SET_MARKER))
        table_keys = (
            df.toDF("_key").withColumn("_table", lit(i)) for i, df in enumerate(tables)
        )
        candidates = (
            bloom.tested(union_all(table_keys)).filter("_passes").drop("_passes")
        )
        key_sources = (
            members.union(candidates)
            .groupBy("_key")
            .agg(collect_set("_table").alias("_in"))
        )

        is_member = array_contains("_in", _KEY_SET_MARKER)
        membership_cols = when(~is_member, col("_key")), when(
            is_member, sort_array("_in")
        )
        membership = materialize(
            key_sources.select(*membership_cols).toDF("_key", "_in").distinct()
        )
        table_indices = {
            i for (i,) in membership.select(explode("_in")).distinct().collect()
        }
        false_positives = membership.filter("_in IS NULL").selectExpr(
            "_key", "true AS _is_lookalike"
        )
        return cls(bloom, false_positives, sorted(table_indices - {_KEY_SET_MARKER}))

    @property
    def moves_rows(self) -> bool:
        """Whether ``dropped_from`` must shuffle rows, as the false positives cannot be broadcast."""
        return not is_broadcastable(self.lookalikes)

    def dropped_from(self, df: DataFrame, *key_cols: Column) -> DataFrame:
        """Drop the rows of a searched table where any of ``key_cols`` is in the set."""
        for key in key_cols:
            flagged = sparse_lookup_join(
                df.withColumn("_key", key), self.lookalikes, "_key"
            )
            df = self.bloom.tested(flagged).filter("NOT _passes OR _is_lookalike")
            df = df.drop("_key", "_passes", "_is_lookalike")
        return df


def _block_index(num_blocks: int) -> Column:
    return shiftrightunsigned("_hash", _HASH_BITS_PER_WORD * len(_WORDS)) % num_blocks


def _bit_masks() -> dict[str, Column]:
    return {
        word: expr(
            f"shiftleft(1L, int(shiftright(_hash, {_HASH_BITS_PER_WORD * number}) & 63))"
        )
        for number, word in enumerate(_WORDS)
    }
