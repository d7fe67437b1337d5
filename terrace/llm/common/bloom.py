"""A blocked Bloom filter (Putze, Sanders and Singler, 2007) implemented with DataFrame functions only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    shiftright,
    xxhash64,
)

from terrace.llm.common.cluster import materialize

# A block is one cache line of eight 64-bit words. Each key sets one bit per word.
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 32

# Caps the broadcast bitset at 64 MB, regardless of the number of keys.
MAX_BLOCKS = 2**20


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter materialized as one row of bits per block. ``size`` is the block count, a power of two.

    There are no false negatives. The false positive rate is at most about 0.1% for up to 33 million
    keys, and rises gradually beyond that.
    """

    blocks: DataFrame
    size: int

    @classmethod
    def build(
        cls, df: DataFrame, key_hash: Column, max_blocks: int = MAX_BLOCKS
    ) -> BlockedBloomFilter:
        """Size and build a filter from materialized rows' 64-bit hashes. Bits are merged map-side before shuffling."""
        target_blocks = 1 << (df.count() // _KEYS_PER_BLOCK).bit_length()
        size = min(target_blocks, 1 << (max_blocks.bit_length() - 1))
        words = [
            bit_or(_bit_mask(key_hash, i)).alias(f"word_{i}")
            for i in range(_WORDS_PER_BLOCK)
        ]
        return cls(
            materialize(
                df.groupBy(_block_index(key_hash, size).alias("block")).agg(*words),
                "bloom",
            ),
            size,
        )

    def possible_hits(self, df: DataFrame, hash_column: str) -> DataFrame:
        """Return the rows whose key may be in the filter, without a shuffle."""
        # Use an inner join: Spark would push a semi-join below the hash projection and recompute the hash per word.
        return self._probe(df, df[hash_column], "inner").select(df["*"])

    def certain_misses(self, df: DataFrame, hash_column: str) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._probe(df, df[hash_column], "left_anti")

    def _probe(self, df: DataFrame, key_hash: Column, how: str) -> DataFrame:
        bit_checks = [
            self.blocks[f"word_{i}"].bitwiseAND(_bit_mask(key_hash, i)) != 0
            for i in range(_WORDS_PER_BLOCK)
        ]
        return df.join(
            broadcast(self.blocks),
            [_block_index(key_hash, self.size) == self.blocks["block"], *bit_checks],
            how,
        )


def _block_index(key_hash: Column, num_blocks: int) -> Column:
    return xxhash64(key_hash).bitwiseAND(num_blocks - 1)


def _bit_mask(key_hash: Column, word_index: int) -> Column:
    bit_index = shiftright(key_hash, 6 * word_index).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)
