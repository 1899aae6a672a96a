"""A blocked Bloom filter stored as a small DataFrame, built and probed with only SQL functions.

All bits for a key fall in one 256-bit block, so each probe is a single lookup.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from requestlake.llm.frames import unique_column_name

# Cap the filter at 32 MB to bound the broadcast size. This is enough for 16 million keys; beyond
# that the false positive rate rises, but there are still no false negatives.
MAX_BLOCKS = 2**20

_WORDS_PER_BLOCK = 4
_BITS_PER_KEY = 16


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A sparse Bloom filter: `bits` has one row of `words` per non-zero `block`."""

    blocks: int
    bits: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, key: str, count: int, max_blocks: int = MAX_BLOCKS
    ) -> "BlockedBloomFilter":
        """The filter of the column `key`, which holds about `count` different values."""
        num_blocks = min(
            max(1, math.ceil(count * _BITS_PER_KEY / (64 * _WORDS_PER_BLOCK))),
            max_blocks,
        )
        words = array(*map(bit_or, _bit_masks(key))).alias("words")
        return cls(
            num_blocks,
            df.groupBy(_block_index(key, num_blocks).alias("block")).agg(words),
        )

    def possible_hits(self, df: DataFrame, key: str) -> DataFrame:
        """Filter rows by `key` without a shuffle. The false positive rate is about 1 in 700."""
        block_col = unique_column_name(df, "block")
        words_col = unique_column_name(df, "words")
        bits_df = broadcast(self.bits.toDF(block_col, words_col))
        joined_df = df.join(bits_df, _block_index(key, self.blocks) == col(block_col))
        bit_checks = [
            col(words_col)[i].bitwiseAND(mask) == mask
            for i, mask in enumerate(_bit_masks(key))
        ]
        return joined_df.filter(reduce(lambda a, b: a & b, bit_checks)).drop(
            block_col, words_col
        )


def _block_index(key: str, num_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(num_blocks))


def _bit_masks(key: str) -> list[Column]:
    """Return a two-bit mask per block word, taking each position from six bits of a second hash."""

    def bit_mask(index: int) -> Column:
        position = (
            shiftright(xxhash64(key, lit(1)), 6 * index).bitwiseAND(63).cast("int")
        )
        return call_function("shiftleft", lit(1).cast("long"), position)

    return [
        bit_mask(2 * word).bitwiseOR(bit_mask(2 * word + 1))
        for word in range(_WORDS_PER_BLOCK)
    ]
