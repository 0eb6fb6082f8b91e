"""A blocked Bloom filter stored as a DataFrame, built and probed with Spark built-ins.

Based on Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters" (2007). All
bits of a key lie in one block of eight 64-bit words, so a probe is one join on the block number.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.frames import get_partition_count, materialize
from starloom.operators.skew import BROADCAST_BYTES, skew_join

_WORDS = tuple(f"word_{index}" for index in range(8))
_BLOCK_BITS = 64 * len(_WORDS)
_BLOCK_ROW_BYTES = _BLOCK_BITS // 8 + 32


def _hash_key(key: Column, n_blocks: int) -> list[Column]:
    block = F.pmod(F.xxhash64(key), F.lit(n_blocks))
    return [block.alias("block"), F.xxhash64(F.lit("bits"), key).alias("bits")]


def _bit_mask(word_index: int) -> Column:
    """Return the key's single-bit mask for a word, selected by six bits of its hash."""
    return F.expr(
        f"shiftleft(1L, int(shiftrightunsigned(bits, {6 * word_index}) & 63))"
    )


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter of `n_blocks` blocks. `blocks` holds one row per non-empty block."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, rows: DataFrame, key: str, bits_per_key: int = 16
    ) -> BlockedBloomFilter:
        """Build a filter on `key`. The false positive rate is about 0.1% at 16 bits per key."""
        n_blocks = get_partition_count(rows.count() * bits_per_key, _BLOCK_BITS)
        word_aggs = [
            F.bit_or(_bit_mask(index)).alias(name) for index, name in enumerate(_WORDS)
        ]
        hashed_df = rows.select(*_hash_key(F.col(key), n_blocks))
        return cls(materialize(hashed_df.groupBy("block").agg(*word_aggs)), n_blocks)

    def possible_hits(self, rows: DataFrame, key: str) -> DataFrame:
        """Return all rows whose `key` matches the filter, including false positives."""
        probes_df = rows.select(
            F.struct("*").alias("row"), *_hash_key(F.col(key), self.n_blocks)
        )
        if self.n_blocks * _BLOCK_ROW_BYTES <= BROADCAST_BYTES:
            joined_df = probes_df.join(F.broadcast(self.blocks), "block")
        else:
            joined_df = skew_join(probes_df, self.blocks, ["block"])
        bit_checks = (
            F.col(name).bitwiseAND(_bit_mask(index)) != 0
            for index, name in enumerate(_WORDS)
        )
        return joined_df.filter(reduce(operator.and_, bit_checks)).select("row.*")
