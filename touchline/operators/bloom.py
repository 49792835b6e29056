"""A distributed Bloom filter, stored as a table so that it can scale beyond a single machine.

Uses the split-block layout (Putze, Sanders and Singler, 2007): each key hashes to one block of eight
64-bit words and sets one bit in each. Building is a bitwise OR per block; probing is an equi-join on the block.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = tuple(f"word_{index}" for index in range(8))
FILTER_SCHEMA = "block bigint, blocks bigint, " + ", ".join(
    f"{word} bigint" for word in WORDS
)

# Two bytes per key, for a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32


def build_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter on ``key``: one row per non-empty block, with the total block count in ``blocks``."""
    num_blocks = F.lit(max(1, math.ceil(df.count() / KEYS_PER_BLOCK))).cast("bigint")
    return df.groupBy(_block(key, num_blocks).alias("block")).agg(
        num_blocks.alias("blocks"),
        *(
            F.bit_or(_bit_mask(key, index)).alias(word)
            for index, word in enumerate(WORDS)
        ),
    )


def probe_filter(
    df: DataFrame, key: str, bloom: DataFrame, output_column: str
) -> DataFrame:
    """Add ``output_column``: false if ``key`` is definitely not in the filter, true if it might be."""
    with_block = df.withColumn(
        "block", _block(key, bloom.agg(F.max("blocks")).scalar())
    )
    bit_checks = (
        F.col(word).bitwiseAND(_bit_mask(key, index)) != 0
        for index, word in enumerate(WORDS)
    )
    might_contain = F.coalesce(F.least(*bit_checks), F.lit(False))
    return with_block.join(bloom, "block", "left").select(
        *df.columns, might_contain.alias(output_column)
    )


def _block(key: str, num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(key), num_blocks)


def _bit_mask(key: str, word_index: int) -> Column:
    return F.expr(f"shiftleft(1L, int(xxhash64({key}, {word_index}) & 63))")
