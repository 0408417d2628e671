"""A Bloom filter stored as a DataFrame, so that it can scale to any size.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): a key sets one bit in each of the eight 64-bit
words of one row. It is built with a group-by aggregation and probed with an equi-join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasemill.functions.columns import quoted

_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
_BITS_PER_BLOCK = 64 * len(_WORD_COLUMNS)


def _block_index(key: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks))


def _bit_mask_exprs(key: str) -> dict[str, str]:
    """Map each word column to a SQL expression for the key's bit mask in that word."""
    return {
        word: f"shiftleft(1L, int(pmod(xxhash64({quoted(key)}, {seed}), 64)))"
        for seed, word in enumerate(_WORD_COLUMNS)
    }


def build_bloom_filter(df: DataFrame, key: str, bits_per_key: int = 16) -> DataFrame:
    """Build a Bloom filter on the ``key`` column. At 16 bits per key, the false positive rate is about 0.1%."""
    n_keys = df.agg(F.approx_count_distinct(key)).first()[0]
    n_blocks = max(math.ceil(n_keys * bits_per_key / _BITS_PER_BLOCK), 1)
    word_aggs = [
        F.expr(f"bit_or({mask}) AS {word}")
        for word, mask in _bit_mask_exprs(key).items()
    ]
    blocks = df.groupBy(_block_index(key, n_blocks).alias("block")).agg(*word_aggs)
    return blocks.withColumn("n_blocks", F.lit(n_blocks).cast("long"))


def probe_bloom_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, output_column: str
) -> DataFrame:
    """Add a boolean ``output_column`` that is true for every key in the filter and false for most others."""
    first_block = bloom_filter.select("n_blocks").first()
    probes = df.withColumn(
        "block", _block_index(key, first_block[0] if first_block else 1)
    )
    all_bits_set = " AND ".join(
        f"({word} & {mask}) <> 0" for word, mask in _bit_mask_exprs(key).items()
    )
    might_contain = F.expr(all_bits_set).eqNullSafe(True)
    return probes.join(bloom_filter, "block", "left").select(
        *df.columns, might_contain.alias(output_column)
    )
