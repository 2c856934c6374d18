"""A Bloom filter stored as a table, so it does not have to fit on a single machine.

It is split into blocks of eight 64-bit words (Putze, Sanders and Singler, 2007). A key sets one bit in each word
of one block, so building the filter is an aggregation and probing it is a join.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
_WORD_BITS = 64


def build_filter(df: DataFrame, key: str, bits_per_key: int = 14) -> DataFrame:
    """Build a filter of the non-null ``key`` values. At 14 bits per key the false positive rate is about 1 in 500."""
    keys = df.select(key).dropna()
    distinct_count = keys.agg(F.approx_count_distinct(key)).first()[0]
    num_blocks = max(
        math.ceil(distinct_count * bits_per_key / (len(_WORD_COLUMNS) * _WORD_BITS)), 1
    )
    words = keys.groupBy(_block_index(key, num_blocks).alias("block")).agg(
        *(F.bit_or(_bit_mask(key, w)).alias(w) for w in _WORD_COLUMNS)
    )
    return words.withColumn("blocks", F.lit(num_blocks).cast("bigint"))


def probe_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, which is false only if ``key`` is definitely not in the filter. Keys should be distinct."""
    first_row = bloom_filter.select("blocks").first()
    joined = df.withColumn(
        "block", _block_index(key, first_row.blocks if first_row else 1)
    ).join(bloom_filter, "block", "left")
    all_bits_set = reduce(
        and_,
        (F.col(word).bitwiseAND(_bit_mask(key, word)) != 0 for word in _WORD_COLUMNS),
    )
    return joined.select(
        *df.columns, F.coalesce(all_bits_set, F.lit(False)).alias(output_col)
    )


def _block_index(key: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_blocks))


def _bit_mask(key: str, word: str) -> Column:
    bit_index = F.pmod(F.xxhash64(F.lit(word), key), F.lit(_WORD_BITS)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
