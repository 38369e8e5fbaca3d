"""Bloom filters that identify rows that cannot match a join, without shuffling them."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, lit, pmod, xxhash64

from cartlake.operators.idsets import bitmap_bit_mask, id_words, bitmap_word_index

# Filter size in bits, which caps the broadcast at 2**22 64-bit words. The false positive rate is
# 0.4% for a million keys and 31% for a hundred million.
BLOOM_FILTER_BITS = 1 << 28


class BloomSplit(NamedTuple):
    """Possible matches (`suspects`) and definite non-matches (`others`) of a Bloom filter."""

    suspects: DataFrame
    others: DataFrame


def _build_bloom_filter(
    build_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return the filter's broadcast bitmap and the join condition that probes it."""
    bit_index = pmod(xxhash64(*keys), lit(BLOOM_FILTER_BITS))
    bloom_filter = broadcast(
        id_words(build_df.select(bit_index.alias("id"))).toDF("_word", "_bits")
    )
    might_contain = (bitmap_word_index(bit_index) == col("_word")) & (
        bitmap_bit_mask(bit_index).bitwiseAND(col("_bits")) != 0
    )
    return bloom_filter, might_contain


def split_by_bloom_filter(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> BloomSplit:
    """Split `df` using a Bloom filter built from the keys of `build_df`, which can be any size.

    The key columns must have the same types on both sides. Matching is null-safe.
    """
    bloom_filter, might_contain = _build_bloom_filter(build_df, keys)
    return BloomSplit(
        df.join(bloom_filter, might_contain, "left_semi"),
        df.join(bloom_filter, might_contain, "left_anti"),
    )


def flag_bloom_matches(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Like `split_by_bloom_filter`, but scan once and flag possible matches in `output_col`."""
    bloom_filter, might_contain = _build_bloom_filter(build_df, keys)
    flagged = df.join(bloom_filter, might_contain, "left").withColumn(
        output_col, isnotnull("_word")
    )
    return flagged.drop(*bloom_filter.columns)
