"""Exact id sets stored as bitmaps of 64-bit words, which deduplicate ids implicitly.

Ids are assigned sequentially, so a task's rows fill whole words and up to 64 ids are shuffled or
stored as one row. Sparse ids cost no more than a plain `distinct` would.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
)

from cartlake.functions.names import ColumnOrName, as_column

# Sentinel word index for null ids, beyond that of the largest possible id.
_NULL_WORD = 1 << 57


def bitmap_word_index(id_col: ColumnOrName) -> Column:
    """Return the index of the bitmap word that contains an id."""
    return shiftright(as_column(id_col), 6)


def bitmap_bit_mask(id_col: ColumnOrName) -> Column:
    """Return a 64-bit mask with only the id's bit set."""
    bit_offset = as_column(id_col).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_offset)


def bitmap_cardinality(id_col: ColumnOrName) -> Column:
    """Return an aggregate that counts distinct ids among rows with the same `bitmap_word_index`."""
    return coalesce(bit_count(bit_or(bitmap_bit_mask(id_col))), lit(0))


def id_words(df: DataFrame) -> DataFrame:
    """Encode the non-null `id` values as a bitmap with columns `word` and `bits`."""
    return df.groupBy(bitmap_word_index("id").alias("word")).agg(
        bit_or(bitmap_bit_mask("id")).alias("bits")
    )


def exclude_ids(df: DataFrame, excluded_df: DataFrame, id_col: str) -> DataFrame:
    """Return the rows whose `id_col` value is not in `excluded_df`. Matching is null-safe.

    The excluded ids are broadcast as a bitmap, so `df` is not shuffled.
    """
    word_index = coalesce(bitmap_word_index(id_col), lit(_NULL_WORD))
    bit_mask = coalesce(bitmap_bit_mask(id_col), lit(1))
    bitmap = excluded_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_excluded = (word_index == col("_word")) & (
        bit_mask.bitwiseAND(col("_bits")) != 0
    )
    return df.join(broadcast(bitmap), is_excluded, "left_anti")


def count_distinct_ids(
    df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Count the distinct `id` values in each group of `keys`, as `output_col`."""
    counts_per_word = df.groupBy(*keys, bitmap_word_index("id")).agg(
        bitmap_cardinality("id").alias(output_col)
    )
    return counts_per_word.groupBy(*keys).agg(F.sum(output_col).alias(output_col))
