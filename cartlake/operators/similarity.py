"""Similarity self-join for strings at edit distance 1, without an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    xxhash64,
)

from cartlake.operators.frames import with_suffix


def find_one_edit_pairs(
    df: DataFrame, key: str, text: str, blocking_cols: Sequence[str] = ()
) -> DataFrame:
    """Return all row pairs that match on `blocking_cols` and whose `text` is at edit distance 1.

    `key` must be unique, and `text` must be unique within each block. The result has every input
    column twice, suffixed `_a` and `_b`, with the smaller key on side a. An edit inserts, deletes
    or replaces one code point.

    Two such strings become equal when at most one character is deleted from each, so rows are
    joined on hashes of their single-deletion variants. The number of distinct strings that can
    share a variant depends only on the alphabet and string length, not on the table size.
    """
    text_col = col(text)
    # Deleting at position length + 1 yields the original string.
    deletions = df.withColumn("_cut", explode(sequence(lit(1), length(text_col) + 1)))
    position, one = col("_cut"), lit(1)
    # Any deletion in a run of repeated characters gives the same variant, so delete only the first.
    is_run_start = (position == 1) | (
        text_col.substr(position, one) != text_col.substr(position - 1, one)
    )
    variant_hash = xxhash64(
        *blocking_cols, overlay(text_col, lit(""), position, one)
    ).alias("_variant")
    variants = deletions.filter(is_run_start).select(key, variant_hash)
    key_a, key_b = f"{key}_a", f"{key}_b"
    # Force a sort-merge join: Spark's size estimate ignores the explode, so a broadcast is unsafe.
    candidates = (
        with_suffix(variants, "_a", keep=["_variant"])
        .join(with_suffix(variants, "_b", keep=["_variant"]).hint("merge"), "_variant")
        .filter(col(key_a) < col(key_b))
        .select(key_a, key_b)
        .distinct()
    )
    pairs = candidates.join(with_suffix(df, "_a"), key_a).join(
        with_suffix(df, "_b"), key_b
    )
    for name in blocking_cols:
        pairs = pairs.filter(col(f"{name}_a") == col(f"{name}_b"))
    return pairs.filter(levenshtein(f"{text}_a", f"{text}_b", threshold=1) == 1)
