"""Near-duplicate document detection with SimHash.

Fingerprints are split into blocks. Two fingerprints within Hamming distance `d` differ in at most
`d` blocks, so they match on the rest. Joining on every such combination of blocks therefore finds
all similar pairs (Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007).

Fingerprints are deduplicated before the join, so any number of exact duplicates costs one row.
"""

from functools import partial
from itertools import combinations, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    lit,
    lower,
    lpad,
    posexplode,
)

from cartlake.llm.batches import map_rows
from cartlake.llm.groups import find_connected_groups
from cartlake.llm.rows import DOC_KEY, document_key, unpack_rows, join_findings
from cartlake.llm.shingles import split_lowercase_words, hashes, iter_shingles
from cartlake.llm.steps import stored_search
from cartlake.operators.skew import skew_join, lookup
from cartlake.sources.scratch import materialize

BITS = 64
# Blocks per join key. At distance 2 this gives ten keys of at least 38 bits, so unrelated
# documents rarely collide, even among tens of billions.
KEY_BLOCKS = 3


def fingerprint(text: bytes, shingle_words: int) -> tuple[int]:
    """Compute the signed 64-bit SimHash by bitwise majority vote over the text's shingle hashes."""
    hashed = hashes(iter_shingles(split_lowercase_words(text), shingle_words))
    votes = (
        np.unpackbits(hashed.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return (
        int.from_bytes(np.packbits(votes > len(hashed) // 2), "little", signed=True),
    )


def build_key_masks(max_distance: int) -> list[int]:
    """Build signed bit masks so that fingerprints within `max_distance` match on at least one."""
    n_blocks = max_distance + KEY_BLOCKS
    if not KEY_BLOCKS <= n_blocks <= BITS:
        raise ValueError(f"max_distance must be between 0 and {BITS - KEY_BLOCKS}")
    boundaries = [BITS * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    masks = map(sum, combinations(block_masks, KEY_BLOCKS))
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def find_similar_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return `fingerprint` pairs `(a, b)`, with a < b, within Hamming distance `max_distance`."""
    masks = array(*(lit(mask).cast("long") for mask in build_key_masks(max_distance)))
    keyed = fingerprints.select(
        "fingerprint", posexplode(masks).alias("choice", "mask")
    ).select(
        "choice",
        col("fingerprint").bitwiseAND(col("mask")).alias("blocks"),
        "fingerprint",
    )
    left, right = (keyed.withColumnRenamed("fingerprint", side) for side in "ab")
    a, b = col("a"), col("b")
    is_similar = (a < b) & (bit_count(a.bitwiseXOR(b)) <= max_distance)
    return (
        skew_join(left, right, ["choice", "blocks"])
        .filter(is_similar)
        .select(a, b)
        .distinct()
    )


@stored_search
def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    texts = docs.select(document_key().alias(DOC_KEY), "doc_id", "text")
    fingerprint_text = partial(fingerprint, shingle_words=shingle_words)
    doc_fingerprints = materialize(
        map_rows(texts, fingerprint_text, ["text"], "fingerprint long")
    )
    unique_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(DOC_KEY).alias("first"), F.min("doc_id").alias("component_id")
        )
    )
    groups = find_connected_groups(
        find_similar_fingerprints(unique_fingerprints, max_distance)
    )
    grouped = materialize(
        unique_fingerprints.join(
            groups.toDF("fingerprint", "group"), "fingerprint", "left"
        ).withColumn("group", coalesce("group", "fingerprint"))
    )
    representatives = grouped.groupBy("group").agg(
        F.min("first").alias("first"), F.min("component_id").alias("component_id")
    )
    components = lookup(
        grouped.select("fingerprint", "group"), representatives, "group"
    )
    return lookup(doc_fingerprints, components, "fingerprint").select(
        DOC_KEY,
        "doc_id",
        lpad(lower(F.hex("fingerprint")), BITS // 4, "0").alias("fingerprint"),
        "component_id",
        (col(DOC_KEY) == col("first")).alias("kept"),
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, hexadecimal `fingerprint`, `component_id` and `kept` flag.

    Documents are connected when their fingerprints differ in at most `max_distance` bits.
    `component_id` is the smallest id in the connected component, or null if all its ids are null.
    The first document in each component is marked `kept`. Null and blank texts have a zero
    fingerprint and are matched normally. Duplicate rows get the same result, other columns are
    ignored, texts are never truncated, and empty input returns an empty result.
    """
    return _assign_components(docs, shingle_words, max_distance).drop(DOC_KEY)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return one unchanged row per near-duplicate group, even if that row has exact duplicates."""
    keys_to_keep = (
        _assign_components(docs, shingle_words, max_distance)
        .filter("kept")
        .select(DOC_KEY)
        .distinct()
    )
    return unpack_rows(
        join_findings(docs, keys_to_keep, "left_semi").dropDuplicates([DOC_KEY])
    )
