"""Near-duplicate paragraph clustering using MinHash LSH.

Paragraphs whose signatures match in a band share a bucket. Each is first compared with the bucket's
leader (its smallest ID), which resolves large groups of near duplicates in linear time. Members that
do not match the leader are then compared with the leader's other members in tiles of bounded size,
so no edge between colliding paragraphs is missed. Similarity is always the exact Jaccard similarity
of the shingle sets.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    count,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from cartlake.llm.batches import map_columns, map_rows
from cartlake.llm.groups import find_connected_groups, label_components
from cartlake.llm.shingles import (
    split_lowercase_words,
    hashes,
    rolling_hashes,
    iter_shingles,
    hash_words,
    find_word_spans,
)
from cartlake.llm.steps import stored_search
from cartlake.operators.skew import lookup
from cartlake.sources.scratch import materialize

# Approximate size of one side of a tile, counting each paragraph as its byte length plus overhead.
TILE_BYTES = 1 << 20
PARAGRAPH_OVERHEAD_BYTES = 1024
# Shingles processed per chunk, which bounds matrix size regardless of paragraph length.
CHUNK_SHINGLES = 4096


def tune_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the `(bands, rows)` that detect a pair at `threshold` with probability at least `recall`.

    Among the layouts that fit in `max_hashes`, choose the one with the most rows per band to
    minimize false positives.
    """
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if 1 - (1 - threshold**rows) ** bands >= recall:
                return bands, rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall target for paragraph matching.

    `recall` applies to a pair exactly at the threshold. With the defaults, a pair at 0.9 is missed
    about once in a million times, and identical paragraphs are never missed.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.995
    max_hashes: int = 128

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """One odd multiplier per row of each band, each defining a permutation of the hashes."""
        shape = tune_bands(self.threshold, self.recall, self.max_hashes)
        return (hashes(b"%d" % seed for seed in range(np.prod(shape))) | 1).reshape(
            shape
        )

    def _shingles(self, paragraph: bytes) -> set[bytes]:
        return set(iter_shingles(split_lowercase_words(paragraph), self.shingle_words))

    def band_keys(self, paragraphs: Sequence[bytes]) -> tuple[list[np.ndarray]]:
        """Return one signed key per signature band for each paragraph. Paragraphs must not be blank."""
        text = b" ".join(paragraphs)
        padding = self.shingle_words - 1
        starts, ends = find_word_spans(text)
        paragraph_ends = np.searchsorted(
            starts, np.cumsum([len(paragraph) + 1 for paragraph in paragraphs])
        )
        word_counts = np.diff(paragraph_ends, prepend=0)
        # Zero-pad each paragraph so that one shorter than a shingle still produces a single shingle.
        padded = np.insert(
            hash_words(text, starts, ends), np.repeat(paragraph_ends, padding), 0
        )
        shingle_counts = np.maximum(word_counts - padding, 1)
        run_lengths = np.column_stack(
            [shingle_counts, word_counts + padding - shingle_counts]
        ).ravel()
        (positions,) = np.repeat(
            np.tile([True, False], len(shingle_counts)), run_lengths
        ).nonzero()
        shingle_hashes = rolling_hashes(padded, self.shingle_words)[positions]
        offsets = shingle_counts.cumsum() - shingle_counts
        keys = [
            sum(
                np.minimum.reduceat(shingle_hashes * multiplier, offsets)
                for multiplier in band
            )
            for band in self._multipliers
        ]
        return (list(np.column_stack(keys).view(np.int64)),)

    def are_similar(self, paragraph: bytes, other: bytes) -> tuple[bool]:
        """Check whether the Jaccard similarity of two non-blank paragraphs meets the threshold."""
        shingles = self._shingles(paragraph)
        other_shingles = self._shingles(other)
        overlap = len(shingles & other_shingles)
        return (
            overlap / (len(shingles) + len(other_shingles) - overlap) >= self.threshold,
        )

    def clusters(self, paragraphs: Sequence[bytes]) -> np.ndarray:
        """Label each paragraph with the smallest index in its connected component of similar paragraphs."""
        vocabulary: dict[bytes, int] = {}
        shingle_sets = [
            [
                vocabulary.setdefault(shingle, len(vocabulary))
                for shingle in self._shingles(paragraph)
            ]
            for paragraph in paragraphs
        ]
        sizes = np.array(list(map(len, shingle_sets)))
        row_indices = np.repeat(np.arange(len(shingle_sets)), sizes)
        shingle_ids = np.concatenate(shingle_sets)
        is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
        shared_ids, col_indices = np.unique(shingle_ids[is_shared], return_inverse=True)
        row_indices = row_indices[is_shared]

        overlaps = np.zeros((len(shingle_sets), len(shingle_sets)))
        for start in range(0, len(shared_ids), CHUNK_SHINGLES):
            in_chunk = (col_indices >= start) & (col_indices < start + CHUNK_SHINGLES)
            incidence = np.zeros(
                (len(shingle_sets), min(CHUNK_SHINGLES, len(shared_ids) - start)),
                np.float32,
            )
            incidence[row_indices[in_chunk], col_indices[in_chunk] - start] = 1
            overlaps += incidence @ incidence.T
        is_similar = overlaps / (sizes + sizes[:, None] - overlaps) >= self.threshold
        return label_components(len(shingle_sets), *np.nonzero(np.triu(is_similar, 1)))


@stored_search
def _find_bucket_collisions(
    paragraphs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each `paragraph` with the `leader` (smallest ID) of each of its buckets, excluding self-pairs."""
    signatures = map_columns(
        paragraphs, similarity.band_keys, ["text"], "bands array<long>"
    )
    members = materialize(signatures).select(
        "paragraph", explode("bands").alias("band")
    )
    buckets = members.groupBy("band").agg(
        F.min("paragraph").alias("leader"), count("*").alias("size")
    )
    shared_buckets = materialize(buckets.filter(col("size") > 1).drop("size"))
    candidate_pairs = lookup(members, shared_buckets, "band", "inner").filter(
        "paragraph != leader"
    )
    return candidate_pairs.select("leader", "paragraph").distinct()


def _link_bucket_members(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return edges connecting each unmatched (`is_stray`) member to similar members with its leader.

    For each leader, unmatched members are hash-partitioned into tile rows and all members into tile
    columns. A tile emits one edge per paragraph it connects to another, rather than all pairs.
    """
    size_bytes = octet_length("text").cast("long") + PARAGRAPH_OVERHEAD_BYTES
    grid_sizes = members.groupBy("leader").agg(
        ceil(F.sum(when(col("is_stray"), size_bytes)) / TILE_BYTES).alias("rows"),
        ceil(F.sum(size_bytes) / TILE_BYTES).alias("columns"),
        count("*").alias("size"),
    )
    candidates = lookup(
        members, grid_sizes.filter("rows > 0 AND size > 1"), "leader", "inner"
    )

    def make_tile(row, column):
        return struct(row.alias("row"), column.alias("column"))

    tile_row, tile_column = (
        pmod(xxhash64("paragraph"), dim) for dim in ("rows", "columns")
    )
    column_tiles = transform(
        sequence(lit(0), col("rows") - 1), lambda i: make_tile(i, tile_column)
    )
    row_tiles = transform(
        sequence(lit(0), col("columns") - 1), lambda i: make_tile(tile_row, i)
    )
    tiles = when(col("is_stray"), array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        paragraph_ids = tile["paragraph"].to_numpy()
        root_ids = paragraph_ids[similarity.clusters(tile["text"].to_pylist())]
        return pa.table(
            {
                "a": root_ids[root_ids != paragraph_ids],
                "b": paragraph_ids[root_ids != paragraph_ids],
            }
        )

    return (
        candidates.select(
            "leader", "paragraph", col("text").cast("binary"), inline(tiles)
        )
        .groupBy("leader", "row", "column")
        .applyInArrow(find_tile_edges, "a long, b long")
    )


def cluster_paragraphs(
    paragraphs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `cluster` (connected component) of each `paragraph` that is similar to another.

    `paragraphs` must be materialized, with a unique numeric `paragraph` ID and non-blank `text`.
    """
    pairs = _find_bucket_collisions(paragraphs, similarity)
    candidate_ids = pairs.select(
        explode(array("leader", "paragraph")).alias("paragraph")
    ).distinct()
    texts = materialize(
        paragraphs.join(candidate_ids.hint("shuffle_hash"), "paragraph")
    )

    with_leader = lookup(pairs, texts.toDF("leader", "leader_text"), "leader", "inner")
    text_pairs = with_leader.join(texts, "paragraph").withColumn(
        "own_text", col("text")
    )
    compared = map_rows(
        text_pairs, similarity.are_similar, ["own_text", "leader_text"], "alike boolean"
    )
    members = materialize(compared.withColumn("is_stray", ~col("alike")))

    leader_edges = members.filter("alike").select("leader", "paragraph")
    edges = leader_edges.union(_link_bucket_members(members, similarity))
    return find_connected_groups(edges).toDF("paragraph", "cluster")
