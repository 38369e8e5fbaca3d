"""Exact deduplication of passages that start or end inside a paragraph.

Paragraph-level similarity misses a passage embedded in otherwise different text, so this module
compares sliding windows. A window's anchor is its single-hash MinHash over shingles half the window
length. Adjacent windows usually share an anchor, so a text has about one anchor per quarter window
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Identical windows have identical anchors, so
only windows with a repeated anchor need to be compared, and no duplicate is missed.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, collect_set, inline, struct

from cartlake.llm.batches import map_rows
from cartlake.llm.rows import DOC_KEY
from cartlake.llm.shingles import rolling_hashes, hash_words, find_word_spans
from cartlake.llm.steps import stored_search
from cartlake.operators.skew import lookup
from cartlake.sources.scratch import materialize


def _compute_anchors(
    word_hashes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's shingle hashes and the anchor of each window."""
    shingles = anchors = rolling_hashes(word_hashes, (length + 1) // 2).view(np.int64)
    num_windows = len(word_hashes) - length + 1
    # Sliding minimum: each step doubles the number of shingles covered.
    while len(anchors) > num_windows:
        step = min(len(shingles) - len(anchors) + 1, len(anchors) - num_windows)
        anchors = np.minimum(anchors[:-step], anchors[step:])
    return shingles, anchors


def _count_anchors(text: bytes, length: int) -> tuple:
    word_hashes = hash_words(text, *find_word_spans(text))
    if len(word_hashes) < length:
        return [], []
    shingles, anchors = _compute_anchors(word_hashes, length)
    sorted_shingles = np.sort(shingles)
    unique_anchors = np.unique(anchors)
    return unique_anchors, sorted_shingles.searchsorted(
        unique_anchors, "right"
    ) - sorted_shingles.searchsorted(unique_anchors)


def _find_candidate_windows(text: bytes, recurring: list[int], length: int) -> tuple:
    word_hashes = hash_words(text, *find_word_spans(text))
    _, anchors = _compute_anchors(word_hashes, length)
    starts = np.flatnonzero(np.isin(anchors, recurring))
    return (
        anchors[starts],
        rolling_hashes(word_hashes, length).view(np.int64)[starts],
        starts,
    )


@stored_search
def repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    """Return, per `DOC_KEY`, the `starts` of `length`-word windows that duplicate an earlier window.

    `texts` must have the columns `DOC_KEY` and `text`. Windows are compared using 128 bits of hash.
    """
    count_fn = partial(_count_anchors, length=length)
    anchor_counts = materialize(
        map_rows(texts, count_fn, ["text"], "anchor array<long>, n array<long>")
    )
    anchors = anchor_counts.select(DOC_KEY, inline(arrays_zip("anchor", "n")))
    totals = anchors.groupBy("anchor").agg(F.sum("n").alias("n"))
    recurring_anchors = materialize(totals.filter(col("n") > 1).select("anchor"))
    candidate_docs = (
        lookup(anchors, recurring_anchors, "anchor", "left_semi")
        .groupBy(DOC_KEY)
        .agg(collect_set("anchor").alias("recurring"))
    )

    windows_by_doc = map_rows(
        texts.join(candidate_docs.hint("shuffle_hash"), DOC_KEY),
        partial(_find_candidate_windows, length=length),
        ["text", "recurring"],
        "anchor array<long>, window array<long>, start array<long>",
    )
    windows = materialize(windows_by_doc).select(
        DOC_KEY, inline(arrays_zip("anchor", "window", "start"))
    )
    position = struct(DOC_KEY, "start")
    first_occurrences = windows.groupBy("anchor", "window").agg(
        F.min(position).alias("first")
    )
    duplicates = lookup(
        windows, first_occurrences, ["anchor", "window"], "inner"
    ).filter(position != col("first"))
    return duplicates.groupBy(DOC_KEY).agg(collect_set("start").alias("starts"))


def cut_windows(
    text: bytes, starts: list[int] | None, length: int
) -> tuple[bytes, int]:
    """Remove the windows at `starts` and return the remaining text and the number of words removed.

    Each removed span runs from its first word to its last, so surrounding whitespace is preserved.
    """
    if not starts:
        return text, 0
    word_starts, word_ends = find_word_spans(text)
    sorted_starts = np.sort(starts)
    is_gap = np.diff(sorted_starts) > length
    span_starts = sorted_starts[np.r_[True, is_gap]]
    span_ends = sorted_starts[np.r_[is_gap, True]] + length - 1
    retained_ranges = zip(
        [0, *word_ends[span_ends]], [*word_starts[span_starts], len(text)]
    )
    return b"".join(text[start:end] for start, end in retained_ranges), int(
        (span_ends - span_starts + 1).sum()
    )
