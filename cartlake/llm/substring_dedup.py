"""Substring deduplication: remove long passages that duplicate an earlier passage.

The first pass clusters similar `paragraphs` with MinHash banding and keeps the first in each
cluster. It cannot detect duplicates that cover only part of a paragraph, so a second pass searches
the remaining text for exact duplicate `passages`.
"""

from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    split,
    struct,
    when,
    xxhash64,
)

from cartlake.llm.batches import map_rows
from cartlake.llm.paragraphs import SimilarityConfig, cluster_paragraphs
from cartlake.llm.passages import cut_windows, repeated_windows
from cartlake.llm.rows import (
    DOC_KEY,
    PACKED_ROW,
    select_keyed_texts,
    updated_text_columns,
    unpack_rows,
    join_findings,
)
from cartlake.llm.steps import stored_search
from cartlake.operators.skew import lookup
from cartlake.sources.scratch import materialize


@stored_search
def _find_duplicate_paragraphs(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Collect the line numbers of duplicate paragraphs into `repeats` for each affected `DOC_KEY`.

    Every paragraph except the first in its cluster is a duplicate.
    """
    lines = (
        select_keyed_texts(docs)
        .select(DOC_KEY, posexplode(split("text", "\n")).alias("line_no", "text"))
        .filter(col("text").rlike(r"\S"))
    )
    hash_cols = {"hash_a": xxhash64("text"), "hash_b": xxhash64(lit(1), "text")}
    id_cols = {"paragraph": monotonically_increasing_id(), **hash_cols}
    paragraphs = materialize(lines.select("text").distinct().withColumns(id_cols))
    clusters = cluster_paragraphs(paragraphs.select("paragraph", "text"), similarity)
    cluster_by_hash = paragraphs.join(clusters, "paragraph", "left").select(
        *hash_cols, coalesce("cluster", "paragraph").alias("cluster")
    )
    occurrences = materialize(lines.withColumns(hash_cols).drop("text"))
    members = materialize(
        lookup(occurrences, cluster_by_hash, list(hash_cols)).drop(*hash_cols)
    )

    position = struct(DOC_KEY, "line_no")
    cluster_stats = members.groupBy("cluster").agg(
        F.min(position).alias("first"), count("*").alias("size")
    )
    candidates = lookup(
        members, cluster_stats.filter(col("size") > 1), "cluster", "inner"
    )
    duplicates = candidates.filter(position != col("first"))
    return duplicates.groupBy(DOC_KEY).agg(collect_set("line_no").alias("repeats"))


def cut_paragraphs(text: bytes, repeats: list[int] | None, min_words: int) -> tuple:
    """Remove runs of consecutive duplicate paragraphs that total at least `min_words` words.

    Returns the remaining text and the counts of removed paragraphs and words.
    """
    if not repeats:
        return text, 0, 0
    lines, removed = text.split(b"\n"), {}
    non_blank_line_nos = (line_no for line_no, line in enumerate(lines) if line.strip())
    for is_duplicate, run in groupby(non_blank_line_nos, set(repeats).__contains__):
        word_counts = {
            line_no: len(lines[line_no].split()) for line_no in run if is_duplicate
        }
        if sum(word_counts.values()) >= min_words:
            removed |= word_counts
    remaining = (line for line_no, line in enumerate(lines) if line_no not in removed)
    return b"\n".join(remaining), len(removed), sum(removed.values())


def dedup_substrings(
    docs: DataFrame,
    min_words: int = 50,
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Remove duplicate passages from each row's `text` and add removal statistics.

    A paragraph is a non-blank line, and is a duplicate unless it is the first in its cluster.
    Consecutive duplicates are removed only if they total at least `min_words` words, so short
    boilerplate phrases are preserved. Then every window of `min_words` words that exactly matches
    an earlier window in the remaining text is removed. Word comparison ignores ASCII case, and
    "earlier" means in a preceding document or earlier in the same one. The added columns are
    `n_removed_paragraphs`, `n_removed_words` and `has_repeats`.

    Null and empty texts are returned unchanged, and texts of any length are searched in full. See
    `cartlake.llm.rows` for how ids, duplicate rows and other columns are handled.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    text = col(PACKED_ROW)["text"]
    # Blank out the packed row's text, preserving nulls, to avoid storing it twice.
    row_without_text = col(PACKED_ROW).withField("text", when(text.isNotNull(), ""))
    joined = join_findings(docs, _find_duplicate_paragraphs(docs, similarity), "left")
    paragraph_deduped = materialize(
        map_rows(
            joined.withColumns({"whole": text, PACKED_ROW: row_without_text}),
            partial(cut_paragraphs, min_words=min_words),
            ["whole", "repeats"],
            "text binary, n_removed_paragraphs long, paragraph_words long",
        )
    )
    windows = repeated_windows(paragraph_deduped.select(DOC_KEY, "text"), min_words)
    passage_deduped = map_rows(
        paragraph_deduped.join(windows.hint("shuffle_hash"), DOC_KEY, "left"),
        partial(cut_windows, length=min_words),
        ["text", "starts"],
        "text binary, passage_words long",
    )
    removed_words = col("paragraph_words") + col("passage_words")
    return unpack_rows(
        passage_deduped,
        "n_removed_paragraphs",
        **updated_text_columns(
            docs, when(text.isNotNull(), col("text").cast("string"))
        ),
        n_removed_words=removed_words,
        has_repeats=removed_words > 0,
    )
