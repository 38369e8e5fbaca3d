"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Benchmark items are split into sliding windows of words, each represented as a set of shingles and
their offsets. A document span that contains all but k of the shingles must contain one of any
k + 1, so only the k + 1 rarest in the corpus (the window's prefix) are joined. Length and position
filters then prune spans that extend past either end of the document, and containment is verified
against the actual words.

The implementation uses only Spark's built-in functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from cartlake.llm.rows import (
    DOC_KEY,
    select_keyed_texts,
    text_or_empty,
    unpack_rows,
    join_findings,
)
from cartlake.llm.steps import settled, stored_search
from cartlake.operators.skew import skew_join, lookup
from cartlake.sources.scratch import materialize

# A word is a run of ASCII letters, digits and non-ASCII characters.
SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Maximum number of 8-byte shingle hashes to broadcast. Larger benchmarks use a shuffle join.
MAX_BROADCAST_SHINGLES = 4_000_000


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a document to a benchmark item.

    A window is `window_words` consecutive words of an item, or the whole item if shorter. It
    matches a span of the same length that has at least a `containment` fraction of its shingles at
    the same offsets. A value of 1.0 requires a word-for-word match, regardless of `shingle_words`.
    """

    window_words: int = 10
    shingle_words: int = 5
    containment: float = 1.0

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                "word counts must be positive, and containment above 0 and at most 1"
            )

    def shingle_size(self, window: Column) -> Column:
        """Return the number of words per shingle for a window."""
        return least(F.size(window), lit(self.shingle_words))

    def offsets(self, window: Column) -> Column:
        """Return the start offsets of a window's shingles."""
        return sequence(lit(0), F.size(window) - self.shingle_size(window))

    def may_miss(self, window: Column) -> Column:
        """Return the maximum number of a window's shingles that can be missing from a match."""
        return floor(F.round(F.size(self.offsets(window)) * (1 - self.containment), 9))


def _words(text: Column) -> Column:
    """Split text into lowercase words. A single-character split is far cheaper than a regex."""
    normalized = translate(
        text, UPPER_CASE + SEPARATORS, UPPER_CASE.lower() + " " * len(SEPARATORS)
    )
    return array_remove(split(normalized, " "), "")


def _hash_shingle(
    words: Column, start: Column, size: Column, matching: MatchConfig
) -> Column:
    """Hash `size` words from `start`. `xxhash64` ignores nulls, which avoids slicing the array."""
    word_cols = (
        when(size > offset, get(words, start + offset))
        for offset in range(matching.shingle_words)
    )
    return xxhash64(size, *word_cols)


def _build_item_windows(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return the distinct `(item_id, window)` pairs, where `window` is an array of words."""
    words = col("words")
    items_df = benchmark.select(
        col("item_id").cast("string"), _words(col("text")).alias("words")
    )
    starts = sequence(
        lit(1), greatest(F.size(words) - matching.window_words + 1, lit(1))
    )
    windows = transform(
        starts, lambda start: F.slice(words, start, matching.window_words)
    )
    non_empty_df = settled(items_df).filter(F.size(words) > 0)
    return non_empty_df.select("item_id", explode(windows).alias("window")).distinct()


def _build_window_shingles(
    item_windows_df: DataFrame, matching: MatchConfig
) -> DataFrame:
    window = col("window")
    return (
        item_windows_df.select(window)
        .distinct()
        .withColumn("size", matching.shingle_size(window))
        .withColumn("offset", explode(matching.offsets(window)))
        .withColumn(
            "shingle", _hash_shingle(window, col("offset"), col("size"), matching)
        )
    )


def _find_shingle_hits(
    texts: DataFrame, window_shingles_df: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return `(DOC_KEY, n_words, position, shingle)` for each occurrence of a benchmark shingle."""
    counts_by_size = dict(
        window_shingles_df.groupBy("size").agg(count_distinct("shingle")).collect()
    )
    words = col("words")
    doc_shingles_df = (
        settled(texts.select(DOC_KEY, _words(col("text")).alias("words")))
        .withColumn("size", explode(lit(sorted(counts_by_size)).cast("array<int>")))
        .select("*", posexplode(words).alias("position", "word"))
        .select(
            DOC_KEY,
            F.size(words).alias("n_words"),
            "position",
            _hash_shingle(words, col("position"), col("size"), matching).alias(
                "shingle"
            ),
        )
    )
    benchmark_hashes_df = window_shingles_df.select("shingle").distinct()
    if sum(counts_by_size.values()) <= MAX_BROADCAST_SHINGLES:
        return doc_shingles_df.join(
            broadcast(benchmark_hashes_df), "shingle", "left_semi"
        )
    return lookup(doc_shingles_df, benchmark_hashes_df, "shingle", "left_semi")


def _select_prefix_shingles(
    window_shingles_df: DataFrame, hits_df: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Select each window's k + 1 rarest shingles, where k is the number of misses allowed."""
    frequencies_df = lookup(
        window_shingles_df, hits_df.groupBy("shingle").count(), "shingle"
    )
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "offset"
    )
    ranked_df = frequencies_df.withColumn("rank", row_number().over(by_frequency))
    prefixes_df = ranked_df.filter(col("rank") <= matching.may_miss(col("window")) + 1)
    return prefixes_df.select("shingle", "window", "offset")


def _verify_candidates(
    texts: DataFrame, candidates_df: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Keep the `(DOC_KEY, start, window)` candidates that meet the containment threshold."""

    def is_contained(candidate: Column) -> Column:
        start = candidate["start"]
        window = candidate["window"]
        size = matching.shingle_size(window)
        mismatches = F.filter(
            matching.offsets(window),
            lambda offset: F.slice("words", start + offset + 1, size)
            != F.slice(window, offset + 1, size),
        )
        return F.size(mismatches) <= matching.may_miss(window)

    doc_candidates_df = candidates_df.groupBy(DOC_KEY).agg(
        collect_set(struct("start", "window")).alias("listed")
    )
    joined_df = texts.join(doc_candidates_df.hint("shuffle_hash"), DOC_KEY).select(
        DOC_KEY, "listed", _words(col("text")).alias("words")
    )
    return settled(joined_df).select(DOC_KEY, inline(F.filter("listed", is_contained)))


@stored_search
def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return the `DOC_KEY`, `hit_words` and matched `item_ids` of each contaminated document."""
    texts = select_keyed_texts(docs)
    item_windows_df = materialize(_build_item_windows(benchmark, matching))
    window_shingles_df = materialize(_build_window_shingles(item_windows_df, matching))
    hits_df = materialize(_find_shingle_hits(texts, window_shingles_df, matching))
    prefixes_df = materialize(
        _select_prefix_shingles(window_shingles_df, hits_df, matching)
    )

    start = col("position") - col("offset")
    in_bounds = (start >= 0) & (start + F.size("window") <= col("n_words"))
    candidates_df = skew_join(hits_df, prefixes_df, ["shingle"]).filter(in_bounds)
    matches_df = materialize(
        _verify_candidates(texts, candidates_df.withColumn("start", start), matching)
    )

    matched_positions = sequence("start", col("start") + F.size("window") - 1)
    return (
        skew_join(matches_df, item_windows_df, ["window"])
        .groupBy(DOC_KEY)
        .agg(
            sort_array(array_distinct(flatten(collect_set(matched_positions)))).alias(
                "hit_words"
            ),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add `n_words`, `hit_words`, `item_ids` and a `contaminated` flag to every row.

    `benchmark` needs `item_id` and `text`. Matching is case-insensitive for A-Z. `hit_words` holds
    the zero-based positions of words in any matched window, and `item_ids` holds the matched items,
    sorted as strings. Null text has no words, in both documents and items. An item with a null ID
    still flags documents but is omitted from `item_ids`, and duplicate items are listed once.
    See `cartlake.llm.rows` for how IDs, duplicate rows and other columns are handled.
    """
    n_words = F.size(_words(text_or_empty())).cast("long")
    return unpack_rows(
        join_findings(
            docs,
            _find_benchmark_matches(docs, benchmark, matching),
            "left",
            n_words=n_words,
        ),
        "n_words",
        hit_words=coalesce("hit_words", array().cast("array<int>")),
        item_ids=coalesce("item_ids", array().cast("array<string>")),
        contaminated=col("hit_words").isNotNull(),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that `mark_contamination` would flag, leaving the rest unchanged."""
    return unpack_rows(
        join_findings(
            docs, _find_benchmark_matches(docs, benchmark, matching), "left_anti"
        )
    )
