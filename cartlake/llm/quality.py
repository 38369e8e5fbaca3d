"""Quality filtering: two heuristic rules and a likelihood ratio against trusted documents.

Unigrams and bigrams are feature-hashed into slots. The slot counts in trusted documents and in the
full corpus define two multinomials, and a document's score is their mean log ratio over its
n-grams (Xie, Santurkar, Ma and Liang, "Data Selection for Language Models via Importance
Resampling", 2023). There is no resampling: every document at or above the threshold is kept.

Document text is never shuffled, and is processed only with built-in Spark functions.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    log,
    octet_length,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from cartlake.llm.rows import PACKED_ROW, pack_rows, text_or_empty, unpack_rows
from cartlake.llm.steps import with_lookup_column, settled, build_lookup_array
from cartlake.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW_WORDS = 3
SYMBOLS = "[#*$%&|<>]"
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Additive smoothing for each slot's trusted and expected counts, to down-weight rare n-grams.
SMOOTHING = 1.0
# Hold out one in N good documents from the trusted counts to tune the threshold on unseen text.
HELD_OUT_ONE_IN = 4
# Offset of the threshold below the lowest score when no labelled document should be rejected.
MARGIN = 0.1


@dataclass(frozen=True)
class QualityModel:
    """Log ratios for `slots` hash slots, and the minimum score required to keep a document."""

    log_ratios: Column
    slots: int
    threshold: float = -math.inf


def _with_words(df: DataFrame) -> DataFrame:
    """Tokenize `text` into `words` and add hashed `unigrams` and `bigrams`."""
    unigrams = col("unigrams")
    next_unigrams = F.slice(unigrams, 2, size(unigrams))
    return (
        df.withColumn("words", regexp_extract_all("text", lit(r"\S+"), 0))
        .withColumn("unigrams", transform("words", lambda word: xxhash64(word)))
        .withColumn(
            "bigrams", transform(next_unigrams, lambda x, i: xxhash64(unigrams[i], x))
        )
    )


def _ngrams() -> Column:
    return concat("unigrams", "bigrams")


def _filter_repeated(sorted_array: Column, key: Callable[[Column], Column]) -> Column:
    """Return the elements of a sorted array whose key occurs more than once."""
    return F.filter(
        sorted_array,
        lambda x, i: (key(x) == key(get(sorted_array, i + 1)))
        | (key(x) == key(get(sorted_array, i - 1))),
    )


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Add `n_repeat_words`, the number of words covered by windows that repeat within the text.

    For fast sorting, each window is packed into a long: a 32-bit hash in the high bits and its
    start index in the low bits. Only windows with matching hashes are then compared by text.
    """
    unigrams = col("unigrams")
    words = col("words")

    def encode_window(third_unigram: Column, start: Column) -> Column:
        window_hash = xxhash64(col("bigrams")[start], third_unigram)
        return shiftleft(window_hash, 32).bitwiseOR(start.cast("long"))

    def decode_window(key: Column) -> Column:
        start = key.bitwiseAND(0x7FFFFFFF).cast("int")
        window = array_join(F.slice(words, start + 1, REPEAT_WINDOW_WORDS), " ")
        return struct(window.alias("window"), start.alias("start"))

    def get_word_indices(window: Column) -> Column:
        return sequence(window["start"], window["start"] + REPEAT_WINDOW_WORDS - 1)

    keys = transform(
        F.slice(unigrams, REPEAT_WINDOW_WORDS, size("bigrams")), encode_window
    )
    candidates = _filter_repeated(col("stamps"), lambda key: shiftright(key, 32))
    repeats = _filter_repeated(col("suspects"), lambda candidate: candidate["window"])
    repeated_indices = array_distinct(flatten(transform(repeats, get_word_indices)))
    return (
        df.withColumn("stamps", sort_array(keys))
        .withColumn("suspects", sort_array(transform(candidates, decode_window)))
        .withColumn("n_repeat_words", size(repeated_indices).cast("long"))
    )


def _with_quality_metrics(df: DataFrame, model: QualityModel) -> DataFrame:
    """Pack each row and add `BASE_COUNTS`, `base_failed`, `quality_score` and `kept`."""
    non_blank_lines = F.filter(split("text", "\n"), lambda line: line.rlike(r"\S"))
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": octet_length("text")
        - octet_length(regexp_replace("text", SYMBOLS, "")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
    }

    def compute_score(log_ratios: Column) -> Column:
        total = aggregate(
            "ngrams",
            lit(0.0),
            lambda acc, ngram: acc + log_ratios[pmod(ngram, lit(model.slots))],
        )
        return F.round(total / greatest(size("ngrams"), lit(1)), 9)

    metrics = (
        _with_repeat_words(_with_words(pack_rows(df, text=text_or_empty())))
        .withColumn("lines", non_blank_lines)
        .select(
            PACKED_ROW,
            *(count.cast("long").alias(name) for name, count in counts.items()),
            "n_repeat_words",
            _ngrams().alias("ngrams"),
        )
    )
    n_words = col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    passed = ~failed & (col("quality_score") >= model.threshold)
    scored = with_lookup_column(
        metrics, model.log_ratios, "quality_score", compute_score
    )
    return scored.withColumns({"base_failed": failed, "kept": passed})


def find_best_threshold(examples: Sequence[tuple[float, bool]]) -> float:
    """Return the threshold that misclassifies the fewest `(score, is_good)` examples.

    Ties are broken by the widest gap between adjacent scores.
    """
    if not any(is_good for _, is_good in examples):
        return -math.inf
    sorted_examples = sorted(examples)
    errors = sum(not is_good for _, is_good in sorted_examples)
    candidates = []
    prev_score = sorted_examples[0][0] - 2 * MARGIN
    for score, is_good in sorted_examples:
        if score > prev_score:
            candidates.append((errors, prev_score - score, (prev_score + score) / 2))
        errors = errors + (1 if is_good else -1)
        prev_score = score
    return min(candidates)[2]


def _compute_log_ratios(texts: DataFrame, slots: int) -> Column:
    """Compute each slot's log ratio of relative frequency in `is_trusted` texts to all texts."""
    ngrams = _with_words(texts).select("is_trusted", _ngrams().alias("ngrams"))
    counts = materialize(
        settled(ngrams)
        .select("is_trusted", explode("ngrams").alias("ngram"))
        .groupBy(pmod("ngram", lit(slots)).alias("slot"))
        .agg(F.count("*").alias("raw"), count_if("is_trusted").alias("trusted"))
    )
    raw_total, trusted_total = counts.agg(F.sum("raw"), F.sum("trusted")).first()
    expected = col("raw") * ((trusted_total or 0) / (raw_total or 1))
    log_ratio = log((col("trusted") + SMOOTHING) / (expected + SMOOTHING))
    return build_lookup_array(counts.select("slot", log_ratio.alias("value")), slots)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, slots: int = 1 << 16, max_labels: int = 200_000
) -> QualityModel:
    """Fit the log ratios and threshold from `labels` (`doc_id` and a `quality` of 0 or 1).

    Raw counts cover all of `docs`. At most `max_labels` labels with a matching document are used,
    sampled by id hash; this bounds the broadcast size and the number of scores collected to tune
    the threshold. Null labels are ignored, and an id with several labels takes the lowest. If there
    are no good documents to train on, the model rejects nothing.
    """
    id_hash = xxhash64("doc_id")
    valid_labels = labels.filter(col("quality").isNotNull()).select("doc_id", "quality")
    sampled_labels = materialize(
        valid_labels.groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("is_good"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(id_hash, "doc_id")
        .limit(max_labels)
    )
    is_trusted = col("is_good") & (pmod(id_hash, lit(HELD_OUT_ONE_IN)) > 0)
    texts = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_labels), "doc_id", "left")
        .withColumn("is_trusted", coalesce(is_trusted, lit(False)))
    )
    model = QualityModel(_compute_log_ratios(texts, slots), slots)
    held_out = _with_quality_metrics(
        texts.filter(col("is_good").isNotNull() & ~col("is_trusted")), model
    )
    examples = (
        held_out.filter(~col("base_failed"))
        .groupBy(f"{PACKED_ROW}.doc_id", f"{PACKED_ROW}.is_good")
        .agg(F.min("quality_score").alias("score"))
        .select("score", "is_good")
    )
    return QualityModel(
        model.log_ratios, slots, find_best_threshold(examples.collect())
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `BASE_COUNTS`, `base_failed`, `kept` and `quality_score` to every row.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` the
    `SYMBOLS` matches, `n_dup_lines` the non-blank lines that duplicate an earlier one, and
    `n_repeat_words` the words in repeated three-word windows. A text fails the base rules if it has
    fewer than 50 words or more than half of them are in such windows. Otherwise it is kept if its
    score meets the model's threshold.

    Each row is scored independently on its full text, so ids, ties and duplicate rows have no
    effect. Null and empty texts get zero counts and fail. Output columns replace input columns of
    the same name, and empty input returns an empty result.
    """
    return unpack_rows(
        _with_quality_metrics(docs, model),
        *BASE_COUNTS,
        "base_failed",
        "kept",
        "quality_score",
    )


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the input rows that `score_quality` marks as `kept`, unchanged."""
    return unpack_rows(_with_quality_metrics(docs, model).filter("kept"))
