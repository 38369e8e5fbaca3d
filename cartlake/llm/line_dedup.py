"""Near-duplicate line removal using an exact set-similarity join.

Each line is represented as the set of its lowercased words. With words ordered by ascending
frequency, two similar lines must share a word in their prefixes (prefix filtering). Candidate pairs
come from an inverted index on the prefix words and are pruned by length and positional filters
(Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008) and by
parity bitmaps (Sandes, Teodoro and Melo, "Bitmap Filter", 2020). The filters have no false
negatives, and the remaining pairs are verified by Jaccard similarity on the original words.

One earlier match is enough to remove a line, so candidates are compared in rounds of increasing
size, and a matched line stops probing in later rounds. A large cluster of near duplicates therefore
costs only a few pairs per line, while an unmatched line is still compared with every candidate.

Lines are tokenized once and stored as four bytes per word. Only the few that pass the filters are
reread from the documents. The module uses only built-in Spark functions, so no Python runs on the
executors.
"""

import math
import operator
from fractions import Fraction
from functools import partial, reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    array_union,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    contains,
    explode,
    explode_outer,
    expr,
    first,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    lower,
    ltrim,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cartlake.llm.rows import (
    DOC_KEY,
    PACKED_ROW,
    select_keyed_texts,
    updated_text_columns,
    unpack_rows,
    join_findings,
)
from cartlake.llm.steps import (
    with_lookup_column,
    settled,
    build_lookup_array,
    stored_search,
    with_setting,
)
from cartlake.operators.sieve import split_by_bloom_filter
from cartlake.operators.skew import (
    DEFAULT_HOT_ROWS,
    HOT_ROWS_SETTING,
    KeyHistogram,
    skew_join,
    lookup,
)
from cartlake.sources.scratch import materialize

# Word frequencies are counted in hash slots. Collisions inflate the counts, which adds candidates
# but never loses a match: the filters are valid for any word ordering.
MIN_SLOTS, MAX_SLOTS = 1 << 10, 1 << 24
WORDS_PER_SLOT = 2048
# Slot counters packed into one row, to reduce the number of rows held in memory and shuffled.
SLOTS_PER_ROW = 4
# A token is a word hash with its top bits replaced by the frequency level, 2 * log2(count).
# Colliding words each keep their own token within a line, so these collisions also only add candidates.
HASH_BITS, LEVEL_SHIFT = 32, 26
LEVELS = 1 << (HASH_BITS - LEVEL_SHIFT)
# Tokens at or above this level (4,096+ occurrences) are hot: too skewed for a plain self-join.
CROWDED_LEVEL = 24
# Approximate number of postings a task holds at a time.
BUCKET_POSTINGS = 1 << 17
# Longest candidate list searched within its partition. Longer lists fall back to the self-join.
BUCKET_REACH = 512
# Each list is split into bands spanning `BAND_SIZES` line sizes. The end offsets of all but the last
# band are packed into one integer, `BAND_BITS` bits each, which must be enough for `BUCKET_REACH`.
BAND_SIZES, BAND_BITS, LAST_BAND = 20, 10, 6
# Factor by which the number of candidates grows in each round.
WAVE_GROWTH = 16
# Lines allowed this many missing words would pass a 64-bit bitmap by chance, so they use 128 bits.
WIDE_BITMAP_SLACK = 14
# Posting columns other than the token. `size` comes first so that entries sort by it.
ENTRY_COLUMNS = ("size", "line", "rest", "bits", "half_bits")

_OTHER_WHITESPACE = "\t\v\f\r"


def _words() -> Column:
    """Return an array of the empty string followed by the distinct lowercased words of `text`.

    Consecutive spaces produce empty strings. Forcing one to the front is cheaper than searching for it.
    """
    text = col("text")
    whitespace_checks = (
        contains(text.cast("binary"), lit(char.encode())) for char in _OTHER_WHITESPACE
    )
    space_separated = regexp_replace(text, f"[{_OTHER_WHITESPACE}]", " ")
    normalized = lower(
        when(reduce(operator.or_, whitespace_checks), space_separated).otherwise(text)
    )
    return array_distinct(split(concat(lit(" "), normalized), " "))


def _drop_first(items: Column) -> Column:
    return F.slice(items, 2, 1 << 30)


def _word_hash(word: Column) -> Column:
    return F.hash(word)


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per line with its `text` and `place`, the global ordering key."""
    lines = texts.select(
        DOC_KEY, posexplode(split("text", "\n")).alias("line_no", "text")
    )
    return lines.select(struct(DOC_KEY, "line_no").alias("place"), "text")


def _with_word_hashes(lines: DataFrame) -> DataFrame:
    """Replace the `text` column, if present, with the `hashes` of its words."""
    if "text" not in lines.columns:
        return lines
    return lines.withColumn(
        "hashes", _drop_first(transform(_words(), _word_hash))
    ).drop("text")


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return the `place` and word `hashes` of each non-blank line.

    `line` and `check` are two 64-bit hashes of the text that together identify exact duplicates.
    """
    non_blank_lines = _explode_lines(texts).filter(
        ltrim("text", lit(f" {_OTHER_WHITESPACE}")) != ""
    )
    fingerprint_cols = {"line": xxhash64("text"), "check": xxhash64(lit(1), "text")}
    return _with_word_hashes(non_blank_lines.withColumns(fingerprint_cols))


def _split_duplicate_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the deduplicated lines, the possible exact duplicates, and their first occurrences.

    Word hashes are shuffled only for lines that may have a duplicate.
    """
    duplicate_keys = materialize(
        lines.groupBy("line").count().filter(col("count") > 1).drop("count")
    )
    candidates, unique_lines = split_by_bloom_filter(lines, duplicate_keys, ["line"])
    first_occurrence_aggs = F.min("place").alias("place"), first("hashes").alias(
        "hashes"
    )
    first_occurrences = materialize(
        candidates.groupBy("line", "check").agg(*first_occurrence_aggs)
    )
    return unique_lines.unionByName(first_occurrences), candidates, first_occurrences


def _hash_to_slot(word_hash: Column, slots: int) -> Column:
    return shiftrightunsigned(word_hash, HASH_BITS - int(math.log2(slots)))


def _build_level_masks(lines: DataFrame, slots: int) -> Column:
    """Build a per-slot XOR mask that makes hashes, as signed integers, sort by frequency level.

    A task's aggregation state is bounded by the slot count regardless of input size, so the input
    is coalesced to one task per core.
    """
    num_cores = lines.sparkSession.sparkContext.defaultParallelism
    hashes = lines.coalesce(num_cores).select(explode("hashes").alias("hash"))
    row = _hash_to_slot(col("hash"), slots // SLOTS_PER_ROW).alias("row")
    offset = _hash_to_slot(col("hash"), slots).bitwiseAND(SLOTS_PER_ROW - 1)
    word_slots = hashes.select(row, _bit_mask(offset).alias("bit"))
    count_aggs = (
        F.sum(shiftright("bit", i).bitwiseAND(1)) for i in range(SLOTS_PER_ROW)
    )
    packed_counts = word_slots.groupBy("row").agg(array(*count_aggs).alias("counts"))
    slot_counts = packed_counts.select(
        "row", posexplode("counts").alias("offset", "words")
    ).filter("words > 0")
    slot = col("row") * SLOTS_PER_ROW + col("offset")
    level = least((2 * log2("words")).cast("int"), lit(LEVELS - 1))
    top_bits = shiftright(slot, int(math.log2(slots // LEVELS)))
    mask = shiftleft((level - LEVELS // 2).bitwiseXOR(top_bits), LEVEL_SHIFT)
    return build_lookup_array(
        slot_counts.select(slot.alias("slot"), mask.alias("value")), slots
    )


def _bit_mask(bit_index: Column) -> Column:
    """Return a 64-bit mask with one bit set, selected by the low six bits of `bit_index`."""
    return call_function("shiftleft", lit(1).cast("long"), bit_index)


def _build_bitmaps(is_wide: Column) -> dict[str, Column]:
    """Build two 64-bit parity bitmaps: `bits` over all word hashes, `half_bits` over negative ones.

    Together they are equivalent to a 128-bit bitmap. `half_bits` is null unless `is_wide` is true.
    """

    def toggle_bit(bitmap: Column, word_hash: Column) -> Column:
        return bitmap.bitwiseXOR(_bit_mask(word_hash))

    def toggle_bit_if_negative(bitmap: Column, word_hash: Column) -> Column:
        return call_function("if", word_hash < 0, toggle_bit(bitmap, word_hash), bitmap)

    zero = lit(0).cast("long")
    return {
        "bits": aggregate("hashes", zero, toggle_bit),
        "half_bits": when(is_wide, aggregate("hashes", zero, toggle_bit_if_negative)),
    }


def _multiply_floor(count: Column, factor: Fraction) -> Column:
    """Return `floor(count * factor)` using exact integer arithmetic."""
    return call_function(
        "div", count.cast("long") * factor.numerator, lit(factor.denominator)
    )


def _build_postings(
    lines: DataFrame, threshold: Fraction, census: DataFrame | None = None
) -> DataFrame:
    """Return a posting for each prefix `token` of a `line` that may produce a match.

    The prefix length is one more than the number of words a similar line may be missing. `rest`
    counts the tokens from the posting's position onward. If given, `census` is used to size the
    job: it must be a superset of `lines` that is cheaper to read.
    """
    hashed_lines = _with_word_hashes(lines).select("line", "hashes")
    totals = (hashed_lines if census is None else census).agg(
        F.count("*"), F.sum(F.size("hashes"))
    )
    line_count, word_count = (total or 0 for total in totals.first())
    slots = min(
        max(1 << (word_count // WORDS_PER_SLOT).bit_length(), MIN_SLOTS), MAX_SLOTS
    )
    max_distance = 1 - threshold
    size = F.size("hashes")
    max_missing = _multiply_floor(size, max_distance).cast("int")

    def build_prefix(masks: Column) -> Column:
        # Spark interprets the lambda for each word, so precomputed masks keep the expression small.
        # An array with non-nullable elements is sorted without boxing.
        def to_signed_token(word_hash: Column) -> Column:
            return coalesce(
                masks[_hash_to_slot(word_hash, slots)].bitwiseXOR(word_hash), lit(0)
            )

        return F.slice(
            sort_array(transform("hashes", to_signed_token)), 1, max_missing + 1
        )

    bitmaps = _build_bitmaps(max_missing >= WIDE_BITMAP_SLACK)
    with_prefix = with_lookup_column(
        hashed_lines, _build_level_masks(hashed_lines, slots), "prefix", build_prefix
    )
    line_features = settled(
        with_prefix.withColumns({"size": size, **bitmaps}).drop("hashes")
    )
    postings = line_features.select(
        "*", posexplode("prefix").alias("position", "signed")
    ).select(
        (col("signed").cast("long") + (1 << (HASH_BITS - 1))).alias("token"),
        "line",
        "size",
        (col("size") - col("position")).alias("rest"),
        *bitmaps,
    )
    num_partitions = (word_count * max_distance + line_count) // BUCKET_POSTINGS + 1
    return _prune_postings(postings, num_partitions, threshold)


def _with_other_prefix(postings: DataFrame, *join_keys: str) -> DataFrame:
    return postings.toDF(
        *(name if name in join_keys else f"other_{name}" for name in postings.columns)
    )


def _meets_overlap_threshold(
    shared: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    """Check whether an overlap of `shared` words meets the threshold, using integers so ties count."""
    union_size = size.cast("long") + other_size - shared
    return (
        shared.cast("long") * threshold.denominator >= union_size * threshold.numerator
    )


def _is_within_distance(
    distance: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    """Check whether two sets with a symmetric difference of `distance` words can be similar."""
    max_ratio = (1 - threshold) / (1 + threshold)
    total_size = size.cast("long") + other_size
    return (
        distance.cast("long") * max_ratio.denominator
        <= total_size * max_ratio.numerator
    )


def _may_match(threshold: Fraction, own: str = "", other: str = "other_") -> Column:
    """Combine the length, positional and bitmap filters, each an upper bound on the word overlap.

    `own` and `other` are the column name prefixes of the two postings.
    """

    def get_column_pair(name: str) -> tuple[Column, Column]:
        return col(own + name), col(other + name)

    size, other_size = get_column_pair("size")
    bits_xor, half_bits_xor = (
        a.bitwiseXOR(b) for a, b in map(get_column_pair, ("bits", "half_bits"))
    )
    wide_distance = bit_count(half_bits_xor) + bit_count(
        half_bits_xor.bitwiseXOR(bits_xor)
    )
    length_bound = least(size, other_size)
    position_bound = least(*get_column_pair("rest"))
    # The first check is the cheapest and rejects nearly all pairs.
    return (
        _is_within_distance(bit_count(bits_xor), size, other_size, threshold)
        & _meets_overlap_threshold(
            least(length_bound, position_bound), size, other_size, threshold
        )
        & _is_within_distance(
            coalesce(wide_distance, lit(0)), size, other_size, threshold
        )
    )


def _is_hot_token(token: Column) -> Column:
    return token >= CROWDED_LEVEL << LEVEL_SHIFT


def _toggle_token_salt(token: Column) -> Column:
    """XOR the bits below a hot token's level with a hash of `line`. Applying it twice is a no-op."""
    salt = xxhash64("line").bitwiseAND((1 << LEVEL_SHIFT) - 1)
    return when(_is_hot_token(token), token.bitwiseXOR(salt)).otherwise(token)


def _keyed(postings: DataFrame) -> DataFrame:
    """Replace `token` with a shuffle `key`, salting hot tokens to avoid skew."""
    return postings.withColumn("key", _toggle_token_salt(col("token"))).drop("token")


def _restore_tokens(postings: DataFrame) -> DataFrame:
    return postings.withColumn("token", _toggle_token_salt(col("key"))).drop("key")


def _size_band(size: Column) -> Column:
    return least(
        _multiply_floor(size, Fraction(1, BAND_SIZES)).cast("int"), lit(LAST_BAND)
    )


def _band_increment(size: Column) -> Column:
    """Return a line's contribution to `band_ends`: one for its own band and for each later band."""
    ones = lit(sum(1 << band * BAND_BITS for band in range(LAST_BAND)))
    return call_function("shiftleft", ones, _size_band(size) * BAND_BITS).bitwiseAND(
        ones
    )


def _band_end(band: Column) -> Column:
    """Return the exclusive end offset of `band` in `index`."""
    end = call_function("shiftright", "band_ends", band * BAND_BITS) % (1 << BAND_BITS)
    return (
        when(band < 0, 0)
        .when(band < LAST_BAND, end.cast("int"))
        .otherwise(F.size("index"))
    )


def _build_inverted_index(
    postings: DataFrame, num_partitions: int, threshold: Fraction
) -> DataFrame:
    """Group postings by `key` into `entries`, with the bitmaps of the leading entries as `index`.

    The smaller line of a pair may have fewer unmatched words, so only the leading part of its
    prefix is indexed. These entries come first, sorted by size, and `band_ends` holds the end
    offsets of the size bands. `index` is null for hot keys and keys with too many leading entries.
    """
    partitioned = (
        _keyed(postings).repartition(num_partitions, "key").sortWithinPartitions("key")
    )
    is_leading = _meets_overlap_threshold(
        *map(col, ("rest", "size", "size")), threshold
    )
    is_rare = ~_is_hot_token(col("key"))
    split_entries = partitioned.select(
        "key",
        when(is_leading, struct(*ENTRY_COLUMNS)).alias("leading"),
        when(~is_leading, struct(*ENTRY_COLUMNS)).alias("trailing"),
        when(is_leading & is_rare, _band_increment(col("size")))
        .otherwise(0)
        .alias("tally"),
    )
    leading = sort_array(collect_list("leading"))
    trailing = collect_list("trailing")
    return split_entries.groupBy("key").agg(
        concat(leading, trailing).alias("entries"),
        when((F.size(leading) <= BUCKET_REACH) & is_rare, leading["bits"]).alias(
            "index"
        ),
        F.sum("tally").alias("band_ends"),
    )


def _find_candidate_pairs(inverted_index: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each `own` entry with every smaller `other` in its key's index that passes the filters.

    Nearly all pairs are rejected by size band or by a single array element, so they never become
    rows as they would in a join. `other` is null for keys without an index.
    """
    size = col("size")
    start = col("first")
    is_unindexed = col("index").isNull()
    max_size = least(
        size, _multiply_floor(col("rest"), (1 + threshold) / threshold) - size
    )
    candidate_bitmaps = F.slice(
        "index", start + 1, _band_end(_size_band(max_size)) - start
    )
    is_smaller = expr("other.size < size OR other.size = size AND other.line < line")
    return (
        inverted_index.filter(is_unindexed | (F.size("entries") > 1))
        .select("*", inline("entries"))
        .withColumn(
            "first", _band_end(_size_band(_multiply_floor(size, threshold)) - 1)
        )
        .select(
            "*",
            posexplode(coalesce(candidate_bitmaps, array("bits"))).alias(
                "offset", "offer"
            ),
        )
        .filter(
            _is_within_distance(expr("bit_count(bits ^ offer)"), size, size, threshold)
        )
        .withColumn("other", explode(array(get("entries", start + col("offset")))))
        .filter(is_unindexed | is_smaller & _may_match(threshold, other="other."))
        .withColumns(
            {"own": struct(*ENTRY_COLUMNS), "other": when(~is_unindexed, col("other"))}
        )
        .select("key", "own", "other")
    )


def _prune_postings(
    postings: DataFrame, num_partitions: int, threshold: Fraction
) -> DataFrame:
    """Drop postings that are known to fail the filters against every other line.

    A posting with only one or two candidate lines lists them in `partners`, which is null
    otherwise. Larger inputs use more partitions rather than larger ones.
    """
    pairs = _find_candidate_pairs(
        _build_inverted_index(postings, num_partitions, threshold), threshold
    )
    directions = (
        struct(col(side).alias("entry"), col(opposite)["line"].alias("partner"))
        for side, opposite in (("own", "other"), ("other", "own"))
    )
    directed_pairs = pairs.select("key", inline(array(*directions))).filter(
        "entry IS NOT NULL"
    )
    candidate_ids = when(
        F.count("partner").between(1, 2), array(F.min("partner"), F.max("partner"))
    )
    by_posting = directed_pairs.select("key", "entry.*", "partner").groupBy(
        "key", *ENTRY_COLUMNS
    )
    return _restore_tokens(by_posting.agg(candidate_ids.alias("partners")))


def _promising(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep postings that pass the filters against at least one other line, using a self-join.

    Hot-token postings are salted so they join only to themselves, and all are kept for the
    round-based search. Both sides must use the same columns and names, or Spark would shuffle the
    postings twice.
    """
    keyed = _keyed(postings.select("token", *ENTRY_COLUMNS))
    left = keyed.alias("own")
    right = keyed.alias("other").hint("merge")
    passes_filters = _may_match(threshold, "own.", "other.") & expr(
        "own.line != other.line"
    )
    join_condition = expr("own.key = other.key") & (
        _is_hot_token(col("own.key")) | passes_filters
    )
    return _restore_tokens(left.join(right, join_condition, "left_semi"))


def _verified(pairs: DataFrame, word_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the later `place` of each (`line`, `other_line`) pair that meets the Jaccard threshold."""
    histogram = KeyHistogram(pairs, [["line"], ["other_line"]])
    with_other_words = lookup(
        pairs, _with_other_prefix(word_sets), "other_line", "inner", histogram
    )
    joined = lookup(with_other_words, word_sets, "line", "inner", histogram)
    joined = joined.withColumns(
        {name: split(name, " ") for name in ("words", "other_words")}
    )
    overlap = F.size(array_intersect("words", "other_words"))
    size_cols = {
        "shared": overlap,
        "size": F.size("words"),
        "other_size": F.size("other_words"),
    }
    later_position = greatest("place", "other_place").alias("place")
    pair_sizes = settled(
        joined.withColumns(size_cols).select(later_position, *size_cols)
    )
    return (
        pair_sizes.filter(_meets_overlap_threshold(*map(col, size_cols), threshold))
        .select("place")
        .distinct()
    )


def _with_line_id(lines: DataFrame) -> DataFrame:
    """Set `line` to a hash of `place`, a compact ID that keeps postings small."""
    return lines.withColumn("line", xxhash64("place"))


def _build_word_sets(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the `place` and space-joined `words` of each given `line`, plus Bloom false positives."""
    candidate_lines = split_by_bloom_filter(
        _with_line_id(_explode_lines(texts)), lines, ["line"]
    ).suspects
    words = array_join(_drop_first(_words()), " ")
    return materialize(candidate_lines.select("line", "place", words.alias("words")))


def _add_hot_token_matches(
    matched: DataFrame, postings: DataFrame, word_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Self-join the postings in rounds and add the `place` of each new match to `matched`.

    Each token runs only as many rounds as its posting count requires, usually one.
    """
    token_counts = postings.groupBy("token").agg(F.count("*").alias("crowd"))
    frequent_tokens = materialize(token_counts.filter(col("crowd") > WAVE_GROWTH))
    num_rounds = coalesce(ceil(log2("crowd") / math.log2(WAVE_GROWTH)), lit(1))
    max_count, max_rounds = (
        value or 1
        for value in frequent_tokens.agg(F.max("crowd"), F.max(num_rounds)).first()
    )
    skew_threshold = int(
        postings.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS))
    )
    sample_bucket = pmod("line", F.pow(lit(WAVE_GROWTH), num_rounds - 1).cast("long"))

    word_sets = materialize(
        split_by_bloom_filter(word_sets, postings, ["line"]).suspects
    )
    enriched = lookup(postings, frequent_tokens, "token").join(
        word_sets.drop("words").distinct(), "line"
    )
    enriched = materialize(enriched)
    for round_idx in range(max_rounds):
        is_in_round = sample_bucket.between(
            WAVE_GROWTH**round_idx // WAVE_GROWTH, WAVE_GROWTH**round_idx - 1
        )
        active_postings = enriched.filter(num_rounds > round_idx)
        round_postings = _with_other_prefix(
            active_postings.filter(is_in_round), "token"
        )
        unmatched = active_postings.join(
            _with_line_id(matched), ["line", "place"], "left_anti"
        )
        if max_count > skew_threshold:
            joined = skew_join(unmatched, round_postings, ["token"])
        else:
            joined = unmatched.join(round_postings, "token")
        candidates = joined.filter(_may_match(threshold) & expr("other_place < place"))
        pairs = materialize(candidates.select("line", "other_line").distinct())
        matched = matched.union(materialize(_verified(pairs, word_sets, threshold)))
    return matched


def _split_pairs_and_hot_postings(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct line pairs listed in `partners` and the distinct postings that list none.

    Every similar pair is either in the first result or has both of its postings in the second.
    """
    has_partner = col("partner").isNotNull()
    pair_cols = ("line", "partner")
    pair = struct(
        least(*pair_cols).alias("line"), greatest(*pair_cols).alias("other_line")
    )
    pairs_and_postings = postings.withColumn(
        "partner", explode_outer("partners")
    ).select(
        when(has_partner, pair).alias("pair"),
        when(~has_partner, struct("token", *ENTRY_COLUMNS)).alias("posting"),
    )
    # The postings are already sorted, so a sort aggregate can collect one posting list at a time.
    with with_setting(
        postings.sparkSession, "spark.sql.execution.replaceHashWithSortAgg", "true"
    ):
        materialized = materialize(pairs_and_postings.distinct())
    pairs = materialized.filter("pair IS NOT NULL").select("pair.*")
    return pairs, materialized.filter("posting IS NOT NULL").select("posting.*")


def _find_near_duplicate_lines(
    texts: DataFrame, postings: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the `place` of each line in `postings` that is similar to an earlier line."""
    pairs, hot_postings = _split_pairs_and_hot_postings(postings)
    candidate_postings = materialize(_promising(hot_postings, threshold))
    paired_lines = pairs.select(explode(array("line", "other_line")).alias("line"))
    word_sets = _build_word_sets(
        texts, paired_lines.union(candidate_postings.select("line"))
    )
    matched = materialize(_verified(pairs, word_sets, threshold))
    return _add_hot_token_matches(matched, candidate_postings, word_sets, threshold)


@stored_search
def _find_lines_to_remove(
    lines: DataFrame, texts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return `removed_lines`, the indices of lines with an earlier match, per affected `DOC_KEY`."""
    # Intermediate results are mostly hashes, which do not benefit from Parquet dictionary encoding.
    with with_setting(lines.sparkSession, "parquet.enable.dictionary", "false"):
        distinct_lines, candidates, first_occurrences = _split_duplicate_lines(lines)
        postings = _build_postings(
            _with_line_id(distinct_lines), threshold, census=lines
        )
        matched = _find_near_duplicate_lines(texts, postings, threshold)
    lines_by_kind = {
        "suspects": candidates,
        "firsts": first_occurrences,
        "matched": matched,
    }
    positions = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (
            df.select("place.*").toDF(DOC_KEY, kind)
            for kind, df in lines_by_kind.items()
        ),
    )
    # Spark sorts much faster on a numeric key than on a struct.
    by_document = positions.groupBy(col(DOC_KEY)["id"], DOC_KEY)
    line_indices = by_document.agg(
        *(collect_set(kind).alias(kind) for kind in lines_by_kind)
    )
    removed_indices = array_union(array_except("suspects", "firsts"), "matched")
    return line_indices.select(
        DOC_KEY, sort_array(removed_indices).alias("removed_lines")
    ).filter(F.size("removed_lines") > 0)


def _materialize_lines_to_remove(docs: DataFrame, threshold: float) -> DataFrame:
    """Return the materialized result of `_find_lines_to_remove` for the documents.

    The hashed lines are read several times, so they are cached: the cache copies arrays whole,
    whereas Parquet would encode each element. A lost block is recomputed with the same rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = select_keyed_texts(docs)
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    # Hashes do not compress.
    with with_setting(
        docs.sparkSession, "spark.sql.inMemoryColumnarStorage.compressed", "false"
    ):
        lines = _hash_lines(texts).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        try:
            return _find_lines_to_remove(lines, texts, min_similarity)
        finally:
            lines.unpersist(blocking=True)


def _join_lines_except(lines: Column, excluded_indices: Column) -> Column:
    """Join an array of lines with line feeds, skipping the zero-based `excluded_indices`."""
    retained_indices = array_except(
        sequence(lit(0), array_size(lines) - 1), excluded_indices
    )
    return array_join(transform(retained_indices, lambda i: lines[i]), "\n")


def _cut(docs: DataFrame, threshold: float) -> DataFrame:
    """Return each packed row (see `pack_rows`) with its `removed_lines` and deduplicated `text`."""
    text = col(PACKED_ROW)["text"]
    removed_indices = col("removed_lines")
    deduped_text = when(
        removed_indices.isNotNull(), _join_lines_except(col("lines"), removed_indices)
    ).otherwise(text)
    return settled(
        join_findings(docs, _materialize_lines_to_remove(docs, threshold), "left")
        .withColumn("lines", when(removed_indices.isNotNull(), split(text, "\n")))
        .select(
            PACKED_ROW,
            coalesce(removed_indices, array().cast("array<int>")).alias(
                "removed_lines"
            ),
            deduped_text.alias("text"),
        )
    )


def dedup_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove near-duplicate lines from each row's `text`, adding `removed_lines` and `n_removed_lines`.

    Lines are split on line feeds and words on ASCII whitespace. A line is removed when the Jaccard
    similarity of its words to those of any earlier line, removed or not, is at least `threshold`.
    Earlier means in an earlier document or earlier in the same one. Blank lines are always kept, so
    null and empty texts are returned unchanged. Texts and lines are compared without truncation. See
    `cartlake.llm.rows` for how IDs, duplicate rows and other columns are handled.
    """
    return unpack_rows(
        _cut(docs, threshold),
        "removed_lines",
        **updated_text_columns(docs, col("text")),
        n_removed_lines=F.size("removed_lines").cast("long"),
    )


def drop_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Like `dedup_lines`, but add no columns and drop documents whose words are all removed."""
    should_keep = (F.size("removed_lines") == 0) | col("text").rlike(r"\S")
    return unpack_rows(
        _cut(docs, threshold).filter(should_keep),
        **updated_text_columns(docs, col("text")),
    )
