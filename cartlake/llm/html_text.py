"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens.

Words have positive scores and tags negative ones, and a linear scan finds the token span with the
highest sum (Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence
Segmentation", 2009). Weights are learned from labelled pages: if p is the fraction of a feature's
tokens inside the article, the weight is -log(1 - p) for a word and log(p) for a tag.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline, lit, pmod, xxhash64

from cartlake.llm.batches import map_rows
from cartlake.llm.html_tokens import WORD, Token, tokenize

# Prior probability that a token in each zone is inside the article, and the strength of that prior
# as a pseudocount of tokens.
PRIOR_SHARE = {"core": 0.98, "twin": 0.3, "rim": 0.05, "link": 0.1}
PRIOR_TOKENS = 20
# Pages can use arbitrary tag names, so keep only the top features. The rest use their zone's prior.
MAX_FEATURES = 10_000


class FeatureWeights:
    """Per-feature weights, computed from token counts `(inside, outside)` articles."""

    def __init__(self, counts: Mapping[str, tuple[int, int]] | None = None) -> None:
        self._known = {
            name: self._weigh(name, *pair) for name, pair in (counts or {}).items()
        }

    @staticmethod
    def _weigh(feature: str, inside: int = 0, outside: int = 0) -> float:
        zone, _, kind = feature.partition(" ")
        prob = (inside + PRIOR_TOKENS * PRIOR_SHARE[zone]) / (
            inside + outside + PRIOR_TOKENS
        )
        return -math.log1p(-prob) if kind == WORD else math.log(prob)

    def __getitem__(self, feature: str) -> float:
        return self._known.get(feature) or self._weigh(feature)


def find_max_score_span(scores: Iterable[float]) -> range:
    """Return the first span with the maximum sum, or an empty range if no score is positive."""
    best_span = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = range(start, index + 1)
            best_sum = running_sum
    return best_span


def _extract_blocks(tokens: Iterable[Token]) -> dict[int, str]:
    """Return the whitespace-normalized text of each non-empty block, keyed by block index."""
    texts = (
        (block, " ".join("".join(token.text for token in block_tokens).split()))
        for block, block_tokens in groupby(tokens, lambda token: token.block)
    )
    return {block: text for block, text in texts if text}


def extract_page_text(html: str, weights: FeatureWeights) -> str:
    """Return the full text of the blocks overlapping the top-scoring span, joined by newlines."""
    tokens = tokenize(html)
    span = find_max_score_span(weights[token.feature] * token.count for token in tokens)
    if not span:
        return ""
    first = tokens[span[0]].block
    last = tokens[span[-1]].block
    return "\n".join(
        _extract_blocks(
            token for token in tokens if first <= token.block <= last
        ).values()
    )


def _find_article_span(tokens: Sequence[Token], article: str) -> range:
    """Find the article's token span from its ground-truth text, or from the markup without one."""
    if not article:
        marked_indices = [
            index for index, token in enumerate(tokens) if token.is_marked
        ]
        return (
            range(marked_indices[0], marked_indices[-1] + 1)
            if marked_indices
            else range(0)
        )
    lines = {" ".join(line.split()) for line in article.split("\n")}
    article_blocks = {
        block for block, text in _extract_blocks(tokens).items() if text in lines
    }
    return find_max_score_span(
        (
            (token.count if token.block in article_blocks else -token.count)
            if token.text
            else 0
        )
        for token in tokens
    )


def _count_features(html: bytes, article: bytes) -> tuple[list[tuple]]:
    tokens = tokenize(html.decode(errors="replace"))
    span = _find_article_span(tokens, article.decode(errors="replace"))
    counts: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    for index, token in enumerate(tokens if span else ()):
        counts[token.feature][index not in span] += token.count
    return ([(feature, *pair) for feature, pair in counts.items()],)


def fit_weights(
    pages: DataFrame, article_column: str | None = None, sample_size: int = 5000
) -> FeatureWeights:
    """Fit feature weights on about `sample_size` pages, sampled by a hash of their `html`.

    Labels come from the ground-truth text in `article_column`, one block per line. A page without
    that text is labelled by its `<article>` or `<main>` element, and skipped if it has neither.
    Duplicate pages count once. If no page is labelled, the prior weights are returned.
    """
    article = col(article_column) if article_column else lit("")
    num_buckets = max(1, math.ceil(pages.count() / sample_size))
    sampled = pages.filter(pmod(xxhash64("html"), lit(num_buckets)) == 0)
    labelled = sampled.select(
        xxhash64("html").alias("page"), "html", article.alias("article")
    )
    page_counts = map_rows(
        labelled.distinct(),
        _count_features,
        ["html", "article"],
        "counts array<struct<feature: string, inside: long, outside: long>>",
    )
    totals = (
        page_counts.select(inline("counts"))
        .groupBy("feature")
        .agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
        .orderBy(desc(col("inside") + col("outside")), "feature")
        .limit(MAX_FEATURES)
    )
    return FeatureWeights(
        {feature: (inside, outside) for feature, inside, outside in totals.collect()}
    )


def _extract_text_and_length(html: bytes, weights: FeatureWeights) -> tuple[str, int]:
    text = extract_page_text(html.decode(errors="replace"), weights)
    return text, len(text)


def extract_main_text(pages: DataFrame, weights: FeatureWeights) -> DataFrame:
    """Replace the `html` column with the extracted main `text` and its length, `n_chars`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a single newline. Each page is processed independently and in full, so IDs, ties and
    duplicates have no effect. A null page, or one without an article, yields an empty string.
    Output columns overwrite those with the same name, and empty input gives an empty result.
    """
    extract = partial(_extract_text_and_length, weights=weights)
    return map_rows(pages, extract, ["html"], "text string, n_chars long")
