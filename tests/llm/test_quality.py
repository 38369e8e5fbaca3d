"""Tests for base quality counts, likelihood-ratio scoring and accuracy on held-out labels."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from cartlake.llm import quality
from cartlake.llm.quality import (
    find_best_threshold,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from cartlake.llm.queries import read_corpus_table
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
    records,
    with_conflicting_columns,
)
from tests.support import make_df, sample_dir, collect_sorted

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_base_counts_and_thresholds(spark):
    unique_words = [f"w{i}" for i in range(60)]
    rows = [
        (1, "a b c a b c d\n\n<é>\n \n<é>\n "),
        (2, " ".join(unique_words[:49])),
        (3, " ".join(unique_words[:50])),
        (4, " ".join(unique_words[:45] + unique_words[:15])),
        (5, " ".join(unique_words[:44] + unique_words[:15])),
        (6, None),
    ]
    docs = documents(spark, rows)
    scored_df = score_quality(
        docs, fit_quality_model(docs, make_df(spark, LABELS_SCHEMA, []))
    )
    result = collect_sorted(scored_df.drop("text", "quality_score"))
    assert result[0] == (1, 9, 13, 4, 1, 6, True, False)
    assert [row[-3:] for row in result[1:5]] == [
        (0, True, False),
        (0, False, True),
        (30, False, True),
        (30, True, False),
    ]
    assert result[5] == (6, 0, 0, 0, 0, 0, True, False)


def test_score_is_mean_ngram_log_likelihood_ratio(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcde"[: 2 + i % 4], k=30)) for i in range(20)]
    docs = documents(spark, enumerate(texts))
    labels = make_df(
        spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(12)]
    )
    is_trusted = (
        f"quality = 1 AND pmod(xxhash64(doc_id), {quality.HELD_OUT_ONE_IN}) > 0"
    )
    ngrams = [[*text.split(), *zip(text.split(), text.split()[1:])] for text in texts]
    raw_counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    trusted_counts = Counter(
        ngram
        for doc_id, _ in collect_sorted(labels.filter(is_trusted))
        for ngram in ngrams[doc_id]
    )
    trusted_ratio = trusted_counts.total() / raw_counts.total()
    for row in records(score_quality(docs, fit_quality_model(docs, labels))):
        doc_ngrams = ngrams[row["doc_id"]]
        total = sum(
            math.log(
                (trusted_counts[ngram] + 1) / (raw_counts[ngram] * trusted_ratio + 1)
            )
            for ngram in doc_ngrams
        )
        assert row["quality_score"] == pytest.approx(total / len(doc_ngrams), abs=1e-8)


def test_predictions_match_held_out_labels(spark):
    docs = read_corpus_table(spark, sample_dir("sf0.1"), "documents").repartition(8)
    labels = read_corpus_table(spark, sample_dir("sf0.1"), "labels")
    is_held_out = col("doc_id") % 2 == 1
    scored_df = score_quality(
        docs, fit_quality_model(docs, labels.filter(~is_held_out))
    )
    held_out_df = scored_df.filter("NOT base_failed").join(
        labels.filter(is_held_out), "doc_id"
    )
    pass_rates = dict(
        collect_sorted(held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1


def test_best_threshold_breaks_ties_by_widest_margin():
    assert find_best_threshold([(-3, False), (-1, False), (1, True), (2, True)]) == 0
    assert find_best_threshold([(-1, False), (0, True), (1, False), (5, True)]) == 3
    assert find_best_threshold([(1, True), (1, False), (1, True)]) == pytest.approx(
        1 - quality.MARGIN
    )
    assert find_best_threshold([(1, False)]) == find_best_threshold([]) == -math.inf


def test_handles_edge_case_documents_and_labels(spark):
    text = generate_text(random.Random(2), 80)
    rows = [*make_edge_case_documents(), *[(None, text), (1, text)] * 2]
    docs = with_conflicting_columns(documents(spark, rows))
    labels = make_df(
        spark, LABELS_SCHEMA, [(None, 1), (1, None), (9000, 1), (9000, 0), (404, 1)]
    )
    result_rows = records(
        drop_low_quality(
            docs, fit_quality_model(docs, with_conflicting_columns(labels))
        )
    )
    assert_conflicting_columns_preserved(result_rows)
    assert Counter(row["doc_id"] for row in result_rows) == {None: 2, 1: 2, 9007: 1}
