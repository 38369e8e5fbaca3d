"""Tests for line deduplication against a brute-force pairwise reference implementation."""

import random
from fractions import Fraction

import pytest

from cartlake.llm import line_dedup
from cartlake.llm.line_dedup import dedup_lines, drop_repeated_lines
from cartlake.llm.rows import select_keyed_texts
from cartlake.sources.scratch import materialize
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    records,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support import make_df, sort_rows, collect_sorted


def brute_force(rows: list[tuple], threshold: str) -> list[tuple]:
    seen = set()
    result = []
    min_jaccard = Fraction(threshold)
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        lines, removed = (text or "").split("\n"), []
        for index, line in enumerate(lines):
            words = frozenset(split_words(line.lower()))
            if words and any(
                len(words & prev) >= min_jaccard * len(words | prev) for prev in seen
            ):
                removed.append(index)
            seen.add(words)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        result.append((doc_id, text and deduped_text, removed, len(removed)))
    return result


def make_near_duplicates(seed: int, num_docs: int) -> list[tuple]:
    rng = random.Random(seed)
    originals = [
        generate_text(rng, size)
        for size in (1, 2, 4, 5, 9, 10, 10, 20, 30, 45, 80, 400)
    ]

    def make_line() -> str:
        original = rng.choice(originals)
        return apply_random_edits(
            rng, original, rng.randint(0, 1 + original.count(" ") // 3)
        )

    doc_ids = rng.sample(range(-99, 999), num_docs)
    return [(doc_id, "\n".join(make_line() for _ in range(4))) for doc_id in doc_ids]


@pytest.mark.parametrize("threshold", ["0.5", "0.8", "1"])
def test_matches_brute_force(spark, threshold):
    rows = make_near_duplicates(1, 120) + make_edge_case_documents()
    result = dedup_lines(documents(spark, rows), float(threshold))
    assert collect_sorted(result) == brute_force(rows, threshold)


def test_splitting_skewed_tokens_preserves_matches(cramped, monkeypatch):
    monkeypatch.setattr(line_dedup, "CROWDED_LEVEL", 6)
    rows = make_near_duplicates(2, 150)
    assert collect_sorted(dedup_lines(documents(cramped, rows))) == brute_force(
        rows, "0.8"
    )


def test_candidate_pairs_per_line_are_bounded_for_large_clusters(spark, monkeypatch):
    original_verify = line_dedup._verified
    pair_counts = []

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verified", verify_spy)
    base_text = generate_text(random.Random(3), 40)
    rows = [(doc_id, f"{base_text} copy{doc_id}") for doc_id in range(2000)]
    assert collect_sorted(drop_repeated_lines(documents(spark, rows))) == rows[:1]
    assert sum(pair_counts) < 20 * len(rows)


def test_threshold_is_inclusive_and_removed_lines_still_match(spark):
    rows = [
        (1, "a b c d"),
        (2, "A\tb c  d e\r"),
        (3, "a b c d e f\n\na b c x"),
        (4, "a b c"),
    ]
    expected = [(1, "a b c d"), (3, "\na b c x"), (4, "a b c")]
    assert collect_sorted(drop_repeated_lines(documents(spark, rows))) == expected


def test_handles_null_ids_duplicate_rows_and_extra_columns(spark):
    rows = [
        (None, "a b\nlast", 8),
        *[(2, "a b\nc", 5)] * 2,
        (3, "c", 1),
        (4, None, None),
    ]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string, n_chars bigint", rows)
    )
    result = drop_repeated_lines(docs)
    result_rows = records(result)
    assert result.columns == docs.columns
    assert_conflicting_columns_preserved(result_rows)
    assert sort_rows(
        (row["doc_id"], row["text"], row["n_chars"]) for row in result_rows
    ) == [
        (2, "a b\nc", 5),
        (2, "a b\nc", 5),
        (4, None, None),
        (None, "last", 4),
    ]


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        dedup_lines(documents(spark, []), 0)


def test_postings_reuse_exchange_and_exclude_count_table(spark, capsys):
    lines = materialize(
        spark.range(5).selectExpr("id AS line", "concat('a b c ', id) AS text")
    )
    candidates = line_dedup._promising(
        line_dedup._build_postings(lines, Fraction(1, 2)), Fraction(1, 2)
    )
    candidates.collect()
    candidates.explain()
    plan = capsys.readouterr().out
    assert "ReusedExchange" in plan and "AS _table" not in plan


def test_non_candidate_line_text_is_not_materialized(spark, monkeypatch):
    materialized_rows = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        materialized_rows.extend(map(str, records(materialized_df)))
        return materialized_df

    monkeypatch.setattr(line_dedup, "materialize", materialize_spy)
    rows = [(1, "a b c d twin\nquite unrelated"), (2, "a b c d e twin")]
    assert collect_sorted(drop_repeated_lines(documents(spark, rows))) == rows[:1]
    assert any("twin" in row for row in materialized_rows)
    assert not any("unrelated" in row for row in materialized_rows)


def test_word_hash_collisions_do_not_affect_results(spark, monkeypatch):
    word_hash = line_dedup._word_hash
    monkeypatch.setattr(line_dedup, "_word_hash", lambda word: word_hash(word) % 16)
    rows = make_near_duplicates(4, 30)
    assert collect_sorted(dedup_lines(documents(spark, rows))) == brute_force(
        rows, "0.8"
    )


def test_unmatched_postings_are_pruned(spark):
    texts = [" ".join(f"w{line}-{word}" for word in range(30)) for line in range(200)]
    lines = make_df(
        spark, "line bigint, text string", enumerate([*texts, f"{texts[7]} more"])
    )
    postings = line_dedup._build_postings(lines, Fraction(4, 5))
    assert {row.line for row in postings.collect()} == {7, 200}


@pytest.mark.parametrize("reach", [0, 2])
def test_finds_matches_outside_scan_range_of_small_buckets(spark, monkeypatch, reach):
    monkeypatch.setattr(line_dedup, "BUCKET_POSTINGS", 100)
    monkeypatch.setattr(line_dedup, "BUCKET_REACH", reach)
    long_text = "\n".join(text for _, text in make_near_duplicates(6, 40))
    rows = [*make_near_duplicates(5, 60), (1000, long_text)]
    assert collect_sorted(dedup_lines(documents(spark, rows))) == brute_force(
        rows, "0.8"
    )


def test_runs_without_python_on_executors(spark, tmp_path, monkeypatch):
    rows = make_near_duplicates(7, 20)
    docs = spark.read.parquet(
        f"{write_corpus(tmp_path, documents=rows)}/documents.parquet"
    )
    monkeypatch.setattr(
        spark.sparkContext, "pythonExec", str(tmp_path / "missing-python")
    )
    assert collect_sorted(dedup_lines(docs)) == brute_force(rows, "0.8")


def test_preserves_session_config_and_leaves_no_cached_lines(spark):
    original_conf = spark.conf.getAll
    docs = documents(spark, [(1, "a b\na b")])
    assert collect_sorted(drop_repeated_lines(docs)) == [(1, "a b")]
    assert spark.conf.getAll == original_conf
    assert not line_dedup._hash_lines(select_keyed_texts(docs)).storageLevel.useDisk


def test_postings_are_filtered_without_join_or_window(spark, capsys):
    lines = make_df(
        spark, "line bigint, text string", enumerate(["a b c d", "a b c d e", "x y z"])
    )
    postings = line_dedup._build_postings(lines, Fraction(4, 5))
    assert {row.line for row in postings.collect()} == {0, 1}
    postings.explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "Window" not in plan


def test_lines_with_one_or_two_candidates_skip_self_join(spark, monkeypatch):
    original_find_candidates = line_dedup._promising
    posting_counts = []

    def find_candidates_spy(postings, threshold):
        posting_counts.append(postings.count())
        return original_find_candidates(postings, threshold)

    monkeypatch.setattr(line_dedup, "_promising", find_candidates_spy)
    similar_triple = [
        (doc_id, f"a b c d e f g h i copy{doc_id}") for doc_id in range(3)
    ]
    similar_pair = [(3, "v w x y"), (4, "v w x y z")]
    result = drop_repeated_lines(documents(spark, similar_triple + similar_pair))
    assert collect_sorted(result) == [similar_triple[0], similar_pair[0]]
    assert posting_counts == [0]


def test_detects_smallest_matching_subset_across_line_lengths(spark):
    def make_line(prefix: str, size: int) -> str:
        return " ".join(f"{prefix}-{word}" for word in range(size))

    rows, expected = [], []
    for size in range(2, 180):
        min_size = (4 * size + 4) // 5
        retained = [
            make_line(f"a{size}", size),
            make_line(f"a{size}", min_size - 1),
            make_line(f"b{size}", size),
        ]
        rows.append((size, "\n".join([*retained, make_line(f"b{size}", min_size)])))
        expected.append((size, "\n".join(retained)))
    assert collect_sorted(drop_repeated_lines(documents(spark, rows))) == expected
