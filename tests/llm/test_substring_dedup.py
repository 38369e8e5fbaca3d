"""Tests for paragraph clustering and passage deduplication using brute force and synthetic data."""

import random
from itertools import combinations

import pytest

from cartlake.llm import paragraphs
from cartlake.llm.paragraphs import SimilarityConfig, cluster_paragraphs, tune_bands
from cartlake.llm.passages import cut_windows, repeated_windows
from cartlake.llm.rows import select_keyed_texts
from cartlake.llm.shingles import hash_words, find_word_spans
from cartlake.llm.substring_dedup import dedup_substrings
from tests.llm.support import (
    ascii_lower,
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    records,
    reference_connected_components,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, collect_sorted


def shingle_set(text: str) -> set[tuple]:
    words = split_words(ascii_lower(text))
    return {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}


def test_tune_bands_maximizes_rows_per_band_at_target_recall():
    assert tune_bands(0.8, 0.995, 128) == (18, 6)
    with pytest.raises(ValueError, match="recall"):
        tune_bands(0.5, 0.999, 4)


def test_lsh_meets_target_recall_at_similarity_threshold():
    rng = random.Random(1)
    texts = [generate_text(rng, 104).encode() for _ in range(2000)]
    prefixes = [b" ".join(text.split()[:84]) for text in texts]
    [text_keys], [prefix_keys] = map(SimilarityConfig().band_keys, (texts, prefixes))
    assert (
        sum(not (left == right).any() for left, right in zip(text_keys, prefix_keys))
        <= 20
    )


def test_word_hashes_match_iff_words_are_equal_ignoring_case():
    rng = random.Random(5)
    words = [
        b"p" * rng.randint(0, 18) + bytes(rng.choices(b"aA\0\xff", k=2))
        for _ in range(3000)
    ]
    text = b" \t".join(words)
    hashes = hash_words(text, *find_word_spans(text))
    assert len(set(zip(text.lower().split(), hashes))) == len(set(hashes)) == 19 * 9


def test_band_keys_are_independent_of_adjacent_paragraphs():
    [keys] = SimilarityConfig().band_keys(
        [b"a b", b"c d e f g h", b" A  b ", b"c d e f g h"]
    )
    assert (
        (keys[0] == keys[2]).all()
        and (keys[1] == keys[3]).all()
        and (keys[0] != keys[1]).all()
    )


def test_clusters_match_brute_force_across_tiles(any_spark, monkeypatch):
    monkeypatch.setattr(paragraphs, "TILE_BYTES", 20_000)
    rng = random.Random(2)
    texts = [generate_text(rng, size) for size in (2, 60, 100, 100, 6000)]
    for _ in range(250):
        texts.append(
            apply_random_edits(
                rng, rng.choice(texts[:4] + texts[5:]), rng.randint(0, 4)
            )
        )
    texts += [
        apply_random_edits(rng, texts[4], num_edits)
        for num_edits in (100, 200, 200, 250)
    ]
    shingles = list(map(shingle_set, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if 9 * len(shingles[a] & shingles[b])
        >= 4 * (len(shingles[a]) + len(shingles[b]))
    ]
    paragraphs_df = make_df(
        any_spark, "paragraph bigint, text string", enumerate(texts)
    )
    result = cluster_paragraphs(paragraphs_df, SimilarityConfig(recall=0.99999))
    assert dict(collect_sorted(result)) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


@pytest.mark.parametrize("length", [1, 8])
def test_repeated_windows_match_brute_force(spark, length):
    rng = random.Random(length)
    rows = [
        (doc_id, " ".join(rng.choices("abAc", k=rng.randint(0, 90))))
        for doc_id in range(30)
    ]
    seen, expected = set(), set()
    for doc_id, text in rows:
        words = text.lower().split()
        for start in range(len(words) - length + 1):
            window = tuple(words[start : start + length])
            expected |= {(doc_id, start)} if window in seen else set()
            seen.add(window)
    result = records(
        repeated_windows(select_keyed_texts(documents(spark, rows)), length)
    )
    assert {
        (row["doc"]["id"], start) for row in result for start in row["starts"]
    } == expected


def test_overlapping_windows_are_removed_as_one_span():
    assert cut_windows(b"a b\nc d e f  g h", [5, 0, 1], 2) == (b" d e  h", 5)


def test_removes_duplicate_passages_and_preserves_other_text(spark):
    rng = random.Random(3)
    paragraph = generate_text(rng, 120)
    passage = generate_text(rng, 50)
    short_passage = generate_text(rng, 49)
    prefix = generate_text(rng, 40)
    other_prefix = generate_text(rng, 40)
    multiline_passage = "\n".join(generate_text(rng, 20) for _ in range(3))
    original = f"{paragraph}\n{prefix} {passage} omega\n{multiline_passage}\nend\n{short_passage}"
    cases = [
        (1, original, original),
        (1, original, original),
        (2, f"two\n{apply_random_edits(rng, paragraph, 2)}\nzwei", "two\nzwei"),
        (3, f"{other_prefix} three {passage} drei", f"{other_prefix} three  drei"),
        (4, f"four\n{multiline_passage}", "four"),
        (5, f"five\n{short_passage}", f"five\n{short_passage}"),
        (None, paragraph, ""),
        *((doc_id, text, text) for doc_id, text in make_edge_case_documents()[:-1]),
        (*make_edge_case_documents()[-1], "again and again"),
    ]
    docs = with_conflicting_columns(documents(spark, [case[:2] for case in cases]))
    result = records(dedup_substrings(docs))
    assert_conflicting_columns_preserved(result)
    assert len(result) == len(cases)
    rows_by_id = {row["doc_id"]: row for row in result}
    for doc_id, input_text, expected_text in cases:
        num_removed = len(split_words(input_text)) - len(split_words(expected_text))
        row = rows_by_id[doc_id]
        assert (row["text"], row["n_removed_words"], row["has_repeats"]) == (
            expected_text,
            num_removed,
            num_removed > 0,
        )
    assert [rows_by_id[doc_id]["n_removed_paragraphs"] for doc_id in (1, 2, 3, 4)] == [
        0,
        1,
        0,
        3,
    ]
