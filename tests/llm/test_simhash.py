"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
from itertools import combinations

import pytest
import xxhash

from cartlake.llm.groups import find_connected_groups
from cartlake.llm.simhash import (
    drop_near_duplicates,
    build_key_masks,
    find_near_duplicate_groups,
)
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
from tests.support import make_df, sort_rows, collect_sorted


def reference_simhash(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxhash.xxh64(" ".join(words[i : i + 3]).encode(), 42).intdigest()
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_at_least_one_key_matches_within_hamming_distance(distance):
    masks = build_key_masks(distance)
    for flipped_bits in combinations(range(64), distance):
        assert any(not mask & sum(1 << bit for bit in flipped_bits) for mask in masks)


def test_groups_match_brute_force(any_spark):
    rng = random.Random(1)
    texts = [generate_text(rng, 300) for _ in range(5)]
    for _ in range(150):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randint(0, 2)))
    rows = [
        *zip(rng.sample(range(-50, 500), len(texts)), texts),
        *make_edge_case_documents(),
    ]
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    assert any((fingerprints[a] ^ fingerprints[b]).bit_count() == 2 for a, b in edges)
    assert collect_sorted(
        find_near_duplicate_groups(documents(any_spark, rows))
    ) == sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id, doc_id == component_id)
        for doc_id, component_id in reference_connected_components(
            fingerprints, edges
        ).items()
    )


def test_merges_connected_components_across_tasks(spark):
    rng = random.Random(2)
    nodes = [rng.randrange(-(2**63), 2**63) for _ in range(200)]
    edges = [
        *zip(nodes[:60], nodes[1:]),
        *(tuple(rng.sample(nodes[70:], 2)) for _ in range(80)),
    ]
    result = find_connected_groups(
        make_df(spark, "a bigint, b bigint", edges), links_per_task=30
    )
    assert dict(collect_sorted(result)) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [
        (7, "a b c"),
        (7, "a b c"),
        (None, "A B C"),
        (None, "x y z"),
        (9, None),
        (8, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result_rows = records(drop_near_duplicates(docs))
    assert_conflicting_columns_preserved(result_rows)
    assert list(result_rows[0]) == docs.columns
    expected = [(7, "a b c"), (8, ""), (None, "x y z")]
    assert sort_rows((row["doc_id"], row["text"]) for row in result_rows) == expected
