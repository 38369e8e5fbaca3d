"""Test benchmark decontamination against a brute-force sliding-window reference."""

import random
import re

import pytest

from cartlake.llm import decontamination
from cartlake.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    mark_contamination,
)
from tests.llm.support import (
    ascii_lower,
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    records,
    with_conflicting_columns,
)
from tests.support import make_df, sort_rows, collect_sorted


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def window_matches(
    window: list[str], candidate: list[str], config: MatchConfig
) -> bool:
    if config.containment == 1:
        return window == candidate
    shingle_size = min(config.shingle_words, len(window))
    offsets = range(len(window) - shingle_size + 1)
    shingle_matches = [
        window[i : i + shingle_size] == candidate[i : i + shingle_size] for i in offsets
    ]
    return sum(shingle_matches) >= config.containment * len(shingle_matches)


def brute_force(
    rows: list[tuple], items: list[tuple], config: MatchConfig
) -> list[tuple]:
    windows = [
        (item_id, words[start : start + config.window_words])
        for item_id, words in (
            (item_id, split_normalized_words(text)) for item_id, text in items
        )
        for start in range(max(len(words) - config.window_words + 1, bool(words)))
    ]
    result = []
    for doc_id, text in rows:
        words, matched_positions, matched_item_ids = (
            split_normalized_words(text),
            set(),
            set(),
        )
        for item_id, window in windows:
            for start in range(len(words) - len(window) + 1):
                if window_matches(window, words[start : start + len(window)], config):
                    matched_positions.update(range(start, start + len(window)))
                    matched_item_ids.add(item_id)
        sorted_item_ids = sorted(map(str, matched_item_ids - {None}))
        result.append(
            (
                doc_id,
                text,
                len(words),
                sorted(matched_positions),
                sorted_item_ids,
                bool(matched_positions),
            )
        )
    return result


def make_contaminated_corpus() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(1)
    long_text = generate_text(rng, 25)
    texts = [
        long_text,
        long_text[30:],
        generate_text(rng, 10),
        generate_text(rng, 7),
        "Two, words!",
        "one",
        "?!",
        None,
    ]
    items = [
        *enumerate(texts, 7),
        (7, long_text),
        (None, generate_text(rng, 12)),
        (20, "la " * 12),
    ]
    rows = [(1, "LA-la " * 5), (2, "la " * 9), (3, long_text.upper())]
    for doc_id in range(10, 90):
        words = (rng.choice(items)[1] or "").split()
        excerpt = apply_random_edits(
            rng, " ".join(words[rng.randint(0, 1) :]), rng.randint(0, 1)
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, rng.randint(0, 2))} {excerpt}; {generate_text(rng, doc_id % 3)}",
            )
        )
    return rows, items


def test_exact_overlap_matches_brute_force(spark):
    rows, items = make_contaminated_corpus()
    rows += make_edge_case_documents()
    benchmark_df = make_df(spark, "item_id int, text string", items)
    result_df = mark_contamination(documents(spark, rows), benchmark_df)
    assert collect_sorted(result_df) == brute_force(rows, items, MatchConfig())


def test_partial_containment_matches_brute_force_without_broadcast(
    cramped, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SHINGLES", 0)
    (rows, items), config = make_contaminated_corpus(), MatchConfig(11, 2, 0.7)
    benchmark_df = make_df(cramped, "item_id int, text string", items)
    result_df = mark_contamination(documents(cramped, rows), benchmark_df, config)
    assert collect_sorted(result_df) == brute_force(rows, items, config)


def test_drops_only_contaminated_rows_despite_null_or_duplicate_ids(spark):
    rows = [
        (None, "a secret answer"),
        (None, "clean"),
        (1, "ok"),
        (1, "ok"),
        (1, "Secret answer"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    benchmark_df = make_df(spark, "item_id int, text string", [(1, "secret answer")])
    clean_rows = records(
        drop_contaminated(docs_df, with_conflicting_columns(benchmark_df))
    )
    assert_conflicting_columns_preserved(clean_rows)
    expected = [(1, "ok"), (1, "ok"), (None, "clean")]
    assert sort_rows((row["doc_id"], row["text"]) for row in clean_rows) == expected


def test_empty_benchmark_keeps_all_documents(spark):
    benchmark_df = make_df(spark, "item_id int, text string", [])
    assert collect_sorted(
        drop_contaminated(documents(spark, [(1, "text")]), benchmark_df)
    ) == [(1, "text")]


def test_rejects_invalid_containment():
    with pytest.raises(ValueError, match="containment"):
        MatchConfig(containment=0)


def test_splits_words_on_all_ascii_separators_without_regex(spark, capsys):
    # Synthetic input: every ASCII character and a few non-ASCII ones, between and around two words.
    chars = [*map(chr, range(128)), "\x80", "\x85", "\xa0", "É", "\u2028", "😀"]
    rows = [
        (doc_id, f"{char}Left{char}{char}right{char}")
        for doc_id, char in enumerate(chars)
    ]
    items = [(1, "left right"), (2, "éleftéérighté")]
    benchmark_df = make_df(spark, "item_id int, text string", items)
    result_df = mark_contamination(documents(spark, rows), benchmark_df)
    assert collect_sorted(result_df) == brute_force(rows, items, MatchConfig())
    result_df.explain()
    assert "regexp" not in capsys.readouterr().out
