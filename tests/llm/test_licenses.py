"""Test license phrase matching, SPDX tags and expressions. All license notices are synthetic."""

import random

import pytest

from cartlake.llm.licenses import (
    RESTRICTION_SCORES,
    LicenseScanner,
    evaluate_expression,
    scan_licenses,
    to_postfix,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    records,
    with_conflicting_columns,
)


def test_to_postfix_respects_operator_precedence():
    assert to_postfix("A OR b AND c WITH d") == "a b c d with and or".split()
    assert to_postfix("(a or b) and c and d") == "a b or c and d and".split()


@pytest.mark.parametrize(
    "expression", ["", "()", "MIT OR", "AND MIT", "(MIT", "MIT)", "MIT ISC"]
)
def test_malformed_expressions_are_unknown(expression):
    with pytest.raises(ValueError):
        to_postfix(expression)
    assert evaluate_expression(expression) == (
        {"unknown"},
        RESTRICTION_SCORES["unknown"],
    )


def test_random_expression_scores_match_recursive_evaluation():
    rng = random.Random(1)
    labels_by_spdx_id = {
        "MIT": "mit",
        "GPL-2.0+": "gpl",
        "CC-BY-NC-4.0": "cc-by-nc",
        "CC0-1.0": "cc0",
    }

    def generate_expression(depth: int, parent_op: str) -> tuple[str, float]:
        if depth == 0 or rng.random() < 0.2:
            spdx_id = rng.choice(list(labels_by_spdx_id))
            return spdx_id, RESTRICTION_SCORES[labels_by_spdx_id[spdx_id]]
        op, combine = rng.choice([("AND", max), ("OR", min)])
        (left, left_score), (right, right_score) = generate_expression(
            depth - 1, op
        ), generate_expression(depth - 1, op)
        text = f"{left} {op} {right}"
        return f"({text})" if (op, parent_op) == ("OR", "AND") else text, combine(
            left_score, right_score
        )

    for _ in range(300):
        expression, expected_score = generate_expression(4, "")
        assert evaluate_expression(expression)[1] == expected_score


@pytest.mark.parametrize(
    ("text", "labels", "score"),
    [
        ("We submit licenses to the accby office; émit license.", [], 0),
        ("Licensed under CC BY-NC 4.0.", ["cc-by", "cc-by-nc"], 0.8),
        ("é /* SPDX-License-Identifier: MIT OR GPL-3.0-only */", ["gpl", "mit"], 0.2),
        (
            "<!-- SPDX-License-Identifier: GPL-2.0 WITH Some-exception -->",
            ["gpl"],
            0.45,
        ),
        (
            "SPDX-License-Identifier: ISC\n#spdx-license-identifier:Own-1",
            ["isc", "unknown"],
            0.9,
        ),
        ("So SPDX-License-Identifier: BSD-3-Clause goes on and on", ["bsd"], 0.2),
        ("MIT\nLicense. All rights reserved", ["mit", "proprietary"], 1),
    ],
)
def test_scanner_returns_labels_and_score(text, labels, score):
    *_, actual_labels, _, actual_score = LicenseScanner()(text.encode())
    assert (actual_labels, actual_score) == (labels, score)


def test_reports_match_positions_for_edge_case_rows(spark):
    long_text = "word " * 100_000 + "cc cc BY, the GNU General Public License; cc by"
    docs_df = documents(
        spark, [(1, None), (2, ""), (None, long_text), (None, long_text)]
    )
    result = records(
        scan_licenses(
            with_conflicting_columns(docs_df).selectExpr("*", "'old' AS score")
        )
    )
    assert_conflicting_columns_preserved(result)
    columns = ("n_words", "n_base", "first_word", "last_word", "base_labels", "score")
    assert sorted(tuple(map(row.get, columns)) for row in result) == [
        *[(0, 0, None, None, [], 0)] * 2,
        *[(100_010, 3, 100_001, 100_008, ["cc-by", "gpl"], 0.6)] * 2,
    ]
