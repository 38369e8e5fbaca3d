"""Detect licence notices and SPDX tags in documents and score how restrictive they are.

An Aho-Corasick automaton finds every notice phrase and tag in a single pass over a text's words,
regardless of the number of phrases. Each tag is followed by an SPDX expression such as
`MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)`, which a shunting-yard parser evaluates.
"""

import re
from collections.abc import Iterator, Mapping
from functools import cached_property
from itertools import islice

import ahocorasick
from pyspark.sql import DataFrame

from cartlake.llm.batches import map_rows

# Lowercase notice phrases whose match positions are reported, mapped to their labels.
BASE_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Additional phrases from well-known licences, mapped to their labels.
NOTICES = {
    "all rights reserved": "proprietary",
    "apache licence": "apache",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nc nd": "cc-by-nc-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "gnu general public licence": "gpl",
    "gnu lesser general public license": "lgpl",
    "isc license": "isc",
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "mozilla public license": "mpl",
    "released into the public domain": "public-domain",
}
SPDX_TAG = "spdx license identifier"
UNKNOWN = "unknown"

# Restriction score for each label, from 0 (unrestricted) to 1 (no use is granted).
RESTRICTION_SCORES = {
    **dict.fromkeys(["cc0", "public-domain", "unlicense", "0bsd"], 0.1),
    **dict.fromkeys(["apache", "bsd", "cc-by", "isc", "mit", "zlib"], 0.2),
    **dict.fromkeys(["epl", "lgpl", "mpl"], 0.4),
    **dict.fromkeys(["cc-by-sa", "gfdl", "gpl"], 0.6),
    **dict.fromkeys(["agpl", "cc-by-nd"], 0.7),
    **dict.fromkeys(["cc-by-nc", "cc-by-nc-nd", "cc-by-nc-sa"], 0.8),
    UNKNOWN: 0.9,
    "proprietary": 1.0,
}
# Multiplier applied to a licence's restriction score when it has a WITH exception.
EXCEPTION_FACTOR = 0.75

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
# An expression ends at the end of the line, or where an operand is not followed by an operator.
_OPERAND = rb"[ \t(]*[a-z0-9][\w.+:-]*[ \t)]*"
_EXPRESSION = re.compile(
    rb"(?i)[ \t]*:?((?:%b(?:(?:and|or|with)\b%b)*)?)" % (_OPERAND, _OPERAND)
)
_TERM = re.compile(r"[()]|[a-z0-9][\w.+:-]*")
_FAMILY = re.compile(r"(.*?)(?:-\d.*|[.+:-]*)")
_WORD = re.compile(rb"[^ ]+")
# Lowercases ASCII letters, keeps digits and non-ASCII bytes, and maps everything else to a space.
_NORMALIZE_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()

FINDINGS_SCHEMA = """
    n_words long, n_base long, first_word long, last_word long, base_labels array<string>,
    labels array<string>, expressions array<string>, score double
"""


def to_postfix(expression: str) -> list[str]:
    """Convert a licence expression to lowercase postfix tokens. Raise ValueError if malformed."""
    output, operators = [], []
    expects_operand = True
    for term in _TERM.findall(expression.lower()):
        if expects_operand == (term in _PRECEDENCE or term == ")"):
            raise ValueError(f"misplaced {term!r} in {expression!r}")
        expects_operand = term in _PRECEDENCE or term == "("
        if term == "(":
            operators.append(term)
        elif term in _PRECEDENCE or term == ")":
            while operators and _PRECEDENCE.get(operators[-1], 0) >= _PRECEDENCE.get(
                term, 1
            ):
                output.append(operators.pop())
            if term != ")":
                operators.append(term)
            elif not operators or operators.pop() != "(":
                raise ValueError(f"unopened bracket in {expression!r}")
        else:
            output.append(term)
    if expects_operand or "(" in operators:
        raise ValueError(f"unfinished expression {expression!r}")
    return output + operators[::-1]


def evaluate_expression(expression: str) -> tuple[set[str], float]:
    """Return the licence labels in an expression and its restriction score.

    OR takes the lower score, AND takes the higher, and WITH scales the score by `EXCEPTION_FACTOR`.
    An unlisted licence or a malformed expression is labelled `UNKNOWN`.
    """
    try:
        terms = to_postfix(expression)
    except ValueError:
        terms = [UNKNOWN]
    stack: list[tuple[set[str], float]] = []
    for term in terms:
        if term not in _PRECEDENCE:
            family = _FAMILY.fullmatch(term)[1]
            label = family if family in RESTRICTION_SCORES else UNKNOWN
            stack.append(({label}, RESTRICTION_SCORES[label]))
            continue
        (right_labels, right), (left_labels, left) = stack.pop(), stack.pop()
        if term == "with":
            stack.append((left_labels, round(left * EXCEPTION_FACTOR, 6)))
        else:
            stack.append(
                (
                    left_labels | right_labels,
                    (max if term == "and" else min)(left, right),
                )
            )
    return stack[0]


class LicenseScanner:
    """Scan a text into a `FINDINGS_SCHEMA` row. Each task lazily builds its own automaton."""

    def __init__(self, notices: Mapping[str, str] = NOTICES) -> None:
        self._labels = {**notices, **BASE_NOTICES}

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for phrase in (*self._labels, SPDX_TAG):
            words = phrase.encode().translate(_NORMALIZE_TABLE).split()
            automaton.add_word(self._spaced(words), (phrase, len(words)))
        automaton.make_automaton()
        return automaton

    @staticmethod
    def _spaced(words: list[bytes]) -> str:
        """Join words with spaces and pad both ends, so that only whole words can match."""
        return b" ".join([b"", *words, b""]).decode("latin-1")

    def _places(self, words: list[bytes]) -> Iterator[tuple[int, int, str]]:
        """Yield each match's start and exclusive end word indices and phrase, ordered by end."""
        padded = self._spaced(words)
        prev_offset = 0
        end = 0
        for offset, (phrase, num_words) in self._automaton.iter(padded):
            end = end + padded.count(" ", prev_offset, offset)
            prev_offset = offset
            yield end - num_words, end, phrase

    def __call__(self, text: bytes) -> tuple:
        normalized = text.translate(_NORMALIZE_TABLE)
        words = normalized.split()
        base_matches = []
        labels = set()
        expressions = {}
        longest = {}
        spans, consumed = _WORD.finditer(normalized), 0
        for start, end, phrase in self._places(words):
            if phrase == SPDX_TAG:
                tag_end = next(islice(spans, end - consumed - 1, None)).end()
                consumed = end
                expression = _EXPRESSION.match(text, tag_end)[1].decode().strip(" \t.-")
                expressions[expression] = evaluate_expression(expression)
                continue
            labels.add(self._labels[phrase])
            longest[start] = self._labels[phrase]
            if phrase in BASE_NOTICES:
                base_matches.append((start, BASE_NOTICES[phrase]))
        scores = [
            RESTRICTION_SCORES.get(label, RESTRICTION_SCORES[UNKNOWN])
            for label in longest.values()
        ]
        return (
            len(words),
            len(base_matches),
            min(base_matches)[0] if base_matches else None,
            max(base_matches)[0] if base_matches else None,
            sorted({label for _, label in base_matches}),
            sorted(
                labels.union(*(spdx_labels for spdx_labels, _ in expressions.values()))
            ),
            list(expressions),
            max(
                [0.0, *scores, *(spdx_score for _, spdx_score in expressions.values())]
            ),
        )


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Scan each document for licences, replacing `text` with the `FINDINGS_SCHEMA` columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    `n_base` counts the `BASE_NOTICES` matches, and `first_word` and `last_word` are their minimum
    and maximum zero-based start word indices, or null if there are none. `labels` is the union of
    `base_labels` and the labels from matched `notices` and SPDX `expressions`. `score` is the
    highest restriction score found (see `RESTRICTION_SCORES`), using the longest match at each
    start position, or 0 if nothing matches.

    Each text is scanned independently and in full, so IDs, ties and duplicates have no effect. A
    null text has no words. Output columns overwrite those with the same name, and empty input gives
    an empty result.
    """
    return map_rows(docs, LicenseScanner(notices), ["text"], FINDINGS_SCHEMA)
