"""Test chat turn spans, escaping and round-trip parsing. All conversations are synthetic."""

import hashlib
import random
from itertools import groupby

from cartlake.llm.chat import (
    CONTROL_STRINGS,
    Message,
    escape,
    format_conversations,
    locate_turns,
    parse_tagged,
    tagged_template,
    unescape,
)
from cartlake.llm.queries import compute_chat_digests
from tests.llm.support import records, with_conflicting_columns
from tests.support import make_df, collect_sorted

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SAMPLE_CONVERSATION = [
    Message("user", " hi "),
    Message("assistant", "<think>x</think>yes"),
    Message("user", ""),
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_adversarial_texts_and_roles_round_trip():
    rng = random.Random(1)
    fragments = [*CONTROL_STRINGS, *"\\\n<|>/s", "user"]
    for _ in range(1000):
        messages = [
            Message(
                *(
                    "".join(rng.choices(fragments, k=rng.randint(0, 6)))
                    for _ in range(2)
                )
            )
            for _ in range(rng.randint(1, 4))
        ]
        escaped = [Message(*map(escape, message)) for message in messages]
        assert not any(
            control in text for _, text in escaped for control in CONTROL_STRINGS
        )
        formatted, spans = locate_turns(tagged_template, escaped, ())
        assert parse_tagged(formatted) == messages
        texts = [unescape(formatted[span.text_start : span.text_end]) for span in spans]
        assert texts == [text for _, text in messages]


def test_locates_spans_when_template_adds_prefix_and_strips_whitespace():
    def template(messages):
        role_formats = {"user": "[INST] {} [/INST]", "assistant": "{}</s>"}
        return "<s>" + "".join(
            role_formats[role].format(text.strip()) for role, text in messages
        )

    formatted, spans = locate_turns(template, SAMPLE_CONVERSATION, {"assistant"})
    assert [
        (formatted[span.text_start : span.text_end], span.in_loss) for span in spans
    ] == [
        ("hi", False),
        ("<think>x</think>yes", True),
        ("", False),
    ]
    assert "".join(formatted[span.start : span.end] for span in spans) == formatted


def test_omits_loss_mask_when_template_rewrites_history(spark):
    def strip_reasoning_template(messages):
        history = [text.rpartition("</think>")[2] for _, text in messages[:-1]]
        return "|".join([*history, messages[-1].text])

    rows = [
        (n, turn, *message)
        for n in (2, 3)
        for turn, message in enumerate(SAMPLE_CONVERSATION[:n])
    ]
    result_df = format_conversations(
        make_df(spark, TURNS_SCHEMA, rows), strip_reasoning_template, protect=str
    )
    assert collect_sorted(
        result_df.selectExpr("formatted", "rewrites_history", "spans IS NULL")
    ) == [
        (" hi |<think>x</think>yes", False, False),
        (" hi |yes|", True, True),
    ]


def test_oversized_conversation_is_split_and_reassembled(cramped):
    rows = [
        (1, turn, ["user", "assistant"][turn % 2], f"t{turn}</s>")
        for turn in range(1100)
    ]
    turns_df = make_df(cramped, TURNS_SCHEMA, rows)
    parts_df = format_conversations(turns_df).select("part", "n_turns")
    assert collect_sorted(parts_df) == [(0, 512), (1, 512), (2, 76)]
    [digests] = records(compute_chat_digests(turns_df))
    assert digests["turns_sha256"] == sha256(
        "".join(f"{row[2]}\n{row[3]}\n" for row in rows)
    )
    assert digests["loss_sha256"] == sha256("".join(row[3] for row in rows[1::2]))


def test_parts_are_contiguous_and_ordered_at_boundary_lengths(any_spark):
    turn_counts = {1: 1, 2: 3, 3: 4, 4: 5, 5: 8, None: 30}
    rows = [
        (conv_id, turn, "user", "hi")
        for conv_id, n in turn_counts.items()
        for turn in range(n)
    ]
    turns_df = make_df(any_spark, TURNS_SCHEMA, rows)
    parts_df = format_conversations(turns_df, turns_per_part=4, parts_in_order=True)
    part_rows = parts_df.selectExpr(
        "spark_partition_id()", "conv_id", "part", "n_turns"
    ).collect()
    groups = [
        (key[1], [row[2:] for row in group])
        for key, group in groupby(part_rows, lambda row: row[:2])
    ]
    assert len(groups) == len(turn_counts)
    assert dict(groups) == {
        conv_id: [(start // 4, min(4, n - start)) for start in range(0, n, 4)]
        for conv_id, n in turn_counts.items()
    }


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    long_text = "😀[INST]\\" * 50_000
    ordered_turns = [
        (0, None, "no role"),
        (1, "assistant", None),
        (1, "assistant", "again"),
        (1, "assistant", "again"),
        (1, "user", "a tie"),
        (None, "assistant", long_text),
    ]
    rows = [(conv_id, *row) for conv_id in (5, None) for row in reversed(ordered_turns)]
    result_df = compute_chat_digests(
        with_conflicting_columns(make_df(spark, TURNS_SCHEMA, rows))
    )
    turns_text = "".join(
        f"{role or ''}\n{text or ''}\n" for _, role, text in ordered_turns
    )
    loss_text = f"againagain{long_text}"
    expected = (6, sha256(turns_text), len(loss_text), sha256(loss_text))
    assert [row[:5] for row in collect_sorted(result_df)] == [
        (5, *expected),
        (None, *expected),
    ]


def test_empty_input_returns_no_conversations(spark):
    assert collect_sorted(compute_chat_digests(make_df(spark, TURNS_SCHEMA, []))) == []
