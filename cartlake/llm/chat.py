"""Format conversations for training, with per-turn spans and a loss mask.

A template is treated as a black box: any function from messages to text. To locate a turn, the
conversation is rendered through that turn and compared with the rendering through the previous one.
The turn's content is separated from its delimiters by rendering it again with each of two
placeholders. The same comparison detects templates that rewrite earlier output, as some do to drop
earlier reasoning.
"""

import re
from collections.abc import Callable, Collection, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
)

from cartlake.llm.batches import map_rows
from cartlake.llm.steps import settled
from cartlake.operators.ordered import scan_groups, sum_before


class Message(NamedTuple):
    """One turn of a conversation."""

    role: str
    text: str


class Span(NamedTuple):
    """Zero-based code point offsets of a turn and its content. End offsets are exclusive."""

    role: str
    start: int
    end: int
    text_start: int
    text_end: int
    in_loss: bool


Template = Callable[[Sequence[Message]], str]

FORMATTED_SCHEMA = """
    formatted string, n_turns long, rewrites_history boolean,
    spans array<struct<
        role: string, start: long, end: long, text_start: long, text_end: long, in_loss: boolean
    >>
"""

# Turn delimiters used by `tagged_template` and control tokens used by common chat models.
CONTROL_STRINGS = (
    "<|",
    "|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)

_TO_ESCAPE = re.compile(
    "|".join(
        [r"\\", *(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROL_STRINGS)]
    )
)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TAGGED_TURN = re.compile(r"<\|(.*?)\|>\n(.*?)</s>\n", re.DOTALL)
# Two Unicode private-use characters that serve as placeholders for a turn's text.
_PLACEHOLDERS = (chr(0xE000), chr(0xE001))


def escape(text: str) -> str:
    """Double existing backslashes and insert one after each control string's first character."""
    return _TO_ESCAPE.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return _ESCAPED.sub(r"\1", text)


def tagged_template(messages: Sequence[Message]) -> str:
    """Render each turn as `<|role|>`, a newline, its text, `</s>` and a newline."""
    return "".join([f"<|{role}|>\n{text}</s>\n" for role, text in messages])


def parse_tagged(formatted: str) -> list[Message]:
    """Recover messages that were escaped and then rendered with `tagged_template`."""
    return [Message(*map(unescape, turn)) for turn in _TAGGED_TURN.findall(formatted)]


def _common_prefix_length(left: str, right: str) -> int:
    """Return the longest common prefix length, using binary search so comparisons run in C."""
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if left[low:middle] == right[low:middle]
            else (low, middle - 1)
        )
    return low


def locate_turns(
    template: Template, messages: Sequence[Message], loss_roles: Collection[str]
) -> tuple[str, list[Span] | None]:
    """Return the formatted conversation and its turn spans (None if the template rewrites history).

    Any template preamble is included in the first turn. If the template omits a turn's text, that
    turn gets an empty text span at its end.
    """
    previous, spans = "", []
    for count, (role, _) in enumerate(messages, start=1):
        rendered = template(messages[:count])
        if not rendered.startswith(previous):
            return template(messages), None
        start, end = len(previous), len(rendered)
        turn = rendered[start:]
        probe_a, probe_b = (
            template([*messages[: count - 1], Message(role, placeholder)])[start:]
            for placeholder in _PLACEHOLDERS
        )
        prefix_len = min(
            _common_prefix_length(probe_a, probe_b),
            _common_prefix_length(probe_a, turn),
        )
        suffix_len = min(
            _common_prefix_length(probe_a[::-1], probe_b[::-1]),
            _common_prefix_length(probe_a[::-1], turn[::-1]),
        )
        text_start = start + prefix_len
        text_end = max(text_start, end - suffix_len)
        spans.append(Span(role, start, end, text_start, text_end, role in loss_roles))
        previous = rendered
    return previous, spans


def _format_conversation(
    turns: list[dict],
    template: Template,
    protect: Callable[[str], str],
    loss_roles: frozenset[str],
) -> tuple:
    messages = [Message(protect(turn["role"]), protect(turn["text"])) for turn in turns]
    formatted, spans = locate_turns(template, messages, loss_roles)
    return formatted, len(messages), spans is None, spans


def format_conversations(
    turns: DataFrame,
    template: Template = tagged_template,
    protect: Callable[[str], str] = escape,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_part: int = 512,
    parts_in_order: bool = False,
) -> DataFrame:
    """Build a training example per conversation: `conv_id`, `part` and `FORMATTED_SCHEMA` columns.

    `turns` needs `conv_id`, `turn`, `role` and `text`; other columns are ignored. Roles and texts
    are first sanitized with `protect`. The loss mask covers the text of spans marked `in_loss`. If
    `rewrites_history` is true, the mask would be unreliable, so `spans` is null.

    Conversations longer than `turns_per_part` are split into zero-indexed parts that are formatted
    independently. No turns are dropped, and no task holds an entire oversized conversation at once.
    With `parts_in_order`, a conversation's parts are contiguous and sorted within one partition for
    sequential readers. Single-part conversations skip this extra shuffle.

    Every row is a turn, including duplicates. Turns are sorted by `turn` with nulls last, then by
    role and text. Null roles and texts become empty strings, and rows with a null `conv_id` form
    one conversation. Text is never truncated, and empty input returns an empty result.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be positive")
    role, text = (make_valid_utf8(coalesce(name, lit(""))) for name in ("role", "text"))
    cleaned_df = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    sort_cols = [col("turn").asc_nulls_last(), "role", "text"]
    indexed_df = scan_groups(
        cleaned_df, ["conv_id"], sort_cols, {"place": sum_before(lit(1))}
    )
    part = floor(col("place") / turns_per_part).alias("part")
    sorted_turns = sort_array(collect_list(struct("place", "role", "text")))
    parts_df = indexed_df.groupBy("conv_id", part).agg(sorted_turns.alias("turns"))
    escaped_roles = frozenset(map(protect, loss_roles))
    format_part = partial(
        _format_conversation,
        template=template,
        protect=protect,
        loss_roles=escaped_roles,
    )
    apply_template = partial(
        map_rows, function=format_part, inputs=["turns"], outputs=FORMATTED_SCHEMA
    )
    if not parts_in_order:
        return apply_template(parts_df)
    # The optimization barrier lets both branches reuse the same shuffle files.
    parts_df = settled(parts_df)
    is_single_part = (col("part") == 0) & (size("turns") < turns_per_part)
    multipart_df = apply_template(parts_df.filter(~is_single_part)).repartition(
        "conv_id"
    )
    return apply_template(parts_df.filter(is_single_part)).union(
        multipart_df.sortWithinPartitions("conv_id", "part")
    )
