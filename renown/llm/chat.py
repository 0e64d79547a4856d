"""Formats conversations as training text, with a loss mask over the assistant's messages.

    <s>[SYSTEM]Be brief.[/SYSTEM][INST]Hello[/INST]Hi.</s>[ROLE]tool[TEXT]42[/ROLE]

A control token inside a message is escaped by inserting a backslash after its first character,
even if it is already escaped. No message can open or close a turn, and every message round-trips.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    length,
    lit,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from renown.llm.reply_trees import best_paths
from renown.llm.tasks import sanitize_utf8
from renown.operators.groups import exclusive_prefix_sum

TURNS_PER_ROW = 1024

ASSISTANT = "assistant"
BOS_TOKEN = "<s>"
# Opening and closing delimiters for the standard roles. Any other role is named in its turn.
ROLE_DELIMITERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("", "</s>"),
}
ROLE = "[ROLE]"
TEXT = "[TEXT]"
END_ROLE = "[/ROLE]"

_CONTROL_TAIL = r"\\*+/?(?:s>|(?:SYSTEM|INST|ROLE|TEXT)\])"
_ESCAPE = re.compile(rf"(?<=[<\[])\\(?={_CONTROL_TAIL})")
_ROLE_BY_CLOSING_TAG = {closing: role for role, (_, closing) in ROLE_DELIMITERS.items()}
_CLOSING_TAG = re.compile(
    "({})".format("|".join(map(re.escape, [*_ROLE_BY_CLOSING_TAG, END_ROLE])))
)


def format_conversations(
    messages: DataFrame, paths_per_tree: int = 1, turns_per_row: int = TURNS_PER_ROW
) -> DataFrame:
    """Format the best paths through each reply tree in ``messages``, one conversation per path.

    Each row has ``conv_id``, ``path_rank``, ``leaf_id``, ``path_score``, ``text`` and
    ``loss_spans``: the ``start`` and ``length``, in code points, of each assistant message.
    A null role or text is treated as empty, and long texts are not truncated. See ``best_paths``
    for the input schema and edge cases.

    Paths longer than ``turns_per_row`` turns are split across rows, so that no task collects an
    unbounded list. Concatenate their texts by ``part`` (zero-based) to get the full conversation.
    """
    group_keys = ["conv_id", "path_rank", "part"]
    prefix = when(col("part") == 0, BOS_TOKEN).otherwise("")
    role, text = (coalesce(sanitize_utf8(name), lit("")) for name in ("role", "text"))
    opening = concat(lit(ROLE), escape(role), lit(TEXT))
    closing = lit(END_ROLE)
    for standard_role, (open_tag, close_tag) in ROLE_DELIMITERS.items():
        opening = when(role == standard_role, open_tag).otherwise(opening)
        closing = when(role == standard_role, close_tag).otherwise(closing)
    turns = best_paths(messages, paths_per_tree).select(
        *("conv_id", "path_rank", "leaf_id", "path_score", "position"),
        floor(col("position") / turns_per_row).alias("part"),
        (role == ASSISTANT).alias("has_loss"),
        concat(opening, escape(text), closing).alias("turn"),
    )
    open_len, close_len = map(len, ROLE_DELIMITERS[ASSISTANT])
    span = struct(
        (
            length(prefix)
            + exclusive_prefix_sum(length("turn"), group_keys, ["position"])
            + open_len
        ).alias("start"),
        (length("turn").cast("bigint") - open_len - close_len).alias("length"),
    )
    turns_with_spans = turns.withColumn("span", when(col("has_loss"), span))
    sorted_turns = sort_array(collect_list(struct("position", "turn", "span")))
    return (
        turns_with_spans.groupBy(*group_keys, "leaf_id", "path_score")
        .agg(sorted_turns.alias("turns"))
        .select(
            *group_keys,
            "leaf_id",
            "path_score",
            concat(prefix, array_join("turns.turn", "")).alias("text"),
            array_compact("turns.span").alias("loss_spans"),
        )
    )


def escape(text: Column) -> Column:
    """Escape the control tokens in a text."""
    return regexp_replace(text, rf"[<\[](?={_CONTROL_TAIL})", r"$0\\")


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPE.sub("", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation, or one part of it, into each turn's role and original text."""
    parts = _CLOSING_TAG.split(formatted.removeprefix(BOS_TOKEN))
    turns = []
    for body, closing in zip(parts[::2], parts[1::2]):
        if role := _ROLE_BY_CLOSING_TAG.get(closing):
            text = body.removeprefix(ROLE_DELIMITERS[role][0])
        else:
            role, _, text = body.removeprefix(ROLE).partition(TEXT)
        turns.append((unescape(role), unescape(text)))
    return turns
