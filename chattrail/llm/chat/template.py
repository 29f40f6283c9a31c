"""Render messages as ChatML: ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline.

Text is escaped to prevent special token injection: wherever ``<`` is followed by zero or more backslashes and
``|``, one extra backslash is inserted, and parsing removes it again. Roles are percent-encoded.
"""

import re
from collections.abc import Iterator
from urllib.parse import unquote_plus

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    length,
    lit,
    regexp_replace,
    sort_array,
    struct,
    url_encode,
    when,
)

from chattrail.llm.chat.events import TURNS_PER_SEGMENT, replay_events

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TRAINED_ROLE = "assistant"

_TURN_PATTERN = re.compile(
    rf"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: str) -> str:
    return re.sub(r"<\\(?=\\*+\|)", "<", text)


def parse_turns(rendered: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn."""
    return (
        (unquote_plus(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(rendered)
    )


def render(messages: DataFrame) -> DataFrame:
    """Render final messages into one row per segment: ``conv_id``, ``segment``, ``text`` and ``loss_spans``.

    Concatenating the segments in order gives the full conversation. Each span holds the ``start`` and ``end``
    code point offsets of one ``TRAINED_ROLE`` message within the row's text, excluding the special tokens.
    """
    keys = ["conv_id", "segment"]
    turn_suffix = f"{TURN_END}\n"
    rendered_turn = concat(
        lit(TURN_START), url_encode("role"), lit("\n"), "body", lit(turn_suffix)
    )
    body_end = F.sum(length("marked")).over(
        Window.partitionBy(*keys).orderBy("turn")
    ) - len(turn_suffix)
    span = struct((col("end") - length("body")).alias("start"), "end")
    return (
        messages.withColumn("body", escape(col("text")))
        .withColumn("marked", rendered_turn)
        .withColumn("end", body_end)
        .groupBy(*keys)
        .agg(
            array_join(
                sort_array(collect_list(struct("turn", "marked")))["marked"], ""
            ).alias("text"),
            sort_array(collect_list(when(col("role") == TRAINED_ROLE, span))).alias(
                "loss_spans"
            ),
        )
    )


def format_chats(
    events: DataFrame, turns_per_segment: int = TURNS_PER_SEGMENT
) -> DataFrame:
    """Apply ``replay_events``, then ``render``. Text is never truncated, and empty messages still produce a turn."""
    return render(replay_events(events, turns_per_segment))
