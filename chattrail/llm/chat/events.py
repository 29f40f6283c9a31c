"""Replay a chat event log to reconstruct the final messages.

An event has a ``conv_id``, a sequence number ``seq`` within the conversation, the ``turn`` it applies to,
``kind``, ``role`` and ``text``. Conversations are processed in *segments* of consecutive turns, so that a very
long one is spread over many tasks; a typical one fits in a single segment.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from chattrail.operators.groups import join_groups
from chattrail.operators.ordered import Ordering, running_count
from chattrail.workspace import stored

# Sets a turn's text.
MESSAGE = "message"
# Appends streamed text to a turn.
DELTA = "delta"
# Both set a turn's text and discard the existing content of later turns, which responded to the old text.
EDIT, REGENERATE = "edit", "regenerate"

TURNS_PER_SEGMENT = 1024

_LEAST, _GREATEST = -(2**63), 2**63 - 1
_TRANSCRIPT_ORDER = Ordering(("conversation",), ("turn", "role", "text"))


def _fill_null(column: str, default: object) -> Column:
    return coalesce(column, lit(default)).alias(column)


def transcripts_to_events(transcripts: DataFrame) -> DataFrame:
    """Convert completed transcripts (``conv_id``, ``turn``, ``role``, ``text``) to one message event per row.

    Turns are renumbered from 0. Null turns sort last, ties are broken by role and text, and duplicate rows
    are preserved. A null role or text becomes an empty string.
    """
    conversation = struct("conv_id").alias("conversation")
    turns = transcripts.select(
        conversation,
        _fill_null("turn", _GREATEST),
        _fill_null("role", ""),
        _fill_null("text", ""),
    )
    numbered = _TRANSCRIPT_ORDER.scan(
        _TRANSCRIPT_ORDER.sliced_by_range(turns), number=running_count()
    )
    turn_index = col("number") - 1
    return numbered.select(
        "conversation.conv_id",
        turn_index.alias("seq"),
        turn_index.alias("turn"),
        lit(MESSAGE).alias("kind"),
        "role",
        "text",
    )


def replay_events(
    events: DataFrame, turns_per_segment: int = TURNS_PER_SEGMENT
) -> DataFrame:
    """Return the final messages as ``conv_id``, ``segment``, ``turn``, ``role`` and ``text``.

    Events are applied in ``seq`` order regardless of arrival order, and redelivered events are deduplicated.
    For equal ``seq``, deltas sort last and remaining ties are broken by text. A turn's role is its last
    non-null role, or an empty string.

    A null ``seq`` sorts first, a null ``turn`` sorts last, and null text is treated as empty. Rows with a null
    ``conv_id`` form one conversation. Extra columns and events of other or null kinds, such as ratings, are
    ignored. An empty log returns no rows.
    """
    seq = col("seq")
    kind = col("kind")
    keys = ["conv_id", "segment"]
    event_log = (
        events.where(kind.isin(MESSAGE, DELTA, EDIT, REGENERATE))
        .select(
            "conv_id",
            _fill_null("seq", _LEAST),
            _fill_null("turn", _GREATEST),
            "kind",
            "role",
            _fill_null("text", ""),
        )
        .withColumn("segment", expr(f"turn div {turns_per_segment:d}"))
    )
    max_rewrite_seq = F.max(when(kind.isin(EDIT, REGENERATE), seq))
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("segment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_rewrites = event_log.groupBy(*keys).agg(
        F.max(max_rewrite_seq).over(preceding_window).alias("inherited")
    )
    # Only very long conversations have rewrites in a preceding segment, so this table is almost always tiny.
    prior_rewrites = stored(prior_rewrites.dropna(subset="inherited"))
    cutoff_seq = greatest(
        max_rewrite_seq.over(Window.partitionBy(*keys).orderBy("turn")),
        "inherited",
        lit(_LEAST),
    )
    event = struct("seq", (kind == DELTA).alias("appends"), "text")
    turns = (
        join_groups(event_log, prior_rewrites, keys, "left")
        .withColumn("event", when(seq >= cutoff_seq, event))
        .groupBy(*keys, "turn")
        .agg(
            F.max(when(col("role").isNotNull(), struct("seq", "role")))["role"].alias(
                "role"
            ),
            F.max(when(kind != DELTA, col("event"))).alias("opening"),
            sort_array(collect_set("event")).alias("events"),
        )
    )
    active_events = F.filter(
        "events", lambda e: col("opening").isNull() | (e >= col("opening"))
    )
    text = array_join(active_events["text"], "").alias("text")
    return turns.where(size("events") > 0).select(
        *keys, "turn", _fill_null("role", ""), text
    )
