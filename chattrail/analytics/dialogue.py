"""Conversation transcripts, reply latency and user input reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    desc,
    isnotnull,
    struct,
    when,
)

from chattrail import vocabulary as words
from chattrail.functions.text import digest, normalise_input
from chattrail.functions.times import elapsed_ms
from chattrail.operators.groups import first_per_group, top_per_group
from chattrail.operators.ordered import latest, previous, running_count, running_sum
from chattrail.plans.blocks import (
    CASE_ORDER,
    get_named_block,
    forward_fill_blocks,
    build_case_timeline,
)
from chattrail.plans.events import is_rule, is_timed, is_type, is_user_message
from chattrail.schemas import LINE_KEY
from chattrail.workspace import stored

_MESSAGE_DEDUP_KEYS = ["case_id", "message_id", "ts_utc", "text"]


def build_transcripts(events: DataFrame) -> DataFrame:
    """Return each case's deduplicated messages with their sequence number, turn and block."""
    is_message = isnotnull("var_emisor")
    timeline = build_case_timeline(
        events.where(is_message | get_named_block().isNotNull()),
        "message_id",
        "var_emisor",
        "var_valor",
        when(is_message, digest(col("msg_text"))).alias("text"),
        get_named_block().alias("named"),
    )
    deduplicated = first_per_group(
        timeline.where(is_message), _MESSAGE_DEDUP_KEYS, LINE_KEY
    ).unionByName(timeline.where(~is_message))
    numbered = CASE_ORDER.scan(
        deduplicated,
        seq_no=running_count(is_message),
        turn_no=running_count(is_user_message()),
        block=latest(col("named")),
    )
    messages = numbered.where(is_message).fillna(words.UNKNOWN_BLOCK, ["block"])
    return messages.selectExpr(
        "case_id",
        "seq_no",
        "turn_no",
        "ts_utc",
        "var_emisor AS sender",
        "var_valor AS said",
        "block",
    )


def reply_latency(events: DataFrame) -> DataFrame:
    """Compute the time to the bot's first reply per user turn, with the count and total time of calls in between."""
    is_call = is_type(words.INTEGRATION)
    turn_events = events.where(
        is_timed() & isnotnull("message_id") & (is_call | col("var_es_mensaje"))
    ).select(
        *CASE_ORDER.columns,
        "message_id",
        "var_emisor",
        "int_duracion_ms",
        is_call.alias("is_call"),
        digest(col("msg_text")).alias("text"),
    )
    timeline = build_case_timeline(
        first_per_group(turn_events, _MESSAGE_DEDUP_KEYS, LINE_KEY),
        "message_id",
        "var_emisor",
        "int_duracion_ms",
        "is_call",
    )
    running_totals = CASE_ORDER.within("message_id").scan(
        timeline,
        questions=running_count(is_user_message()),
        calls=running_count(col("is_call")),
        call_ms=running_sum(col("int_duracion_ms").cast("decimal(28,0)")),
    )
    snapshot = struct("ts_utc", "calls", "call_ms")
    turns = (
        running_totals.where("questions > 0")
        .groupBy("case_id", "message_id")
        .agg(
            CASE_ORDER.first_value(snapshot).alias("asked"),
            CASE_ORDER.first_value(
                when(col("var_emisor") == words.BOT, snapshot)
            ).alias("replied"),
        )
    )
    return turns.select(
        "case_id",
        "message_id",
        col("asked.ts_utc").alias("asked_at"),
        col("replied.ts_utc").alias("replied_at"),
        elapsed_ms("asked.ts_utc", "replied.ts_utc").alias("wait_ms"),
        (col("replied.calls") - col("asked.calls")).alias("calls"),
        (col("replied.call_ms") - col("asked.call_ms"))
        .try_cast("bigint")
        .alias("call_ms"),
    )


def misunderstood_inputs(events: DataFrame) -> DataFrame:
    """Return each fallback's ``case_id`` and ``block``, with the user's preceding ``input_text`` in that turn."""
    is_turn_event = (
        is_timed()
        & isnotnull("message_id")
        & (is_rule(words.FALLBACK) | is_user_message())
    )
    timeline = build_case_timeline(
        events.where(is_turn_event | get_named_block().isNotNull()),
        "message_id",
        "rule_no",
        when(is_user_message(), col("var_valor")).alias("said"),
        get_named_block().alias("named"),
    )
    with_blocks = forward_fill_blocks(timeline, block=col("named")).where(
        "named IS NULL"
    )
    fallbacks = (
        CASE_ORDER.within("message_id")
        .scan(with_blocks, cause=previous(col("said")))
        .where(is_rule(words.FALLBACK))
    )
    return fallbacks.where("cause IS NOT NULL").select(
        "case_id", "block", normalise_input(col("cause")).alias("input_text")
    )


def top_fallback_inputs(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the inputs that most often triggered a fallback in each block."""
    counts = (
        misunderstood_inputs(events)
        .groupBy("block", "input_text")
        .agg(count("*").alias("fallbacks"), countDistinct("case_id").alias("cases"))
    )
    return top_per_group(
        counts, ["block"], [desc("fallbacks"), "input_text"], top_n
    ).select("block", "place", "input_text", "fallbacks", "cases")


def frequent_inputs(events: DataFrame, one_in: int = 200) -> DataFrame:
    """Return exact counts for texts that make up at least ``1 / one_in`` of all non-empty user inputs."""
    user_inputs = events.where(col("var_emisor") == words.USER).select(
        normalise_input(col("var_valor")).alias("input_text")
    )
    counts = stored(
        user_inputs.where("input_text != ''")
        .groupBy("input_text")
        .agg(count("*").alias("occurrences"))
    )
    return counts.where(
        col("occurrences") * one_in >= counts.agg(F.sum("occurrences")).scalar()
    )
