"""Tests for chat event replay and formatting. All conversations in this file are synthetic."""

import hashlib
from collections import defaultdict
from random import Random

import pytest

from chattrail.llm import queries
from chattrail.llm.chat.audit import compute_conversation_digests
from chattrail.llm.chat.events import (
    DELTA,
    EDIT,
    MESSAGE,
    REGENERATE,
    replay_events,
    transcripts_to_events,
)
from chattrail.llm.chat.template import format_chats
from chattrail.llm.corpus import TABLE_SCHEMAS
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import prose, get_sample_dir, query_sample, table

EVENTS_SCHEMA = "conv_id bigint, seq bigint, turn bigint, kind string, role string, text string, segment int, event int"


def replay(events):
    """Deduplicate each conversation's events and apply them in sequence order."""
    texts, roles = defaultdict(dict), {}
    for conv_id, _, turn, kind, role, text in sorted(
        set(events), key=lambda event: event[1]
    ):
        if kind in (EDIT, REGENERATE):
            texts[conv_id] = {
                prior_turn: prior_text
                for prior_turn, prior_text in texts[conv_id].items()
                if prior_turn < turn
            }
        if kind in (MESSAGE, DELTA, EDIT, REGENERATE):
            texts[conv_id][turn] = (
                texts[conv_id].get(turn, "") if kind == DELTA else ""
            ) + (text or "")
            roles[conv_id, turn] = role or roles.get((conv_id, turn), "")
    return [
        (conv_id, turn, roles[conv_id, turn], text)
        for conv_id, text_by_turn in texts.items()
        for turn, text in text_by_turn.items()
    ]


def compute_digests(rows):
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, turns in turns_by_conv.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        yield conv_id, len(turns), transcript_digest, len(loss_text), loss_digest


def test_applies_edit_and_regenerate_events(spark):
    events = [
        (0, MESSAGE, "user", "2+3?"),
        (1, DELTA, "assistant", "5"),
        (2, MESSAGE, "user", "thanks"),
        (0, EDIT, None, "2+2?"),
        (1, DELTA, "assistant", "five"),
        (1, REGENERATE, None, None),
        (1, DELTA, None, "fo"),
        (1, DELTA, None, "ur"),
    ]
    (row,) = format_chats(
        table(
            spark, [(1, seq, *event) for seq, event in enumerate(events)], EVENTS_SCHEMA
        )
    ).collect()
    assert (
        row.text
        == "<|im_start|>user\n2+2?<|im_end|>\n<|im_start|>assistant\nfour<|im_end|>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["four"]


@pytest.mark.parametrize("turns_per_segment", [2, 1024])
def test_out_of_order_and_duplicate_events_match_sequential_replay(
    spark, turns_per_segment
):
    rng = Random(0)
    kinds = [MESSAGE] * 4 + [DELTA] * 9 + [EDIT, REGENERATE, "rating", None]
    roles = ["user", "assistant", None]
    events = [
        (
            conv_id,
            seq,
            rng.randint(-3, 8),
            *map(rng.choice, (kinds, roles, [f"{seq} ", None])),
        )
        for conv_id in (None, *range(60))
        for seq in range(rng.randint(1, 60))
    ]
    events += rng.sample(events, 300)
    rng.shuffle(events)
    assert_same_rows(
        replay_events(table(spark, events, EVENTS_SCHEMA), turns_per_segment).drop(
            "segment"
        ),
        replay(events),
    )


def test_handles_null_and_tied_sort_keys(spark):
    events = [(1, 5, 0, DELTA, "a", "z"), (1, 5, 0, DELTA, "a", "y")]
    events += [(1, None, 0, MESSAGE, "a", "x"), (1, 1, None, MESSAGE, "b", "w")]
    assert collect_rows(
        replay_events(table(spark, events, EVENTS_SCHEMA))
        .orderBy("turn")
        .select("text")
    ) == [("xyz",), ("w",)]


@pytest.mark.parametrize("turns_per_segment", [7, 1024])
def test_adversarial_transcripts_round_trip(spark, turns_per_segment):
    rng = Random(1)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<",
        "|",
        "\\",
        "<\\|",
        "\n",
        "\r",
        "assistant",
        "😀",
        "$1",
        " ",
        "%0A",
        "+",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    rows = [
        (
            n % 40,
            n // 40,
            rng.choice(["assistant", make_adversarial_text(), None]),
            make_adversarial_text(),
        )
        for n in range(400)
    ]
    rows += [(99, turn, "assistant", str(turn)) for turn in range(9000)] + rows[:9]
    rows += [
        (None, 0, "user", None),
        (1, None, "assistant", prose(0, 50_000)),
        (1, 0, "assistant", "a tie"),
    ]
    formatted_df = format_chats(
        transcripts_to_events(table(spark, rows, TABLE_SCHEMAS["conversations"])),
        turns_per_segment,
    )
    assert_same_rows(
        compute_conversation_digests(formatted_df).drop("formatted_chars"),
        compute_digests(rows),
    )


def test_sample_transcripts_round_trip(spark):
    digests_df = compute_conversation_digests(
        queries.formatted_chats(spark, get_sample_dir())
    ).drop("formatted_chars")
    assert_same_rows(
        digests_df,
        compute_digests(collect_rows(query_sample("SELECT * FROM conversations"))),
    )


def test_empty_input(spark):
    assert (
        collect_rows(
            compute_conversation_digests(format_chats(table(spark, [], EVENTS_SCHEMA)))
        )
        == []
    )
