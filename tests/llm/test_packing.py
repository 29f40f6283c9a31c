"""Tests that check token IDs against the reference tokenizer, and sequence packing against its invariants and a lower bound."""

import math
import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chattrail.llm import queries
from chattrail.llm.common.texts import Texts
from chattrail.llm.packing.plan import (
    SequenceRun,
    pack_best_fit_decreasing,
    count_sequences,
    build_linear_groups,
    plan_packing,
    fill_rounded_slots,
)
from chattrail.llm.packing.sequences import (
    assemble_sequences,
    assign_sequences,
    pack_documents,
)
from chattrail.llm.packing.tokens import DEFAULT_TOKENIZER, CachedWordEncoder
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    get_sample_dir,
    load_sample_rows,
    table,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　.,!'aZ7é—😀",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def get_tokenizer_path(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name=DEFAULT_TOKENIZER):
    return Tokenizer.from_file(str(get_tokenizer_path(name)))


@cache
def word_encoder():
    return CachedWordEncoder(get_tokenizer_path().read_text(encoding="utf-8"))


def compute_expected_pieces(rows, capacity, tokenizer_name=DEFAULT_TOKENIZER):
    encodings = tokenizer(tokenizer_name).encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings):
        ids = np.array([*encoding.ids, 0], "<u4")
        for piece, (start, end) in enumerate(
            pairwise([0, *sorted(range(len(ids), 0, -capacity))])
        ):
            yield doc_id, piece, start, end - start, ids[start:end].tobytes()


def assert_efficient_packing(packed, capacity):
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(
        collect_rows(packed.select(["sequence_id", "offset", "length"]))
    ):
        sequences[sequence_id].append((offset, length))
    for spans in sequences.values():
        ends = list(accumulate(length for _, length in spans))
        assert [offset for offset, _ in spans] == [0, *ends[:-1]] and ends[
            -1
        ] <= capacity
    assert (
        len(sequences)
        <= math.ceil(1.005 * sum(packed["length"].to_pylist()) / capacity) + 1
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
@example(["\n\n<|endoftext|>"])
def test_cached_word_encoder_matches_tokenizer(texts):
    ids, offsets = word_encoder().encode(Texts.of(pa.array(texts)))
    expected = [
        tokenizer().encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_through_packed_sequences(spark, name):
    packed_df = pack_documents(
        documents(spark, make_edge_case_rows()), 256, str(get_tokenizer_path(name))
    )
    pieces = packed_df.toArrow()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert_same_rows(
        pieces.drop_columns(["sequence_id", "offset"]),
        compute_expected_pieces(make_edge_case_rows(), 256, name),
    )
    assert_efficient_packing(pieces, 256)
    for piece in pieces.to_pylist():
        sequence = sequences[piece["sequence_id"]]
        assert sequence.ids[4 * piece["offset"] :].startswith(piece["ids"])
        assert (
            sequence.doc_ids[sequence.offsets.index(piece["offset"])] == piece["doc_id"]
        )


def test_sample_matches_tokenizer_and_packs_efficiently(spark):
    packed = queries.packed_pieces(spark, get_sample_dir()).toArrow()
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in compute_expected_pieces(load_sample_rows(), 2048)
    ]
    assert_same_rows(packed.drop_columns(["sequence_id", "offset"]), expected)
    assert_efficient_packing(packed, 2048)


def test_assignments_do_not_depend_on_partitioning_or_other_columns(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id AS number", "if(id % 3 = 0, 7, 1 + id % 50) AS length", "0 AS offset"
    )
    assignments = assign_sequences(pieces_df, 50).toArrow()
    assert_same_rows(assign_sequences(pieces_df.repartition(5), 50), assignments)
    assert_efficient_packing(assignments, 50)


def test_empty_input_and_invalid_lengths(spark):
    assert collect_rows(pack_documents(documents(spark, []))) == []
    with pytest.raises(ValueError, match="between 1 and 8"):
        assign_sequences(table(spark, [(None,), (9,)], "length bigint"), 8)


@settings(max_examples=200, deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 20) | st.integers(1, 10**11)),
    st.integers(1, 40),
)
def test_plan_assigns_every_piece_exactly_once(counts, num_groups):
    assigned_counts = Counter()
    for run in plan_packing(counts, 60, num_groups):
        assert 0 < run.used <= 60 and run.sequences > 0
        for length, repeats in run.contents:
            assigned_counts[length] += repeats * run.sequences
    assert assigned_counts == counts


def test_linear_groups_have_equal_size_and_round_lengths_up():
    assert build_linear_groups({9: 1, 8: 3, 5: 2, 2: 3}, 3) == {
        9: {9: 1, 8: 2},
        8: {8: 1, 5: 2},
        2: {2: 3},
    }


def test_rounding_slack_carries_over_to_next_slot():
    remaining_counts = Counter({60: 1, 55: 2, 45: 1, 40: 1})
    runs = fill_rounded_slots([60, 40], 3, remaining_counts, 100)
    assert (
        runs
        == [
            SequenceRun(((60, 1), (40, 1)), 1),
            SequenceRun(((55, 1), (45, 1)), 1),
            SequenceRun(((55, 1),), 1),
        ]
        and not remaining_counts
    )


def test_coarse_rounding_is_near_optimal_without_tiny_pieces():
    counts = {length: 10**9 // length for length in range(20, 512)}
    lower_bound = sum(length * count for length, count in counts.items()) / 512
    assert count_sequences(plan_packing(counts, 512, groups=60)) < 1.005 * lower_bound


def test_plan_beats_best_fit_decreasing_on_adversarial_input():
    counts = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert count_sequences(pack_best_fit_decreasing([], counts, 100)) == 1100
    assert count_sequences(plan_packing(counts, 100, groups=50)) <= 902
