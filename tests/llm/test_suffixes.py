"""Test substring deduplication against a brute-force lookup of all sliding byte windows."""

import hashlib
import re
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chattrail.llm import queries
from chattrail.llm.common.texts import Texts
from chattrail.llm.dedup.bwt import BurrowsWheeler
from chattrail.llm.dedup.suffixes import remove_repeated_strings
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    rank,
    get_sample_dir,
    load_sample_rows,
)


def brute_force_substring_dedup(rows, length):
    first_rank_by_window = {}
    for doc_id, text in sorted(set(rows), key=lambda row: rank(row[0])):
        data, doc_rank = (text or "").encode(), rank(doc_id)
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if (
                first_rank_by_window.setdefault(
                    data[offset : offset + length], doc_rank
                )
                < doc_rank
            ):
                duplicate_mask[offset : offset + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


@pytest.mark.parametrize(
    "length, balance",
    [
        (50, {}),
        (50, {"hot_anchor": 3, "shard_bytes": 20_000}),
        (8, {}),
        (131, {"hot_anchor": 5}),
    ],
)
def test_edge_cases_match_brute_force(spark, length, balance):
    result_rows = remove_repeated_strings(
        documents(spark, make_edge_case_rows()), length, **balance
    ).collect()
    actual = [
        (doc_id, size, [tuple(span) for span in spans], bytes(kept_bytes))
        for doc_id, size, spans, kept_bytes in result_rows
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_substring_dedup(make_edge_case_rows(), length), key=repr
    )


def test_matches_require_min_length_and_do_not_cross_documents(spark):
    text = "".join(chr(33 + n) for n in range(90))
    rows = [
        (1, text[:45]),
        (2, text[45:]),
        (3, text),
        (4, text[:49]),
        (5, f" {text[10:60]} "),
    ]
    result_df = remove_repeated_strings(documents(spark, rows)).selectExpr(
        "doc_id", "string(kept)"
    )
    assert_same_rows(result_df, [*rows[:4], (5, "  ")])


def test_sample_matches_brute_force(spark):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_substring_dedup(
            load_sample_rows(), 50
        )
    ]
    assert_same_rows(queries.repeated_strings(spark, get_sample_dir()), expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert collect_rows(remove_repeated_strings(documents(spark, rows))) == [
        (1, 0, [], b"")
    ] * len(rows)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab\0é", max_size=40), min_size=1, max_size=6), st.integers(1, 30)
)
def test_interval_expansion_computes_bounded_lcp_array(strings, limit):
    suffixes = [
        data[offset:]
        for data in map(str.encode, strings)
        for offset in range(len(data) + 1)
    ]
    index = BurrowsWheeler(Texts.of(pa.array(strings)))
    assert index.suffixes.tolist() == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )
    expected_lcp = [
        min(len(commonprefix(pair)), limit)
        for pair in zip([b"", *sorted(suffixes)], sorted(suffixes))
    ]
    assert index.common_prefixes(limit).tolist() == expected_lcp
