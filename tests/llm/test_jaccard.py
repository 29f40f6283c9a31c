"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chattrail.llm import queries, sql
from chattrail.llm.dedup.jaccard import drop_near_duplicates, jaccard_join
from chattrail.llm.dedup.set_index import OverlapCounter, find_similar_sets
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    prose,
    rank,
    perturb_words,
    get_sample_dir,
    query_sample,
)


def brute_force_jaccard(rows, words, threshold):
    docs = list(dict.fromkeys(rows))
    tokenized = [(text or "").encode().lower().split() for _, text in docs]
    shingles = [
        {
            tuple(tokens[i : i + words])
            for i in range(max(len(tokens) - words + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]
    degrees = [0] * len(docs)
    clusters = [{n} for n in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                clusters[a] | clusters[b],
            )
            for member in merged:
                clusters[member] = merged
    cluster_ids = [
        min((docs[member][0] for member in cluster), key=rank) for cluster in clusters
    ]
    return [
        (doc_id, len(shingles[n]), cluster_ids[n], degrees[n])
        for n, (doc_id, _) in enumerate(docs)
    ]


@pytest.mark.parametrize(
    "words, threshold, balance",
    [
        (4, 0.85, {}),
        (5, 0.8, {"sets_per_block": 3, "shard_bytes": 20_000}),
        (1, 0.4, {"sets_per_block": 7}),
    ],
)
def test_edge_cases_match_brute_force(spark, words, threshold, balance):
    actual_df = jaccard_join(
        documents(spark, make_edge_case_rows()), words, threshold, **balance
    )
    assert_same_rows(
        actual_df, brute_force_jaccard(make_edge_case_rows(), words, threshold)
    )


def test_counts_are_exact_when_large_cluster_is_split_into_blocks(spark):
    base_text = prose(0, 100)
    rows = list(
        enumerate(
            [base_text] * 100
            + [perturb_words(base_text, seed, 1 + seed % 2) for seed in range(300)]
        )
    )
    assert_same_rows(
        jaccard_join(documents(spark, rows), sets_per_block=64),
        brute_force_jaccard(rows, 5, 0.8),
    )


def test_sample_matches_sql(spark):
    assert_same_rows(
        queries.similar_documents(spark, get_sample_dir()),
        query_sample(sql.SIMILAR_DOCUMENTS),
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = prose(0, 200)
    rows = [
        (7, text),
        (3, perturb_words(text, 1, 1)),
        (None, text),
        *[(5, prose(1, 50))] * 2,
        (8, None),
        (9, None),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert_same_rows(
        deduplicated_df, documents(spark, [rows[1], rows[3], (8, None), (9, None)])
    )


def test_empty_input(spark):
    assert collect_rows(jaccard_join(documents(spark, []))) == []


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=2, max_size=12),
    st.integers(1, 20),
)
def test_candidate_pruning_misses_no_pairs(sets, threshold_numerator):
    threshold = Fraction(threshold_numerator, 20)
    all_indices = np.arange(len(sets))
    token_arrays = [np.array(sorted(tokens)) for tokens in sets]
    matches = find_similar_sets(
        token_arrays,
        np.array([len(tokens) for tokens in sets]),
        all_indices,
        all_indices,
        threshold,
    )
    actual = {
        (neighbor, probe, token_arrays[probe][pos])
        for probe, neighbors, positions in matches
        for neighbor, pos in zip(neighbors, positions)
    }
    pairs = combinations(enumerate(sets), 2)
    assert actual == {
        (m, n, min(a & b))
        for (m, a), (n, b) in pairs
        if len(a & b) >= threshold * len(a | b)
    }


def test_similar_probe_reads_only_posting_lists_of_changed_tokens(monkeypatch):
    counter = OverlapCounter([np.arange(100), np.arange(50, 150)], 150)
    tokens_read = []
    assert counter.of(np.arange(100)).tolist() == [100, 50]
    original_count = counter._count
    monkeypatch.setattr(
        counter,
        "_count",
        lambda tokens: tokens_read.extend(tokens) or original_count(tokens),
    )
    assert counter.of(np.arange(1, 101)).tolist() == [99, 51]
    assert sorted(tokens_read) == [0, 100]
