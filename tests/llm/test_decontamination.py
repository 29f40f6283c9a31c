"""Tests for benchmark contamination detection, checked against brute-force sliding-window matching."""

import re
from collections import defaultdict

import pytest

from chattrail.llm import decontamination, queries, sql
from chattrail.llm.corpus import TABLE_SCHEMAS
from chattrail.llm.decontamination import drop_contaminated, find_contamination
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    prose,
    get_sample_dir,
    query_sample,
    table,
)

BENCHMARK_ITEMS = [
    *(
        (10, prose(21, 70)),
        (9, prose(21, 70)),
        (9, prose(21, 70)),
        (9, "ab cd " * 9),
        (None, prose(3, 50)),
    ),
    *((1, "ONE"), (2, "one, two -- three!"), (3, "été ÉTÉ"), (4, "?!"), (5, None)),
    *((6, prose(24, 30)), (7, prose(27, 12))),
]


def tokenize_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(rows, items):
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_window[tuple(words[start : start + 13])].add(
                "" if item_id is None else str(item_id)
            )
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_window)):
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_window.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), str(len(matched_ids)) + ",".join(
            sorted(matched_ids)
        ), 0 < len(words) <= 20 * len(hit_positions)


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_edge_cases_match_brute_force(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(decontamination, "_MAX_BROADCAST_SHINGLES", broadcast_limit)
    contamination_df = find_contamination(
        documents(spark, make_edge_case_rows()),
        table(spark, BENCHMARK_ITEMS, TABLE_SCHEMAS["benchmark"]),
    )
    actual_df = contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "size(items) || array_join(items, ',')",
        "contaminated",
    )
    assert_same_rows(
        actual_df, brute_force_contamination(make_edge_case_rows(), BENCHMARK_ITEMS)
    )


def test_sample_matches_sql(spark):
    assert_same_rows(
        queries.benchmark_contamination(spark, get_sample_dir()),
        query_sample(sql.BENCHMARK_CONTAMINATION),
    )


def test_drops_rows_with_at_least_five_percent_overlap(spark):
    item = prose(0, 13)
    rows = [
        (1, f"{item} {prose(1, 247)}"),
        (1, f"{prose(1, 248)} {item}"),
        (None, item),
        (3, item.partition(" ")[2]),
    ]
    clean_df = drop_contaminated(
        documents(spark, [*rows, (4, None)]),
        table(spark, [(1, item)], TABLE_SCHEMAS["benchmark"]),
    )
    assert_same_rows(clean_df, documents(spark, [rows[1], rows[3], (4, None)]))


def test_lower_containment_tolerates_a_changed_word(spark):
    words = prose(0, 24).split()
    rows = [(i, " ".join([*words[:i], "changed", *words[i + 1 :]])) for i in range(24)]
    benchmark_df = table(spark, [(1, " ".join(words))], TABLE_SCHEMAS["benchmark"])
    contamination_df = find_contamination(
        documents(spark, rows), benchmark_df, window_words=24, containment=0.8
    )
    # Up to 4 of the 20 shingles may differ, and only words near either end appear in fewer than 5 shingles.
    assert {row.doc_id for row in contamination_df.collect() if row.n_hit} == {
        0,
        1,
        2,
        3,
        20,
        21,
        22,
        23,
    }


def test_empty_tables(spark):
    benchmark_df = table(spark, BENCHMARK_ITEMS, TABLE_SCHEMAS["benchmark"])
    assert collect_rows(find_contamination(documents(spark, []), benchmark_df)) == []
    assert collect_rows(
        find_contamination(documents(spark, [(1, "one")]), benchmark_df.limit(0))
    ) == [(1, 1, 0, [], False)]
