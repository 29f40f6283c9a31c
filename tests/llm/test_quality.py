"""Tests that check text statistics against a pure-Python reference, and learned quality rules on held-out examples."""

import re
from collections import Counter

import numpy as np

from chattrail.llm import queries
from chattrail.llm.corpus import TABLE_SCHEMAS, Corpus
from chattrail.llm.quality.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from chattrail.llm.quality.rules import (
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    prose,
    get_sample_dir,
    load_sample_rows,
    table,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_statistics(doc_id, text):
    words = re.findall(r"\S+", text or "", re.ASCII)
    lines = [
        line for line in (text or "").split("\n") if re.search(r"\S", line, re.ASCII)
    ]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(5)
        }
    )
    n_symbols, base_failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 10 or 5 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_edge_case_statistics_match_reference(spark):
    text_at_threshold = f"a b c d e {prose(0, 40)} a b c d e"
    rows = [
        *make_edge_case_rows(),
        (1, text_at_threshold),
        (2, "x x x x x x"),
        (3, "<b>#1 & 50%</b> | $\r\n$\n$\r\n"),
    ]
    verdicts_df = evaluate_quality(documents(spark, rows), DecisionList())
    assert_same_rows(
        verdicts_df.select(*BASE_COLUMNS),
        [compute_base_statistics(*row) for row in rows],
    )


def test_sample_statistics_match_reference(spark):
    verdicts = queries.quality_verdicts(spark, get_sample_dir()).toArrow()
    assert_same_rows(
        verdicts.select(BASE_COLUMNS),
        [compute_base_statistics(*row) for row in load_sample_rows()],
    )
    assert all(
        row["kept"] == (not row["base_failed"] and not row["rule"])
        for row in verdicts.to_pylist()
    )


def test_rules_generalize_to_held_out_labels(spark):
    corpus = Corpus(spark, get_sample_dir("sf0.1"))
    docs_df = corpus.table("documents")
    labels_df = corpus.table("labels")
    rules = learn_quality_rules(docs_df, labels_df.where("doc_id % 2 = 0"))
    held_out_df = (
        evaluate_quality(docs_df, rules)
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .where("NOT base_failed")
    )
    pass_rate_by_label = dict(
        held_out_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rate_by_label[1] > 0.995 and pass_rate_by_label[0] < 0.05


def test_conjunctions_are_recovered_from_noisy_labels():
    rng = np.random.default_rng(1)
    training, held_out = ({name: rng.random(4000) for name in "xyzw"} for _ in range(2))

    def compute_true_labels(features):
        return (features["x"] > 0.6) & (features["y"] <= 0.5) | (features["z"] > 0.9)

    rules = learn_decision_list(
        training, compute_true_labels(training) ^ (rng.random(4000) < 0.02)
    ).rules
    assert len(rules) <= 5
    assert (
        np.any([rule.holds(held_out) for rule in rules], axis=0)
        == compute_true_labels(held_out)
    ).mean() > 0.985


def test_reports_first_matching_rule_and_drops_matched_rows(spark):
    long_uppercase_rule = Rule(
        (Condition("words", True, 20), Condition("capital_share", True, 0.5))
    )
    rules = DecisionList((long_uppercase_rule, Rule((Condition("words", True, 25),))))
    rows = [
        (1, prose(0, 30).upper()),
        (2, prose(0, 30)),
        (None, prose(0, 15)),
        (None, prose(0, 15)),
        (4, None),
    ]
    expected = [
        (1, "words > 20 AND capital_share > 0.5"),
        (2, "words > 25"),
        (None, None),
        (None, None),
        (4, None),
    ]
    assert_same_rows(
        evaluate_quality(documents(spark, rows), rules).select("doc_id", "rule"),
        expected,
    )
    assert_same_rows(
        drop_low_quality(documents(spark, rows), rules), documents(spark, rows[2:4])
    )


def test_only_base_rules_apply_without_usable_labels(spark):
    labels_df = table(
        spark,
        [(1000, None), (None, 0), (1000, 1), (1000, 1), (-999, 0)],
        TABLE_SCHEMAS["labels"],
    )
    assert (
        learn_quality_rules(documents(spark, make_edge_case_rows()), labels_df)
        == DecisionList()
    )
    assert (
        learn_quality_rules(documents(spark, []), labels_df.limit(0)) == DecisionList()
    )
    assert collect_rows(evaluate_quality(documents(spark, []), DecisionList())) == []
