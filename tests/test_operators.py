"""Test the generic operators against brute-force reference implementations."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from chattrail.operators import graphs, walks
from chattrail.operators.expectations import DROP, WARN, Expectation, QualityLog
from chattrail.operators.groups import with_percentiles, with_group_total
from chattrail.operators.ordered import (
    SLICE_COLUMN,
    Ordering,
    following,
    latest,
    previous,
    remaining_sum,
    running_sum,
)
from chattrail.operators.ranges import explode_range
from chattrail.operators.walks import compute_absorption_probabilities
from chattrail.plans.blocks import CASE_ORDER
from chattrail.session import session_options
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import make_dataframe

ORDER = Ordering(("key",), ("rank", "id"))


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sampled_from("aaab"),
            st.none() | st.integers(0, 5),
            st.none() | st.integers(-9, 9),
        ),
        min_size=40,
    )
)
def test_sliced_scan_matches_sequential_scan(spark, samples):
    rows = [
        (key, rank, row_id, value) for row_id, (key, rank, value) in enumerate(samples)
    ]
    expected = []
    for key in "ab":
        ordered = sorted(
            (row for row in rows if row[0] == key),
            key=lambda row: (row[1] is not None, row[1], row[2]),
        )
        values = [row[3] for row in ordered]
        for index, row in enumerate(ordered):
            exclusive_prefix, inclusive_prefix, suffix = (
                [value for value in frame if value is not None]
                for frame in (values[:index], values[: index + 1], values[index + 1 :])
            )
            expected.append(
                (
                    row[2],
                    [None, *inclusive_prefix][-1],
                    [None, *exclusive_prefix][-1],
                    [*suffix, None][0],
                    sum(inclusive_prefix),
                    sum(suffix),
                )
            )
    measures = {
        measure_fn.__name__: measure_fn(col("value"))
        for measure_fn in (latest, previous, following, running_sum, remaining_sum)
    }
    sliced_df = ORDER.sliced(
        make_dataframe(spark, rows, "key string, rank int, id int, value int")
    )
    assert sliced_df.select(SLICE_COLUMN).distinct().count() > 1
    assert_same_rows(
        ORDER.scan(sliced_df, **measures).select("id", *measures), expected
    )


@pytest.mark.parametrize(
    "time", ["timestamp_micros(id)", "timestamp_micros(1234567)", "timestamp(NULL)"]
)
def test_skewed_case_is_split_evenly_across_slices(spark, time):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 'busy', string(id div 30)) AS case_id",
        f"{time} AS ts_utc",
        "'f' AS source_file",
        "id AS line_no",
    )
    max_slice_size = (
        CASE_ORDER.sliced(df)
        .groupBy("case_id", SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_size < 90_000 / spark.sparkContext.defaultParallelism


def test_group_total_uses_skew_join_for_hot_key(spark):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key", "md5(string(id)) AS padding"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_options(spark, skew_join_conf):
        result_df = with_group_total(df, ["key"], lit(1), "size")
        assert Counter(row.size for row in result_df.collect()) == {
            30_000: 30_000,
            1: 60_000,
        }
        assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


def test_percentiles_are_exact(spark):
    rng = random.Random(0)
    values_by_key = {
        "a": [rng.randrange(-(10**6), 10**6) for _ in range(60)],
        None: [2**62 + 1, 5, 5],
        "one": [0],
        "none": [],
    }
    df = make_dataframe(
        spark,
        [
            (key, value)
            for key, values in values_by_key.items()
            for value in (*values, None)
        ],
        "key string, value bigint",
    )
    percentiles = {"low": 1, "median": 50, "high": 95, "top": 100}
    expected = [
        (
            key,
            *(
                (
                    sorted(values)[math.ceil(percentile * len(values) / 100) - 1]
                    if values
                    else None
                )
                for percentile in percentiles.values()
            ),
        )
        for key, values in values_by_key.items()
    ]
    assert_same_rows(
        with_percentiles(
            df.select("key").distinct(), df, ["key"], "value", percentiles
        ),
        expected,
    )


def test_explode_range_spans_multiple_strides(spark):
    ranges = make_dataframe(
        spark,
        [("a", -3, 20_000), ("b", 4, 4), ("c", 5, 4), ("d", None, 1)],
        "key string, low bigint, high bigint",
    )
    assert_same_rows(
        explode_range(ranges, "low", "high", "n"),
        [("b", 4), *(("a", n) for n in range(-3, 20_001))],
    )


def test_expectations_count_failures_and_drop_rows(spark):
    monitor = QualityLog()
    expectations = Expectation("t", "positive", "n > 0", WARN), Expectation(
        "t", "small", "n < 5", DROP
    )
    assert collect_rows(
        monitor.expect(
            make_dataframe(spark, zip([None, -1, 1, 7]), "n int"), *expectations
        )
    ) == [(-1,), (1,)]
    assert monitor.tallies() == {"t.positive": (4, 2), "t.small": (4, 2)}
    with pytest.raises(ValueError, match="action"):
        monitor.expect(spark.range(1), Expectation("t", "typo", "true", "fail"))


@pytest.fixture(scope="module")
def graph(spark):
    """Build a graph with a ring, an attached chain of small cycles, random edges and isolated nodes."""
    rng = random.Random(3)
    pairs = (
        [(n, (n + 1) % 11) for n in range(11)]
        + [(n, n + 1) for n in range(10, 19)]
        + [(12, 11), (17, 15), (20, 20)]
    )
    pairs += [(rng.randrange(22, 40), rng.randrange(22, 40)) for _ in range(22)]
    nodes = [f"n{n}" for n in range(40)]
    edges = [(f"n{src}", f"n{dst}") for src, dst in pairs]
    return (
        nodes,
        edges,
        (
            make_dataframe(spark, zip(nodes), "node string"),
            make_dataframe(spark, edges, "src string, dst string"),
        ),
    )


def distances(start, edges):
    hop_counts, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in {dst for src, dst in edges if src == node} - hop_counts.keys():
            hop_counts[neighbor] = hop_counts[node] + 1
            queue.append(neighbor)
    return hop_counts


def test_hop_counts(graph):
    nodes, edges, graph_dfs = graph
    forward_hops = distances("n0", edges)
    backward_hops = distances("n19", [edge[::-1] for edge in edges])
    assert_same_rows(
        graphs.compute_hop_counts(*graph_dfs, "n0", "n19"),
        [(node, forward_hops.get(node), backward_hops.get(node)) for node in nodes],
    )


def test_strongly_connected_components(graph):
    nodes, edges, graph_dfs = graph
    components = {
        node: [
            other for other in distances(node, edges) if node in distances(other, edges)
        ]
        for node in nodes
    }
    assert_same_rows(
        graphs.strongly_connected_components(*graph_dfs),
        [
            (node, min(component), len(component))
            for node, component in components.items()
        ],
    )


def test_connected_components(graph):
    nodes, edges, graph_dfs = graph
    components = {
        node: distances(node, edges + [edge[::-1] for edge in edges]) for node in nodes
    }
    assert_same_rows(
        graphs.connected_components(*graph_dfs),
        [
            (node, min(component), len(component))
            for node, component in components.items()
        ],
    )


def test_long_path_graph_is_single_component(spark):
    edges = spark.range(2999).selectExpr("string(id) AS src", "string(id + 1) AS dst")
    components = graphs.connected_components(
        spark.range(3000).selectExpr("string(id) AS node"), edges
    )
    assert Counter(collect_rows(components.drop("node"))) == {("0", 3000): 3000}


def test_absorption_probabilities_converge_to_exact_solution_across_tasks(spark):
    # The first two nodes form a nearly closed cycle, with a weight of one million in each direction.
    weights = np.array(
        [
            [0, 10**6, 1, 0, 0, 9],
            [10**6, 0, 0, 0, 90, 0],
            [1, 0, 0, 1, 0, 98],
            [0, 0, 1, 0, 99, 0],
        ]
    )
    targets = [*((str(node), None) for node in range(4)), (None, "good"), (None, "bad")]
    transitions = [
        (str(node), *target, int(weight))
        for node, row in enumerate(weights)
        for target, weight in zip(targets, row)
        if weight
    ]
    transition_probs = weights / weights.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(4) - transition_probs[:, :4], np.c_[transition_probs[:, 4:], np.ones(4)]
    )
    result_df = compute_absorption_probabilities(
        make_dataframe(
            spark, transitions, "src string, dst string, ending string, weight bigint"
        ),
        ["good", "bad"],
        nodes_per_task=2,
    )
    assert np.allclose(
        [row[2:] for row in sorted(collect_rows(result_df))], expected, rtol=1e-9
    )


def test_nearly_closed_cycle_converges_in_one_task_or_raises(spark):
    cycle_edges = [(str(node), str((node + 1) % 3), None, 10**6) for node in range(3)]
    transitions_df = make_dataframe(
        spark,
        [*cycle_edges, ("0", None, "good", 1)],
        "src string, dst string, ending string, weight bigint",
    )
    assert [
        row.good
        for row in compute_absorption_probabilities(transitions_df, ["good"]).collect()
    ] == pytest.approx([1, 1, 1])
    with pytest.raises(RuntimeError, match="still not ended"):
        compute_absorption_probabilities(
            transitions_df, ["good"], nodes_per_task=2, max_passes=3
        )


@pytest.mark.parametrize("nodes_per_task", [4, walks.NODES_PER_TASK])
def test_nearly_closed_cycles_converge_in_separate_tasks(
    spark, monkeypatch, nodes_per_task
):
    # Three four-node cycles. Each has a low exit probability, and few exits lead to the next cycle.
    weights = np.zeros((12, 14), int)
    for start, cycle_weight in ((0, 10**9), (4, 5 * 10**8), (8, 3 * 10**8)):
        weights[range(start, start + 4), [start + 1, start + 2, start + 3, start]] = (
            cycle_weight
        )
        weights[start, [(start + 4) % 12, 12, 13]] = 1, 10**4 * (start + 1), 10**5
    targets = [
        *((f"{node:02}", None) for node in range(12)),
        (None, "good"),
        (None, "bad"),
    ]
    transitions = [
        (f"{src:02}", *targets[dst], int(weights[src, dst]))
        for src, dst in np.argwhere(weights)
    ]
    transition_probs = weights / weights.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(12) - transition_probs[:, :12],
        np.c_[transition_probs[:, 12:], np.ones(12)],
    )
    original_improve, task_sizes = walks._improve, []

    def improve_spy(state, assigned_df):
        # Ignore calls from the end-to-end queries running concurrently in their own Spark sessions.
        if assigned_df.sparkSession is spark:
            task_sizes.extend(
                Counter(
                    task
                    for task, _ in set(collect_rows(assigned_df.select("task", "src")))
                ).values()
            )
        return original_improve(state, assigned_df)

    monkeypatch.setattr(walks, "_improve", improve_spy)
    transitions_df = make_dataframe(
        spark, transitions, "src string, dst string, ending string, weight bigint"
    )
    result_df = compute_absorption_probabilities(
        transitions_df, ["good", "bad"], nodes_per_task, max_passes=20
    )
    assert np.allclose(
        [row[2:] for row in sorted(collect_rows(result_df))], expected, rtol=1e-9
    )
    assert max(task_sizes) <= 7
