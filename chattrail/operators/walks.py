"""Absorption probabilities and expected lengths of random walks on a graph.

Both solve a linear system with one equation per node. Iterating it step by step with joins would take
as many iterations as the longest likely walk, and a monitoring probe can loop for millions of transitions.
Instead, nodes are split into partitions of bounded size, with the highest-weight nodes together, and each
task solves its partition exactly given the current values of the others (block Jacobi iteration). A graph of
any size is split into several partitions, which never grow. If a tight cycle spans them, an additional
partitioning alternates with the initial ones, giving the nodes connected by the heaviest unconverged
transitions a dedicated task.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    explode,
    first,
    lit,
    pmod,
    struct,
    when,
)

from chattrail.operators.graphs import connected_components
from chattrail.operators.groups import top_per_group
from chattrail.workspace import RollingCheckpoint, stored, materialize_and_count

# A task holds a square matrix with about this many rows: 128 MB.
NODES_PER_TASK = 4000
MAX_ITERATIONS = 500

_CLUSTERS_PER_TASK = 10
# Nodes are repartitioned if one iteration per partitioning leaves more than this fraction of the residual.
_STALL_THRESHOLD = 0.5
# A link is heavy if its load is at least this fraction of the maximum load.
_HEAVY_LOAD_THRESHOLD = 0.1
# Convergence tolerance for the residual (``unfinished``), the probability that a walk is not yet absorbed.
_TOLERANCE = 1e-12


def _solve_group(values: list[str], terms: pd.DataFrame) -> pd.DataFrame:
    """Solve x = Qx + b, given one row per internal transition (Q) and one row with a null ``dst`` per node (b)."""
    constants = terms[terms["dst"].isna()]
    coefficients = terms[terms["dst"].notna()]
    nodes = pd.Index(constants["src"])
    matrix = np.eye(len(nodes))
    matrix[
        nodes.get_indexer(coefficients["src"]), nodes.get_indexer(coefficients["dst"])
    ] -= coefficients["share"].to_numpy()
    solution = np.linalg.solve(matrix, constants[values].to_numpy()).clip(min=0)
    return pd.DataFrame(solution, columns=values).assign(node=nodes)


def _assign_nodes_to_tasks(
    nodes: DataFrame, transitions: DataFrame, nodes_per_task: int
) -> DataFrame:
    """Add each node's ``task``. The highest-weight nodes share one, and small components of the rest stay together."""
    task_count = nodes.count() // nodes_per_task + 1
    top_nodes = nodes.orderBy(desc("weight"), "node").limit(nodes_per_task)
    other_nodes = stored(nodes.join(top_nodes, "node", "left_anti").select("node"))
    other_edges = transitions.join(other_nodes.toDF("src"), "src").join(
        other_nodes.toDF("dst"), "dst"
    )
    is_small = col("group_size") * _CLUSTERS_PER_TASK <= nodes_per_task
    partition_key = when(is_small, col("group_name")).otherwise(col("node"))
    assignments = connected_components(other_nodes, other_edges).withColumn(
        "task", pmod(F.hash(partition_key), lit(task_count))
    )
    return nodes.join(assignments.select("node", "task"), "node", "left").fillna(
        task_count, ["task"]
    )


def _assign_moves_to_tasks(transitions: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each transition with its ``task``, its probability (``share``) and whether it stays within the task."""
    return (
        transitions.join(
            assignments.selectExpr("node AS src", "weight AS total", "task"), "src"
        )
        .join(assignments.selectExpr("node AS dst", "task AS dst_task"), "dst", "left")
        .selectExpr(
            "task",
            "src",
            "dst",
            "ending",
            "weight / total AS share",
            "task <=> dst_task AS is_inner",
        )
    )


def _improve(state: DataFrame, task_transitions: DataFrame) -> DataFrame:
    """Run one block Jacobi iteration: solve each task's nodes exactly, taking all other values from ``state``."""
    values = state.columns[1:]
    constant_exprs = {
        name: F.sum(
            col("share")
            * coalesce(name, (col("ending") == name).cast("double"), lit(0.0))
        )
        for name in values
    }
    constant_exprs["length"] += 1
    with_external_values = task_transitions.join(
        state, (col("dst") == col("node")) & ~col("is_inner"), "left"
    )
    constants = with_external_values.groupBy("task", "src").agg(
        *(expr.alias(name) for name, expr in constant_exprs.items())
    )
    coefficients = task_transitions.where("is_inner").select(
        "task", "src", "dst", "share"
    )
    terms = constants.unionByName(coefficients, allowMissingColumns=True)
    schema = ", ".join(["node string", *(f"{name} double" for name in values)])
    return terms.groupBy("task").applyInPandas(
        lambda pdf: _solve_group(values, pdf), schema
    )


def _compute_cluster_links(
    clusters: DataFrame, transitions: DataFrame, state: DataFrame, nodes_per_task: int
) -> DataFrame:
    """Return the residual-weighted ``load`` from cluster ``src`` to cluster ``dst``, for pairs that fit in one task."""
    loads = transitions.join(state.selectExpr("node AS dst", "unfinished"), "dst")
    for endpoint in ("src", "dst"):
        loads = loads.join(
            clusters.toDF(endpoint, f"{endpoint}_cluster", f"{endpoint}_size"), endpoint
        )
    return (
        loads.where(
            f"src_cluster != dst_cluster AND src_size + dst_size <= {nodes_per_task}"
        )
        .groupBy(col("src_cluster").alias("src"), col("dst_cluster").alias("dst"))
        .agg(F.sum(col("weight") * col("unfinished")).alias("load"))
    )


def _merge_clusters(
    clusters: DataFrame, links: DataFrame, nodes_per_task: int
) -> DataFrame:
    """Merge linked clusters and return each node's ``cluster``, named after a member, and the cluster's ``size``.

    If the connected clusters exceed a task's capacity, only those with the heaviest links are merged.
    """
    endpoints = links.select(
        explode(array("src", "dst")).alias("node"),
        struct("load", "src", "dst").alias("link"),
    )
    linked_clusters = stored(
        endpoints.groupBy("node")
        .agg(F.max("link").alias("link"))
        .join(clusters.drop("cluster"), "node")
    )
    components = connected_components(linked_clusters.select("node"), links).join(
        linked_clusters, "node"
    )
    ranked = top_per_group(
        components, ["group_name"], [desc("link"), "node"], nodes_per_task
    )
    cumulative_window = Window.partitionBy("group_name").orderBy("place")
    merges = ranked.select(
        col("node").alias("cluster"),
        first("node").over(cumulative_window).alias("merged"),
        F.sum("size").over(cumulative_window).alias("filled"),
    ).where(col("filled") <= nodes_per_task)
    members = stored(
        clusters.join(merges, "cluster", "left").selectExpr(
            "node", "nvl(merged, cluster) AS cluster"
        )
    )
    return members.join(members.groupBy("cluster").count(), "cluster").selectExpr(
        "node", "cluster", "count AS size"
    )


def _assign_clusters_to_tasks(assignments: DataFrame, clusters: DataFrame) -> DataFrame:
    """Assign each multi-node cluster to a dedicated task. Other nodes keep their current task."""
    cluster_task = when(col("size") > 1, concat(lit("cluster "), "cluster"))
    return assignments.join(clusters, "node").withColumn(
        "task", cluster_task.otherwise(col("task").cast("string"))
    )


def compute_absorption_probabilities(
    transitions: DataFrame,
    absorbing_states: Sequence[str],
    nodes_per_task: int = NODES_PER_TASK,
    max_passes: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return each node's total ``weight``, absorption probabilities and expected walk ``length`` in nodes.

    ``transitions`` has one row per ``src`` and either ``dst`` or ``ending`` (an absorbing state), with that
    transition's ``weight``. An absorbing state must be reachable from every node. Raises ``RuntimeError``
    if the values do not converge within ``max_passes`` iterations.
    """
    nodes, node_count = materialize_and_count(
        transitions.groupBy(col("src").alias("node")).agg(
            F.sum("weight").alias("weight")
        )
    )
    zeros = (lit(0.0).alias(name) for name in (*absorbing_states, "length"))
    state = nodes.select("node", *zeros, lit(1.0).alias("unfinished"))
    checkpoint = RollingCheckpoint()
    max_task_size = min(nodes_per_task, node_count // 2 + 1)
    # A cycle that spans two tasks converges slowly, so alternate between different partitionings.
    initial_assignments = [
        stored(_assign_nodes_to_tasks(nodes, transitions, task_size))
        for task_size in (max_task_size, -(-max_task_size // 3))
    ]
    partitionings = initial_partitionings = [
        stored(_assign_moves_to_tasks(transitions, assignments))
        for assignments in initial_assignments
    ]
    clusters = nodes.selectExpr("node", "node AS cluster", "1L AS size")
    pending = list(partitionings)
    previous_residual = node_count
    for _ in range(max_passes):
        state = checkpoint.store(_improve(state, pending.pop(0)))
        max_residual, total_residual = state.agg(
            F.max("unfinished"), F.sum("unfinished")
        ).first()
        if not max_residual or max_residual <= _TOLERANCE:
            return nodes.join(state.drop("unfinished"), "node")
        if pending:
            continue
        if total_residual > _STALL_THRESHOLD * previous_residual:
            links = stored(
                _compute_cluster_links(clusters, transitions, state, nodes_per_task)
            )
            if max_load := links.agg(F.max("load")).first()[0]:
                heavy_links = links.where(
                    col("load") >= _HEAVY_LOAD_THRESHOLD * max_load
                )
                clusters = stored(
                    _merge_clusters(clusters, heavy_links, nodes_per_task)
                )
                partitionings = [
                    stored(
                        _assign_moves_to_tasks(
                            transitions,
                            _assign_clusters_to_tasks(initial_assignments[0], clusters),
                        )
                    ),
                    *initial_partitionings,
                ]
        pending = list(partitionings)
        previous_residual = total_residual
    raise RuntimeError(
        f"after {max_passes} passes, a share of {max_residual:.2g} of some node's walks has still not ended"
    )
