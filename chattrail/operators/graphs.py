"""Hop counts and connected components of a graph given as a ``src``, ``dst`` edge list.

All three algorithms propagate labels along edges and keep the minimum at each node. Each hop is a join
and an aggregation, so a hub's labels are combined before the shuffle. Progress is checkpointed every few
hops, and the algorithms run until convergence, regardless of path length.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from chattrail.operators.groups import join_groups
from chattrail.workspace import RollingCheckpoint, stored

FORWARD, BACKWARD = "forward", "backward"

_HOPS_PER_ITERATION = 4
_NODE_KEY = ["way", "node"]


def _build_propagation_edges(edges: DataFrame, reverse_direction: str) -> DataFrame:
    """Return every edge and its reverse, plus a self-loop per node so that it retains its label.

    Labels propagate within one direction (``way``). Tagging reversed edges as ``BACKWARD`` runs two
    directed searches at once; tagging them as ``FORWARD`` makes the graph undirected.
    """
    orientations = ((FORWARD, "src", "dst"), (reverse_direction, "dst", "src"))
    edge_specs = [
        (direction, start, end)
        for direction, src, dst in orientations
        for start, end in ((src, dst), (src, src), (dst, dst))
    ]
    edge_structs = (
        struct(
            lit(direction).alias("way"), col(start).alias("node"), col(end).alias("to")
        )
        for direction, start, end in edge_specs
    )
    return edges.select(inline(array(*edge_structs))).distinct()


def _propagate_labels(
    labels: DataFrame, edges: DataFrame, message: Column
) -> DataFrame:
    """Propagate labels for a fixed number of hops. ``changed`` flags labels set or lowered in the last hop."""
    is_self_loop = col("node") == col("to")
    for _ in range(_HOPS_PER_ITERATION):
        min_label = F.min(when(is_self_loop, col("label")).otherwise(message))
        labels = (
            join_groups(edges, labels, _NODE_KEY)
            .where(is_self_loop | col("changed"))
            .groupBy("way", "to")
            .agg(
                min_label.alias("label"),
                (~min_label.eqNullSafe(F.min(when(is_self_loop, col("label"))))).alias(
                    "changed"
                ),
            )
            .withColumnRenamed("to", "node")
        )
    return labels


def _propagate_until_converged(
    labels: DataFrame, edges: DataFrame, message: Column
) -> DataFrame:
    """Propagate labels until convergence and return each node's ``forward`` and ``backward`` label."""
    checkpoint = RollingCheckpoint()
    has_changes = True
    while has_changes:
        labels = checkpoint.store(_propagate_labels(labels, edges, message))
        has_changes = labels.where("changed").count()
    return labels.groupBy("node").agg(
        *(
            F.min(when(col("way") == direction, col("label"))).alias(direction)
            for direction in (FORWARD, BACKWARD)
        )
    )


def _initialize_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with its own ID, ordered by a seeded hash so that node names cannot cause a worst case."""
    label = struct(xxhash64(lit(seed), "node").alias("draw"), "node")
    return edges.where("node = to").select(
        *_NODE_KEY, label.alias("label"), lit(True).alias("changed")
    )


def compute_hop_counts(
    nodes: DataFrame, edges: DataFrame, source: str, target: str
) -> DataFrame:
    """Return each node's minimum hop count from ``source`` (``forward``) and to ``target`` (``backward``)."""
    propagation_edges = stored(
        _build_propagation_edges(
            edges.select("src", "dst").union(nodes.select("node", "node")), BACKWARD
        )
    )
    start = when(col("way") == FORWARD, source).otherwise(target)
    labels = propagation_edges.where(
        (col("node") == start) & (col("to") == start)
    ).selectExpr(*_NODE_KEY, "0 AS label", "true AS changed")
    return nodes.join(
        _propagate_until_converged(labels, propagation_edges, col("label") + 1),
        "node",
        "left",
    )


def _join_endpoint_values(edges: DataFrame, node_values: DataFrame) -> DataFrame:
    """Add ``src_value`` and ``dst_value`` by inner-joining both endpoints to a (node, value) DataFrame."""
    for endpoint in ("src", "dst"):
        edges = join_groups(
            edges, node_values.toDF(endpoint, f"{endpoint}_value"), [endpoint]
        )
    return edges


def _name_components(nodes: DataFrame, leaders: DataFrame) -> DataFrame:
    """Name each component after its smallest node ID. A node without a ``leader`` is its own component."""
    members = stored(
        nodes.join(leaders, "node", "left").select(
            "node", coalesce("leader", "node").alias("leader")
        )
    )
    components = members.groupBy("leader").agg(
        F.min("node").alias("group_name"), F.count("*").alias("group_size")
    )
    return join_groups(members, components, ["leader"]).drop("leader")


def strongly_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``group_name`` and ``group_size`` of each node's strongly connected component.

    If a node's minimum forward and backward labels are equal, it belongs to that label's component.
    Nodes with different label pairs cannot share a component, so each iteration also splits the
    remaining graph into independent subgraphs.
    """
    leaders = nodes.selectExpr("node", "node AS leader").limit(0)
    edge_checkpoint = RollingCheckpoint()
    propagation_checkpoint = RollingCheckpoint()
    for seed in count():
        edges = edge_checkpoint.store(edges.where("src != dst").select("src", "dst"))
        if not edges.count():
            return _name_components(nodes, leaders)
        propagation_edges = propagation_checkpoint.store(
            _build_propagation_edges(edges, BACKWARD)
        )
        labels = _propagate_until_converged(
            _initialize_labels(propagation_edges, seed), propagation_edges, col("label")
        )
        leaders = leaders.union(
            labels.where("forward = backward").select("node", "forward.node")
        )
        subgraphs = labels.where("forward != backward").select(
            "node", struct(FORWARD, BACKWARD)
        )
        edges = _join_endpoint_values(edges, subgraphs).where("src_value = dst_value")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``group_name`` and ``group_size`` of each node's component, treating edges as undirected.

    Each iteration contracts every node into a random nearby leader and continues on the contracted graph.
    The graph shrinks by a steady factor, so a chain of n nodes takes about log n iterations.
    """
    contractions, checkpoint = [], RollingCheckpoint()
    for seed in count():
        propagation_edges = checkpoint.store(
            _build_propagation_edges(edges.where("src != dst"), FORWARD)
        )
        if not propagation_edges.count():
            break
        labels = _propagate_labels(
            _initialize_labels(propagation_edges, seed), propagation_edges, col("label")
        )
        contractions.append(stored(labels.selectExpr("node", "label.node AS leader")))
        canonical_edges = propagation_edges.where("node < to").selectExpr(
            "node AS src", "to AS dst"
        )
        edges = _join_endpoint_values(canonical_edges, contractions[-1]).selectExpr(
            "src_value AS src", "dst_value AS dst"
        )
    leaders = nodes.selectExpr("node", "node AS leader").limit(0)
    for contraction in reversed(contractions):
        resolved = join_groups(
            contraction, leaders.toDF("leader", "final"), ["leader"], "left"
        )
        leaders = resolved.select("node", coalesce("final", "leader").alias("leader"))
    return _name_components(nodes, leaders)
