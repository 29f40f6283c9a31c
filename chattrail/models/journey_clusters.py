"""Cluster conversations into typical journeys by the set of blocks they visit.

Implements k-means with joins and aggregations over unhashed block names, on distinct journeys weighted by case
count. It starts with one cluster and seeds each empty cluster in turn with the highest-cost journey. Distances
are fixed-point integers, so their sums are exact and results do not depend on partitioning.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_xor,
    collect_set,
    concat_ws,
    count,
    floor,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from chattrail.operators.groups import join_groups
from chattrail.plans.blocks import get_named_block
from chattrail.plans.events import is_timed
from chattrail.workspace import RollingCheckpoint, stored

_FIXED_POINT_SCALE = 2**40
_MAX_ITERATIONS = 100
# Stop iterating once the relative decrease in total cost is no greater than this tolerance.
_CONVERGENCE_TOLERANCE = 1e-4


def _compute_centroid_distances(
    visits: DataFrame,
    assignments: DataFrame,
    cluster_sizes: dict[int, int],
    checkpoint: RollingCheckpoint,
) -> DataFrame:
    """Compute each journey's squared ``distances`` to all centroids as (distance, cluster) pairs.

    For a binary vector x and a centroid m, the squared distance is the sum of m^2 over all blocks plus the sum of
    1 - 2m over the blocks in x.
    """
    centroid_cols = {
        f"mean_{cluster}": F.sum(
            when(F.col("cluster_no") == cluster, F.col("cases")).otherwise(0)
        )
        / size
        for cluster, size in cluster_sizes.items()
    }
    by_block = visits.join(
        assignments.select("journey", "cluster_no"), "journey"
    ).groupBy("block")
    centroids_df = checkpoint.store(
        by_block.agg(*(col.alias(name) for name, col in centroid_cols.items()))
    )
    squared_norms = centroids_df.agg(
        *(F.sum(floor(F.col(name) ** 2 * _FIXED_POINT_SCALE)) for name in centroid_cols)
    ).first()
    distance_structs = (
        struct(
            (
                squared_norm + F.sum(floor((1 - 2 * F.col(name)) * _FIXED_POINT_SCALE))
            ).alias("distance"),
            lit(cluster).alias("to"),
        )
        for cluster, name, squared_norm in zip(
            cluster_sizes, centroid_cols, squared_norms
        )
    )
    return (
        visits.join(centroids_df, "block")
        .groupBy("journey", "cases")
        .agg(array(*distance_structs).alias("distances"))
    )


def _cluster(visits: DataFrame, num_clusters: int) -> DataFrame:
    """Assign each journey a ``cluster_no`` and ``distance``, given one row per journey and ``block`` weighted by ``cases``."""
    centroid_checkpoint = RollingCheckpoint()
    assignment_checkpoint = RollingCheckpoint()
    assignments_df = visits.select(
        "journey", "cases", lit(0).alias("cluster_no"), lit(0).alias("distance")
    ).distinct()
    cost = F.col("distance").cast("decimal(19, 0)") * F.col("cases")
    previous_cost = None
    converged = False
    for remaining_iterations in reversed(range(_MAX_ITERATIONS)):
        cluster_sizes = dict(
            assignments_df.groupBy("cluster_no").sum("cases").collect()
        )
        if not cluster_sizes:
            return assignments_df
        distances_df = _compute_centroid_distances(
            visits, assignments_df, cluster_sizes, centroid_checkpoint
        )
        if converged or not remaining_iterations:
            assigned_distance = F.filter(
                "distances", lambda pair: pair["to"] == F.col("cluster_no")
            )[0]["distance"]
            return distances_df.join(
                assignments_df.select("journey", "cluster_no"), "journey"
            ).withColumn("distance", assigned_distance)
        nearest_df = distances_df.select(
            "journey", "cases", array_min("distances").alias("nearest")
        )
        assignments_df = assignment_checkpoint.store(
            nearest_df.selectExpr(
                "journey", "cases", "nearest.to AS cluster_no", "nearest.distance"
            )
        )
        used_clusters, total_cost, (max_cost, max_cost_journey) = assignments_df.agg(
            collect_set("cluster_no"), F.sum(cost), F.max(struct(cost, "journey"))
        ).first()
        if (
            empty_clusters := set(range(num_clusters)) - set(used_clusters)
        ) and max_cost > 0:
            seeded_cluster_no = when(
                F.col("journey") == max_cost_journey, min(empty_clusters)
            ).otherwise(F.col("cluster_no"))
            assignments_df = assignments_df.withColumn("cluster_no", seeded_cluster_no)
            previous_cost = None
        else:
            converged = previous_cost is not None and float(
                previous_cost - total_cost
            ) <= _CONVERGENCE_TOLERANCE * float(previous_cost)
            previous_cost = total_cost


def cluster_journeys(events: DataFrame, num_clusters: int = 8) -> DataFrame:
    """Return each case's cluster and its squared distance to that cluster's centroid."""
    visits_df = stored(
        events.where(is_timed())
        .select("case_id", get_named_block().alias("block"))
        .dropna()
        .distinct()
    )
    fingerprint = concat_ws(
        "/", *(bit_xor(xxhash64(lit(seed), "block")) for seed in range(2))
    )
    cases_df = stored(
        visits_df.groupBy("case_id").agg(
            fingerprint.alias("journey"), count("*").alias("blocks_visited")
        )
    )
    journeys_df = cases_df.groupBy("journey").agg(
        F.min("case_id").alias("case_id"), count("*").alias("cases")
    )
    assignments_df = _cluster(
        stored(journeys_df.join(visits_df, "case_id").drop("case_id")), num_clusters
    )
    squared_distance = greatest(F.col("distance") / _FIXED_POINT_SCALE, lit(0.0)).alias(
        "squared_distance"
    )
    return join_groups(cases_df, assignments_df, ["journey"]).select(
        "case_id", "blocks_visited", "cluster_no", squared_distance
    )
