"""Identity resolution: group device and account ids that share conversations into households."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chattrail.operators.graphs import connected_components
from chattrail.operators.groups import join_groups
from chattrail.workspace import stored

# Case ids that the bot logs when it has no real one; they would link unrelated users.
PLACEHOLDER_CASE_IDS = ("", "0", "false")


def link_user_ids(records: DataFrame) -> DataFrame:
    """Return each user id with the minimum id, size and case count of its connected component.

    Each id in a case is linked to the case's minimum id. This connects them all with one edge per id and
    assigns the case to exactly one component.
    """
    valid_records = records.where(
        (col("user_id") != "") & ~col("case_id").isin(*PLACEHOLDER_CASE_IDS)
    )
    case_users = stored(
        valid_records.select("case_id", col("user_id").alias("src")).distinct()
    )
    min_user_ids = case_users.groupBy("case_id").agg(F.min("src").alias("dst"))
    components = stored(
        connected_components(
            case_users.select(col("src").alias("node")).distinct(),
            join_groups(case_users, min_user_ids, ["case_id"]),
        )
    )
    case_counts = (
        min_user_ids.groupBy(col("dst").alias("node"))
        .count()
        .join(components, "node")
        .groupBy("group_name")
        .agg(F.sum("count").alias("group_cases"))
    )
    return join_groups(components, case_counts, ["group_name"]).selectExpr(
        "node AS user_id", "group_name AS group_id", "group_size", "group_cases"
    )
