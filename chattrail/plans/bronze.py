"""Bronze layer: raw log lines as received, with their source metadata and local date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp

from chattrail import schemas
from chattrail.functions.json_values import parse_strict_object
from chattrail.functions.logic import with_costly
from chattrail.functions.times import local_day, parse_timestamp
from chattrail.vocabulary import LOCAL_ZONE


def with_pod(envelopes: DataFrame) -> DataFrame:
    """Flatten the ``kubernetes`` struct into ``pod_name`` and ``k8s_image`` columns."""
    pod_cols = {
        "pod_name": col("kubernetes.pod_name"),
        "k8s_image": col("kubernetes.container_image"),
    }
    return envelopes.withColumns(pod_cols).drop("kubernetes")


def to_bronze(
    envelopes: DataFrame, *extra_cols: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return one bronze row per envelope, passing through any ``extra_cols``.

    ``Dia_Real`` is null if the message is malformed or has no timestamp.
    """
    return (
        with_costly(
            with_pod(envelopes),
            time_text=parse_strict_object(col("message"), "time string")["time"],
        )
        .withColumn("Dia_Real", local_day(parse_timestamp(col("time_text")), zone))
        .withColumn("ingestion_timestamp", current_timestamp())
        .select(*schemas.BRONZE.names, *extra_cols)
    )
