"""Sample complete conversations for manual review."""

from pyspark.sql import DataFrame

from chattrail import schemas
from chattrail.analytics.cases import sample_cases_for_audit, case_summaries
from chattrail.sinks.tables import Table
from chattrail.warehouse import Warehouse
from chattrail.workspace import stored


def write_audit_sample(
    events: DataFrame, warehouse: Warehouse, size: int = 10
) -> tuple[DataFrame, Table]:
    """Sample ``size`` cases per day and outcome, and overwrite the review table with all of their events.

    Returns the sampled cases and the review table.
    """
    sampled_cases = stored(sample_cases_for_audit(case_summaries(events), size))
    columns = [name for name in schemas.ENRICHED.names if name in events.columns]
    sampled_events = events.select(*columns).join(
        sampled_cases.select("case_id", "outcome"), "case_id"
    )
    review_table = warehouse.table("review_events", sampled_events.schema, "outcome")
    review_table.replace(sampled_events)
    return sampled_cases, review_table
