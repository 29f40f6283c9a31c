"""Rebuild the fact table from the log files, for example after a rule change."""

from pyspark.sql import DataFrame

from chattrail.operators.expectations import QualityLog, Tally
from chattrail.plans.facts import build_facts
from chattrail.plans.quality import (
    BRONZE_RULES,
    FACT_HAS_CASE,
    checked_events,
    rejected_lines,
)
from chattrail.sinks.tables import BATCH_JOBS, Table
from chattrail.sources.envelopes import LandingFolder
from chattrail.warehouse import Warehouse


def rebuild_facts(
    landing: LandingFolder, warehouse: Warehouse, readable_tooltips: bool = False
) -> dict[str, Tally]:
    """Fully refresh the fact table from all landed files and return the data quality counts.

    The streaming pipeline cannot tell which files a rebuild has processed, so each rejects a warehouse
    written by the other.
    """
    warehouse.facts.refuse_other_filler(BATCH_JOBS)
    monitor = QualityLog()
    events = checked_events(monitor.expect(landing.scan(), *BRONZE_RULES), monitor)
    warehouse.facts.replace(build_facts(events, readable_tooltips=readable_tooltips))
    monitor.check(warehouse.facts.read(), FACT_HAS_CASE)
    return monitor.tallies()


def quarantine_rejected(lines: DataFrame, warehouse: Warehouse) -> Table:
    """Overwrite the quarantine table with the lines that produce no event, partitioned by reason."""
    rejected = rejected_lines(lines)
    quarantine = warehouse.table("quarantine", rejected.schema, "reason")
    quarantine.replace(rejected)
    return quarantine
