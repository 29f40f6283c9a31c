"""Incremental pipeline: landing files to bronze lines, parsed events, enriched events and facts."""

import json
from collections import Counter
from collections.abc import Mapping
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
)

from chattrail.folders import Folder
from chattrail.operators.expectations import QualityLog, Tally
from chattrail.plans.bronze import to_bronze
from chattrail.plans.events import tooltip_columns
from chattrail.plans.facts import to_facts
from chattrail.plans.quality import BRONZE_RULES, FACT_HAS_CASE, checked_events
from chattrail.schemas import LINE_KEY
from chattrail.session import session_options
from chattrail.sinks.tables import FILE, Receipt, parse_partition_value
from chattrail.sources.envelopes import LandingFolder, numbered_batch
from chattrail.sources.lines import (
    number_lines_within_splits,
    number_lines_in_single_partition,
)
from chattrail.streaming.block_tracker import IDLE_TIMEOUT, BlockTracker
from chattrail.streaming.job import (
    StreamJob,
    build_append_stream,
    build_foreach_batch_stream,
    claim,
    get_stream_id,
)
from chattrail.warehouse import Warehouse

FILES_PER_BATCH = 200
MAX_BYTES_PER_CHUNK = 8 * 2**30

_SAMPLING_INTERVAL = 1024
# For batches up to this size, the overhead of shuffle stages outweighs the gain from parallelism.
_MAX_SINGLE_TASK_LINES = 20_000


def ingest(
    landing: LandingFolder,
    warehouse: Warehouse,
    progress: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamJob:
    """Append all non-blank lines from the landing files to the bronze table, counting incomplete lines."""
    monitor = QualityLog()
    table = warehouse.bronze
    progress = f"{progress}/bronze"
    is_non_blank = ~col("is_blank")
    claim(table, progress)
    bronze_df = monitor.expect(
        to_bronze(landing.read_stream(files_per_batch), "is_blank"),
        *BRONZE_RULES,
        among=is_non_blank,
    )
    no_shuffle_table = replace(table, regroup=False)

    def append_batch(batch_df: DataFrame, receipt: Receipt) -> None:
        lines = number_lines_within_splits(batch_df)
        # Disable AQE, which would run three jobs to populate the cache and count the rows.
        with session_options(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "false"}
        ):
            is_small = batch_df.count() <= _MAX_SINGLE_TASK_LINES
        if is_small:
            no_shuffle_table.append_once(
                number_lines_in_single_partition(lines, "source_file").where(
                    is_non_blank
                ),
                receipt,
            )
        else:
            table.append_once(numbered_batch(lines).where(is_non_blank), receipt)

    return replace(
        build_foreach_batch_stream(
            bronze_df, append_batch, table.read, progress, monitor
        ),
        source=landing.path,
    )


def parse(
    lines: DataFrame, warehouse: Warehouse, progress: str, by_day: bool = False
) -> StreamJob:
    """Parse a stream of raw lines and append the events to the parsed table, counting dropped lines.

    Set ``by_day`` to skip the shuffle when the input is already partitioned by day, as the bronze table is.
    """
    monitor = QualityLog()
    ingested_at = (
        col("ingestion_timestamp")
        if "ingestion_timestamp" in lines.columns
        else current_timestamp()
    )
    events = checked_events(
        lines.select(*LINE_KEY, "message", ingested_at.alias("ingestion_timestamp")),
        monitor,
    )
    return build_append_stream(
        events,
        replace(warehouse.parsed, regroup=not by_day),
        f"{progress}/parsed",
        monitor,
    )


def _chunk_days_by_size(
    file_sizes: Mapping[str, int], bytes_per_step: int
) -> list[list[str]]:
    """Group day partitions into chunks of at most ``bytes_per_step``.

    Only a single-day chunk can exceed the limit. The null partition is represented as '' and sorts first.
    """
    bytes_by_day = Counter()
    chunks = []
    remaining_bytes = 0
    for file_name, size in file_sizes.items():
        bytes_by_day[parse_partition_value(file_name) or ""] += size
    for day, size in sorted(bytes_by_day.items()):
        if size > remaining_bytes:
            chunks.append([])
            remaining_bytes = bytes_per_step
        chunks[-1].append(day)
        remaining_bytes -= size
    return chunks


def enrich(
    warehouse: Warehouse,
    progress: str,
    idle_timeout: timedelta = IDLE_TIMEOUT,
    bytes_per_step: int = MAX_BYTES_PER_CHUNK,
) -> StreamJob:
    """Add the active block to new parsed events and append them to the enriched table.

    A micro-batch contains only each case's initial block for each day, plus a small sample that covers every
    new file and reveals skewed cases. This lets days be processed independently. They are read, enriched and
    committed in chunks of either one day or several days totalling at most ``bytes_per_step``. An interrupted
    run resumes at the next chunk.
    """
    parsed_table = warehouse.parsed
    enriched_table = warehouse.enriched
    progress = f"{progress}/enriched"
    claim(enriched_table, progress)
    tracker = BlockTracker(idle_limit=idle_timeout, period="dia_real")
    new_events = parsed_table.read_stream(
        parsed_table.file, col("_metadata.file_size"), col("_metadata.row_index")
    )
    sample = new_events.where(col("row_index") % _SAMPLING_INTERVAL == 0)
    sample = sample.select(FILE, "file_size", "dia_real", *tracker.order.columns)

    def enrich_chunk(
        batch_df: DataFrame, file_sizes: Mapping[str, int], days: list[str]
    ) -> DataFrame:
        file_names = [
            name for name in file_sizes if (parse_partition_value(name) or "") in days
        ]
        events = (
            replace(parsed_table, spark=batch_df.sparkSession)
            .read_files(file_names)
            .drop(*tooltip_columns())
        )
        chunk_df = batch_df.where(coalesce("dia_real", lit("")).isin(days))
        seeded_events = events.unionByName(
            chunk_df.where(isnull(FILE)), allowMissingColumns=True
        )
        return tracker.attach(
            seeded_events, chunk_df.where(isnotnull(FILE))
        ).withColumns(tooltip_columns())

    def append_in_chunks(batch_df: DataFrame, receipt: Receipt) -> None:
        file_sizes = dict(
            batch_df.select(FILE, "file_size").dropna().distinct().collect()
        )
        metadata_dir = Folder(batch_df.sparkSession, receipt.folder)
        chunks_json = metadata_dir.settle_note(
            f"{receipt.name}.steps",
            lambda: json.dumps(_chunk_days_by_size(file_sizes, bytes_per_step)),
        )
        for chunk_index, days in enumerate(json.loads(chunks_json)):
            enriched_table.append_once(
                partial(enrich_chunk, batch_df, file_sizes, days),
                receipt.part(str(chunk_index)),
            )

    seeds_and_sample = tracker.opening_rows(new_events).unionByName(
        sample, allowMissingColumns=True
    )
    return build_foreach_batch_stream(
        seeds_and_sample,
        append_in_chunks,
        enriched_table.read,
        progress,
        has_state=True,
    )


def publish(warehouse: Warehouse, progress: str) -> StreamJob:
    """Convert new enriched events to facts and append them to the fact table."""
    monitor = QualityLog()
    facts = monitor.expect(to_facts(warehouse.enriched.read_stream()), FACT_HAS_CASE)
    return build_append_stream(
        facts, replace(warehouse.facts, regroup=False), f"{progress}/facts", monitor
    )


def chain(
    landing: LandingFolder,
    warehouse: Warehouse,
    progress: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> list[StreamJob]:
    """Build the four layers' streaming jobs in dependency order, with checkpoints under ``progress``.

    Fails before modifying any table if one of them was populated by another job.
    """
    for table_name in ("facts", "enriched", "parsed", "bronze"):
        getattr(warehouse, table_name).refuse_other_filler(
            get_stream_id(warehouse.spark, f"{progress}/{table_name}")
        )
    downstream_layers = (
        parse(warehouse.bronze.read_stream(), warehouse, progress, by_day=True),
        enrich(warehouse, progress),
        publish(warehouse, progress),
    )
    bronze_layer = ingest(landing, warehouse, progress, files_per_batch)
    return [
        bronze_layer,
        *(replace(layer, source=warehouse.path) for layer in downstream_layers),
    ]


def run_pipeline(
    landing: LandingFolder,
    warehouse: Warehouse,
    progress: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> dict[str, Tally]:
    """Load new landing files into all four tables and return each layer's data quality counts.

    Each layer starts only after its upstream layer has caught up. Blocks therefore follow case order across
    all files in a run, regardless of how the files were batched or where a previous run was interrupted.
    """
    layers = chain(landing, warehouse, progress, files_per_batch)
    return {
        rule: counts for layer in layers for rule, counts in layer.catch_up().items()
    }
