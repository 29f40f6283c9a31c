"""Maintain a streaming fact table: compact closed daily partitions and expire those past retention."""

import uuid
from collections import defaultdict
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pmod, when, xxhash64

from chattrail.folders import RETIRED_DIR, TempFolder
from chattrail.functions.logic import first_match
from chattrail.jobs.backfill import with_origin
from chattrail.sinks.tables import FILE, Renames, Table
from chattrail.workspace import stored

TARGET_FILE_BYTES = 128 * 2**20
DROPPED = "dropped"
COMPACTED = "compacted"
OPEN = "open"

_MAX_PASSES = 4


def _find_files_to_compact(
    table: Table, is_closed: Column, target_bytes: int
) -> dict[str | None, dict[str, int]]:
    """Return each closed day's files that are over twice or under a quarter of the target size.

    Days whose only candidate is a single small file are skipped.
    """
    files_by_day = defaultdict(dict)
    for path, size, day in (
        table.files()
        .where(is_closed & ~col("size").between(target_bytes / 4, 2 * target_bytes))
        .collect()
    ):
        files_by_day[day][path] = size
    return {
        day: sizes
        for day, sizes in files_by_day.items()
        if len(sizes) > 1 or sum(sizes.values()) > target_bytes
    }


def _collect_partition_stats(table: Table, suffix: str) -> DataFrame:
    """Snapshot each day's fact count and file count, in separate rows."""
    fact_counts, file_counts = (
        df.groupBy("dia_real").agg(count("*").alias(f"{name}_{suffix}"))
        for name, df in (("facts", table.read()), ("files", table.files()))
    )
    return stored(fact_counts.unionByName(file_counts, allowMissingColumns=True))


def _retired(table: Table, paths: list[str]) -> Renames:
    archive_dir = f"../{RETIRED_DIR}/{table.path.rstrip('/').rpartition('/')[2]}/{uuid.uuid4().hex}"
    return [(path, f"{archive_dir}/{path}") for path in paths]


def _compact_partitions(
    table: Table,
    days: Mapping[str | None, Mapping[str, int]],
    target_bytes: int,
    staging: TempFolder,
) -> Renames:
    """Redistribute the rows of each day's files evenly into new files of about ``target_bytes`` each."""
    paths = [path for sizes in days.values() for path in sizes]
    num_files = first_match(
        (
            col("dia_real").eqNullSafe(day),
            max(1, round(sum(sizes.values()) / target_bytes)),
        )
        for day, sizes in days.items()
    )
    df = table.read_files(paths, col("_metadata.row_index"))
    bucketed = df.select(
        *table.schema.names, pmod(xxhash64(FILE, "row_index"), num_files).alias("share")
    )
    bucketed.repartition("dia_real", "share").write.partitionBy(
        "dia_real", "share"
    ).parquet(staging.path, mode="append")
    staged_renames = [
        (src, f"{dst.partition('/')[0]}/part-{uuid.uuid4().hex}.parquet")
        for src, dst in table.staged(staging)
    ]
    return staged_renames + _retired(table, paths)


def expire_and_compact_facts(
    facts: Table, keep_from: str, open_from: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Drop the daily partitions before ``keep_from`` and compact the remaining ones before ``open_from``.

    In these closed partitions, including the null partition, no file ends up over twice ``target_bytes`` and at
    most one under a quarter. Files already in that range are not rewritten. Returns one row per day with the
    action taken.

    Removed files are moved to ``RETIRED_DIR`` next to the table and are never deleted automatically. An interrupted
    run is completed by the next one. The stream that writes the table tracks its own commits and is not affected.
    """
    facts.refuse_if_streamed()
    table = with_origin(facts)
    table.finish_changes()
    day = col("dia_real")
    action = (
        when(day < keep_from, DROPPED).when(day >= open_from, OPEN).otherwise(COMPACTED)
    )
    stats_before = _collect_partition_stats(table, "before")
    if expired := [
        f"dia_real={value}"
        for (value,) in stats_before.where(action == DROPPED)
        .select(day)
        .distinct()
        .collect()
    ]:
        table.change(lambda _: _retired(table, expired))
    # Rows compress better once merged, so the first pass can misestimate the number of output files.
    for _ in range(_MAX_PASSES):
        if not (
            files_by_day := _find_files_to_compact(
                table, action == COMPACTED, target_bytes
            )
        ):
            break
        table.change(partial(_compact_partitions, table, files_by_day, target_bytes))
    stats = stats_before.unionByName(
        _collect_partition_stats(table, "after"), allowMissingColumns=True
    ).fillna(0)
    count_columns = ("facts_before", "facts_after", "files_before", "files_after")
    return stats.groupBy(day, action.alias("action")).agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
