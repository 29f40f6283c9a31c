"""Tests for table reads and writes, including retries of interrupted writes."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from chattrail.session import session_options
from chattrail.sinks.tables import FILE, ROW, Receipt
from chattrail.workspace import stored
from tests.compare import assert_same_rows, get_data_file_mtimes
from tests.made_up import make_dataframe

SCHEMA = "key int, value string, day string"
ROWS = [
    (1, "a", "2025-03-01"),
    (2, "b", "2025-03-02"),
    (3, "c", "2025-03-02"),
    (4, "d", None),
]


@pytest.fixture
def table(warehouse):
    return warehouse.table("things", StructType.fromDDL(SCHEMA), "day")


def test_interrupted_append_completes_idempotently_on_retry(
    spark, table, progress, stopped
):
    df = make_dataframe(spark, ROWS, SCHEMA)
    receipt = Receipt(progress, "0")
    with stopped("*.parquet", nth=2):
        table.append_once(df, receipt)
    (first_file,) = get_data_file_mtimes(table)

    for _ in range(2):
        table.append_once(df, receipt)
    assert_same_rows(table.read(), ROWS)
    assert first_file in get_data_file_mtimes(table)


def test_upsert_interrupted_mid_partition_recovers_without_data_loss_or_duplicates(
    spark, table, progress, stopped
):
    for rows in (ROWS[:2], ROWS[2:]):
        table.append(make_dataframe(spark, rows, SCHEMA))
    updates_df = make_dataframe(spark, [(2, "B", "2025-03-02")], SCHEMA)
    receipt = Receipt(progress, "1")
    with stopped("*.parquet", nth=2):
        table.upsert_once(updates_df, updates_df, ["key"], receipt)
    assert table.read().count() == 5

    table.upsert_once(updates_df, updates_df, ["key"], receipt)
    assert_same_rows(table.read().select("value"), zip("aBcd"))


def test_upsert_empties_partition_when_its_only_row_moves(spark, table, progress):
    table.replace(make_dataframe(spark, ROWS, SCHEMA))
    moved_row = (4, "d", "2025-03-01")
    table.upsert_once(
        make_dataframe(spark, [moved_row], SCHEMA),
        make_dataframe(spark, ROWS[3:], SCHEMA),
        ["key"],
        Receipt(progress, "1"),
    )
    assert_same_rows(table.read(), [*ROWS[:3], moved_row])
    assert not list(Path(table.path, "_staging").iterdir())


def test_read_files_opens_only_requested_files(spark, table):
    table.append(make_dataframe(spark, ROWS[1:2], SCHEMA))
    (corrupt_file,) = get_data_file_mtimes(table)
    table.append(make_dataframe(spark, ROWS[2:3], SCHEMA))
    corrupt_file.write_text("unreadable on purpose")
    file_names = [
        name
        for name, *_ in table.files().collect()
        if not name.endswith(corrupt_file.name)
    ]
    assert_same_rows(
        table.read_files(file_names).select(*table.schema.names), ROWS[2:3]
    )


def test_read_files_does_not_list_other_partitions(spark, table):
    table.append(make_dataframe(spark, ROWS, SCHEMA))
    df = table.read_files(
        [name for name, _, day in table.files().collect() if day is None]
    )
    assert len(df.inputFiles()) == 1
    assert_same_rows(df.select(*table.schema.names), ROWS[3:])


def test_deletes_rows_by_position_across_input_splits(spark, table):
    rows = [(key, str(key), "2025-03-01" if key % 2 else None) for key in range(4000)]
    with session_options(
        spark,
        {"parquet.block.size": "2000", "spark.sql.files.maxPartitionBytes": "5000"},
    ):
        make_dataframe(spark, rows, SCHEMA).coalesce(1).write.partitionBy(
            "day"
        ).parquet(table.path)
        mtimes_before = get_data_file_mtimes(table)
        table.thin_out(
            stored(
                table.read(table.file, table.row).where("key % 7 = 0").select(FILE, ROW)
            )
        )
    assert get_data_file_mtimes(table).keys() == mtimes_before.keys()
    assert_same_rows(table.read(), [row for row in rows if row[0] % 7])


def test_single_task_writes_large_file_with_multiple_row_groups(spark, table):
    value_expr = "concat(sha2(string(id), 512), sha2(string(-id), 512)) AS value"
    df = spark.range(60_000, numPartitions=1).selectExpr(
        "int(id) AS key", value_expr, "'2025-03-01' AS day"
    )
    replace(table, regroup=False).append(df)
    (file_metadata,) = map(pq.read_metadata, get_data_file_mtimes(table))
    assert file_metadata.num_rows == 60_000 and file_metadata.num_row_groups > 1
