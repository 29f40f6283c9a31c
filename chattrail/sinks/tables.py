"""Partitioned Parquet tables with idempotent, recoverable changes.

Spark may replay a micro-batch in ``foreachBatch`` after a restart. Each change is therefore written in full
to a staging folder, journaled under its ``Receipt`` as a list of renames, and only then committed. A retry
finds the journal entry and completes the same renames instead of recomputing the change.
"""

import dataclasses
import json
import uuid
from collections.abc import Callable, Collection, Sequence
from functools import cached_property
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    nullif,
    regexp_extract,
    substring_index,
)
from pyspark.sql.types import StructType

from chattrail.folders import Folder, TempFolder
from chattrail.functions.logic import is_in_list
from chattrail.session import session_options, get_missing_options

BATCH_JOBS = "batch jobs"
FILE, ROW = "_file", "_row"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FILLED_BY = "_filled_by"
_READ_BY_STREAM = "_read_by_stream"
_JOURNAL = "_changes"
# With a single writer, a task must first sort all its rows by partition, where they take ten times their
# Parquet size. With concurrent writers, it buffers only one row group per open file.
_UNSORTED_WRITE_OPTIONS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
_ROW_GROUP_BYTES = 8 * 2**20
# Lets a join on file and row reuse partitioning by file alone.
_JOIN_BY_FILE_OPTIONS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# (source, destination) path pairs, both relative to the table root.
Renames = list[tuple[str, str]]


class Receipt(NamedTuple):
    """Idempotency key for one change: the journal folder and a name unique within it."""

    folder: str
    name: str

    def part(self, suffix: str) -> "Receipt":
        """Derive a receipt for one of several related changes."""
        return Receipt(self.folder, f"{self.name}-{suffix}")


@dataclasses.dataclass(frozen=True)
class Table:
    """A folder of Parquet files, partitioned by simple values such as dates.

    Rows are rebalanced before writing, so a small partition gets one file and a large one is split across
    tasks. Disable ``regroup`` to avoid the shuffle when the input is already grouped by partition.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...]
    regroup: bool = True

    def read(self, *extra_columns: Column) -> DataFrame:
        """Read all rows, with any ``extra_columns`` such as ``file``. Return no rows if the table does not exist."""
        paths = [self.path] if self._folder.exists() else []
        return (
            self.spark.read.schema(self._stored_schema)
            .parquet(*paths)
            .select(*self.schema.names, *extra_columns)
        )

    @property
    def file(self) -> Column:
        """The ``FILE`` column: the path of a row's source file, relative to the table root."""
        return substring_index(
            "_metadata.file_path", "/", -1 - len(self.partition_by)
        ).alias(FILE)

    @property
    def row(self) -> Column:
        """The ``ROW`` column: a row's index within its file."""
        return col("_metadata.row_index").alias(ROW)

    def read_files(
        self, file_names: Collection[str], *extra_columns: Column
    ) -> DataFrame:
        """Read the given files with the ``FILE`` column, without opening other files or listing other days."""
        folders = sorted(
            {f"{self.path}/{name.partition('/')[0]}" for name in file_names}
        )
        df = (
            self.spark.read.schema(self._stored_schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )
        return df.select(*self.schema.names, self.file, *extra_columns).where(
            is_in_list(FILE, file_names)
        )

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read only the table partitions that appear in ``df``."""
        return self.read().where(self._partition.isin(self._partitions_of(df)))

    def outside_partitions(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose partition is not yet in the table."""
        return df.where(~self._partition.isin(self._partitions_of(self.read())))

    def read_stream(self, *extra_columns: Column) -> DataFrame:
        """Stream existing and newly appended rows once each, and mark the table to block later overwrites."""
        self._folder.settle_note(_READ_BY_STREAM, str)
        return (
            self.spark.readStream.schema(self._stored_schema)
            .parquet(self.path)
            .select(*self.schema.names, *extra_columns)
        )

    def files(self) -> DataFrame:
        """List the data files in parallel, returning ``FILE``, ``size`` and string-typed partition columns."""
        paths = [self.path] if self._folder.exists() else []
        listing = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(paths)
        )
        partition_values = {
            name: nullif(
                regexp_extract(FILE, f"(?:^|/){name}=([^/]*)", 1), lit(_NULL_PARTITION)
            )
            for name in self.partition_by
        }
        return listing.select(self.file, col("length").alias("size")).withColumns(
            partition_values
        )

    def has_data(self) -> bool:
        return self._folder.has_data()

    def refuse_if_streamed(self) -> None:
        if self._folder.exists(_READ_BY_STREAM):
            raise ValueError(
                f"a stream reads {self.path}, and would repeat or miss rows that are rewritten"
            )

    def refuse_other_filler(self, writer_id: str) -> None:
        """Raise if another writer owns the table. A second writer would add duplicate rows."""
        if (
            self._folder.exists(_FILLED_BY)
            and (owner := self._folder.read_note(_FILLED_BY)) != writer_id
        ):
            raise ValueError(
                f"{self.path} is filled by {owner}, not by {writer_id}; "
                "use the same job and progress folder as before, or another output folder"
            )

    def claim(self, writer_id: str) -> None:
        """Register ``writer_id`` as the table's owner. Raise if another writer already owns it."""
        self.refuse_other_filler(writer_id)
        self._folder.settle_note(_FILLED_BY, lambda: writer_id)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Raise if a stream uses the table or its folder contains unrelated files."""
        if not self._folder.holds_only(f"{self.partition_by[0]}="):
            raise ValueError(f"{self.path} holds files that are not part of this table")
        self.refuse_if_streamed()
        self.refuse_other_filler(BATCH_JOBS)
        self._write(df, self.path, "overwrite")
        self.claim(BATCH_JOBS)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions that appear in ``df``."""

        def stage_overwrite(staging: TempFolder) -> Renames:
            staged_renames = self._stage(df, staging)
            return self._over_partitions(
                staged_renames,
                {dst.rpartition("/")[0] for _, dst in staged_renames},
                staging,
            )

        self.refuse_if_streamed()
        self.change(stage_overwrite)

    def append(self, df: DataFrame) -> None:
        self._refuse_stream_sink()
        self._write(df, self.path, "append")

    def append_once(
        self, data: DataFrame | Callable[[], DataFrame], receipt: Receipt
    ) -> None:
        """Append idempotently, keyed by ``receipt``. Pass a callable if the DataFrame is expensive to build."""
        self._change_once(
            receipt,
            lambda staging: self._stage(data() if callable(data) else data, staging),
        )

    def upsert_once(
        self,
        updates_df: DataFrame,
        superseded_df: DataFrame,
        keys: Sequence[str],
        receipt: Receipt,
    ) -> None:
        """Upsert idempotently: delete the rows matching ``superseded_df`` on ``keys`` and insert ``updates_df``.

        Only partitions that appear in either DataFrame are read, and each is written once. Both inputs are read twice.
        """

        def stage_upsert(staging: TempFolder) -> Renames:
            if not self._folder.has_data():
                return self._stage(updates_df, staging)
            affected_partitions = self._partitions_of(
                updates_df.select(*self.partition_by).union(
                    superseded_df.select(*self.partition_by)
                )
            )
            existing_df = self.read().where(self._partition.isin(affected_partitions))
            retained_df = existing_df.join(
                superseded_df.select(*keys), list(keys), "left_anti"
            )
            staged_renames = self._stage(
                retained_df.unionByName(updates_df.select(*self.schema.names)), staging
            )
            return self._over_partitions(staged_renames, affected_partitions, staging)

        self.refuse_if_streamed()
        self._change_once(receipt, stage_upsert)

    def thin_out(self, positions_df: DataFrame) -> None:
        """Delete the rows at ``positions_df``, a materialized table of ``FILE`` and ``ROW``, by rewriting their files.

        File names are preserved, so a stream reading the table neither duplicates nor misses the remaining rows.
        Call ``finish_changes`` before computing the positions, since any change can move rows.
        """
        file_names = [
            name for (name,) in positions_df.select(FILE).distinct().collect()
        ]

        def stage_delete(staging: TempFolder) -> Renames:
            deletes_df = positions_df.repartition(FILE).hint("shuffle_hash")
            retained_df = (
                self.read_files(file_names, self.row)
                .repartition(FILE)
                .join(deletes_df, [FILE, ROW], "left_anti")
            )
            retained_df = retained_df.select(
                *self.schema.names, substring_index(FILE, "/", -1).alias(FILE)
            )
            writer = retained_df.write.partitionBy(*self.partition_by, FILE).option(
                "maxRecordsPerFile", 0
            )
            with session_options(self.spark, _JOIN_BY_FILE_OPTIONS):
                writer.parquet(staging.path, mode="append")
            staged_renames = self.staged(staging)
            replacement_by_file = {
                dst.rpartition("/")[0].replace(f"/{FILE}=", "/"): src
                for src, dst in staged_renames
            }
            if len(replacement_by_file) < len(staged_renames):
                raise RuntimeError(
                    f"a file of {self.path} was written in several parts; the table is unchanged"
                )
            return [
                (replacement_by_file.get(name) or self._stage_no_rows(staging), name)
                for name in file_names
            ]

        if file_names:
            self.change(stage_delete)

    def change(self, stage_fn: Callable[[TempFolder], Renames]) -> None:
        """Apply a change under a new receipt in the table's journal. ``stage_fn`` writes files to the given folder."""
        self.finish_changes()
        self._change_once(
            Receipt(f"{self.path}/{_JOURNAL}", uuid.uuid4().hex), stage_fn
        )

    def finish_changes(self) -> None:
        """Complete any ``change`` whose commit was interrupted."""
        journal = Folder(self.spark, f"{self.path}/{_JOURNAL}")
        entries = journal.names()
        for change_id in (
            entry.removesuffix(".staged")
            for entry in entries
            if entry.endswith(".staged")
        ):
            if f"{change_id}.done" not in entries:
                self._publish(journal, change_id)

    def staged(self, staging: TempFolder) -> Renames:
        """Return the renames that move each staged file to the same relative path in the table."""
        return [
            (f"_staging/{staging.name}/{name}", name) for name in staging.file_sizes()
        ]

    def _change_once(
        self, receipt: Receipt, stage_fn: Callable[[TempFolder], Renames]
    ) -> None:
        journal = Folder(self.spark, receipt.folder)
        if journal.exists(f"{receipt.name}.done"):
            return
        self._refuse_stream_sink()
        staging = None
        if not journal.exists(f"{receipt.name}.staged"):
            staging = TempFolder(self.spark, f"{self.path}/_staging", "change")
            journal.write_note(f"{receipt.name}.staged", json.dumps(stage_fn(staging)))
        self._publish(journal, receipt.name)
        if staging:
            staging.remove()

    def _publish(self, journal: Folder, change_id: str) -> None:
        self._folder.rename(json.loads(journal.read_note(f"{change_id}.staged")))
        journal.write_note(f"{change_id}.done", "")

    def _stage(self, df: DataFrame, staging: TempFolder) -> Renames:
        self._write(df, staging.path, "append")
        return self.staged(staging)

    def _stage_no_rows(self, staging: TempFolder) -> str:
        """Stage an empty Parquet file to replace a file with no remaining rows."""
        if not staging.exists("blank"):
            self.read().drop(*self.partition_by).limit(0).write.parquet(
                f"{staging.path}/blank"
            )
        name = uuid.uuid4().hex
        staging.write_bytes(
            name, staging.read_bytes(next(iter(staging.file_sizes("blank"))))
        )
        return f"_staging/{staging.name}/{name}"

    def _over_partitions(
        self, staged_renames: Renames, partitions: Collection[str], staging: TempFolder
    ) -> Renames:
        """Return the renames that overwrite these partitions with the staged files, reusing existing file names."""
        renames = []
        for partition in partitions:
            partition_renames = [
                rename
                for rename in staged_renames
                if rename[1].startswith(f"{partition}/")
            ]
            for rename, existing_file in zip_longest(
                partition_renames, self._folder.file_sizes(partition)
            ):
                renames.append(
                    (
                        rename[0] if rename else self._stage_no_rows(staging),
                        existing_file or rename[1],
                    )
                )
        return renames

    def _refuse_stream_sink(self) -> None:
        if self._folder.exists("_spark_metadata"):
            raise ValueError(
                f"{self.path} belongs to a streaming file sink, whose readers would not see this change"
            )

    def _write(self, df: DataFrame, path: str, mode: str) -> None:
        df = df.select(*self.schema.names)
        output_df = df.hint("rebalance", *self.partition_by) if self.regroup else df
        writer = output_df.write.partitionBy(*self.partition_by).option(
            "partitionOverwriteMode", "static"
        )
        with session_options(
            df.sparkSession,
            get_missing_options(df.sparkSession, _UNSORTED_WRITE_OPTIONS),
        ):
            writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
                path, mode=mode
            )

    def _partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition paths in ``df``. Partitions are date-based, so the result stays small."""
        return [
            name
            for (name,) in df.select(*self.partition_by)
            .distinct()
            .select(self._partition)
            .collect()
        ]

    @property
    def _partition(self) -> Column:
        """A row's partition path, relative to the table root."""
        partition_values = (
            coalesce(col(name).cast("string"), lit(_NULL_PARTITION))
            for name in self.partition_by
        )
        return format_string(
            "/".join(f"{name}=%s" for name in self.partition_by), *partition_values
        )

    @property
    def _stored_schema(self) -> StructType:
        """The table schema with partition columns last, matching Spark's column order."""
        data_fields = [
            field for field in self.schema if field.name not in self.partition_by
        ]
        return StructType(
            [*data_fields, *(self.schema[name] for name in self.partition_by)]
        )

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)


def parse_partition_value(file_name: str) -> str | None:
    """Parse the first partition column's value from a file path relative to the table root."""
    value = file_name.partition("/")[0].partition("=")[2]
    return None if value == _NULL_PARTITION else value
