"""Readers for a log archive: a directory of Parquet tables holding log lines, raw files and analyst-defined rules."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, posexplode, split

from chattrail.folders import Folder
from chattrail.plans.bronze import with_pod
from chattrail.plans.events import parse_events
from chattrail.plans.records import parse_records, with_rule, with_time_columns
from chattrail.session import configure
from chattrail.sinks.files import write_files
from chattrail.sources.deliveries import WAITING, Deliveries, delivery_day
from chattrail.sources.text_logs import LOG_EXTENSION
from chattrail.workspace import new_scratch_path

TABLE_SCHEMAS = {
    "log_envelopes": (
        "source_file string, line_no bigint, landed_at timestamp, message string, "
        "kubernetes struct<pod_name: string, namespace_name: string, container_image: string, host: string>"
    ),
    "envelope_files": "source_file string, landed_at timestamp, file_text string",
    "text_log_lines": "file_name string, line_no bigint, line_text string",
    "text_log_files": "file_name string, file_bytes binary",
    "category_files": "file_path string, file_text string",
    "custom_rules": "rule_id bigint, rule_rank int, needles array<string>, rule_label string",
    "fallback_turns": "turn_id bigint, case_id bigint, typed_at timestamp, block string, typed_text string",
}

_MIN_SPLIT_BYTES = 4 * 2**20


@dataclass(frozen=True)
class Archive:
    """Reads the tables in ``TABLE_SCHEMAS``, each stored as a file or directory at ``<path>/<name>.parquet``."""

    spark: SparkSession
    path: str

    def __post_init__(self) -> None:
        configure(self.spark)

    def table(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
            f"{self.path}/{table_name}.parquet"
        )

    def lines(self) -> DataFrame:
        """Read the log lines delivered by the log shipper."""
        return self._spread(
            with_pod(self.table("log_envelopes")),
            "log_envelopes",
            "source_file",
            "line_no",
        )

    def line_stream(self) -> DataFrame:
        """Read the shipped log lines as a streaming DataFrame."""
        lines = self.spark.readStream.schema(TABLE_SCHEMAS["log_envelopes"]).parquet(
            f"{self.path}/{{log_envelopes.parquet}}"
        )
        return self._spread(with_pod(lines), "log_envelopes", "source_file", "line_no")

    def records(self) -> DataFrame:
        """Parse the shipped lines that belong to a case, adding time columns and the matching rule, if any."""
        return with_time_columns(with_rule(parse_records(self.lines())))

    def events(self, rule_numbers: Collection[int] | None = None) -> DataFrame:
        """Parse events from the shipped log lines, optionally filtered to ``rule_numbers``."""
        return parse_events(self.lines(), rule_numbers)

    def text_log_lines(self) -> DataFrame:
        """Read the lines of the plain-text logs."""
        logs = self.table("text_log_lines").where(
            col("file_name").endswith(LOG_EXTENSION)
        )
        return self._spread(logs, "text_log_lines", "file_name", "line_no")

    def export_lines(self) -> DataFrame:
        """Read the category exports as lines split on LF. An empty file yields one empty line."""
        files = self._spread(
            self.table("category_files"), "category_files", "file_path"
        )
        lines = files.select("file_path", posexplode(split("file_text", "\n")))
        return lines.selectExpr(
            "file_path AS file_name", "bigint(pos + 1) AS line_no", "col AS line_text"
        )

    def restore_envelope_files(self) -> str:
        """Write the shipped files to a new landing directory and return its path."""
        return self._restore("envelope_files", "source_file", "file_text")

    def envelope_deliveries(self) -> Deliveries:
        """Stage the shipped files in a new directory so they can be replayed one day at a time."""
        path = concat_ws("/", lit(WAITING), delivery_day(), "source_file")
        return Deliveries(
            self.spark, self._restore("envelope_files", path, "file_text")
        )

    def restore_text_logs(self) -> str:
        """Write the undecoded text logs to a new directory and return its path."""
        return self._restore("text_log_files", "file_name", "file_bytes")

    def restore_exports(self) -> str:
        """Write the category exports to a new directory and return its path."""
        return self._restore("category_files", "file_path", "file_text")

    def _restore(
        self, table_name: str, path_col: Column | str, content_col: str
    ) -> str:
        """Write the non-empty files, deduplicated by path. Bytes are preserved, with a trailing LF added if missing."""
        files = (
            self.table(table_name)
            .select(path_col, col(content_col).cast("binary"))
            .toDF("path", "bytes")
        )
        files = files.dropDuplicates(["path"])
        body_sql = (
            "if(substr(bytes, -1) = X'0A', substr(bytes, 1, length(bytes) - 1), bytes)"
        )
        output_dir = new_scratch_path(self.spark, table_name)
        lines = files.where("length(bytes) > 0").selectExpr(
            "path", "0 AS position", f"string({body_sql}) AS text"
        )
        write_files(lines, output_dir)
        return output_dir

    def _spread(
        self, df: DataFrame, table_name: str, *partition_keys: str
    ) -> DataFrame:
        """Repartition a table too small for one input split per core, since parsing costs far more than reading."""
        parallelism = self.spark.sparkContext.defaultParallelism
        is_small = Folder(
            self.spark, f"{self.path}/{table_name}.parquet"
        ).is_smaller_than(parallelism * _MIN_SPLIT_BYTES)
        return df.repartition(parallelism, *partition_keys) if is_small else df
