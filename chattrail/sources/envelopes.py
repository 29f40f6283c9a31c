"""Readers for the JSON Lines files that the log shipper writes to a landing directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import broadcast, col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from chattrail import schemas
from chattrail.folders import Folder
from chattrail.functions.json_values import parse_strict_object
from chattrail.functions.logic import with_costly
from chattrail.sources.lines import scan_lines, with_file_line_numbers
from chattrail.workspace import stored

EXECUTOR_FILE_GLOB = "*bot-executor*"
MESSAGE_ONLY_SCHEMA = StructType([schemas.ENVELOPE["message"]])


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.where("NOT is_blank").drop("is_blank")


def numbered_batch(batch_df: DataFrame) -> DataFrame:
    """Assign file line numbers to a micro-batch from ``LandingFolder.read_stream``.

    The batch must be cached and already numbered by ``number_lines_within_splits``.
    """
    return with_file_line_numbers(batch_df, "source_file", broadcast)


@dataclass(frozen=True)
class LandingFolder:
    """Recursively reads the files under ``path`` whose base name matches the glob ``name_filter``.

    All readers return ``source_file``, ``line_no``, ``landed_at`` and the envelope fields. The envelope
    fields are null for lines that are not JSON objects.
    """

    spark: SparkSession
    path: str
    name_filter: str = EXECUTOR_FILE_GLOB

    def read(self, schema: StructType = schemas.ENVELOPE) -> DataFrame:
        """Read all non-blank lines with their file line numbers."""
        return _drop_blank_lines(
            with_file_line_numbers(
                stored(self._envelopes(self.spark.read, schema)), "source_file"
            )
        )

    def scan(self, schema: StructType = schemas.ENVELOPE) -> DataFrame:
        """Read all non-blank lines in one pass with provisional line numbers, for jobs that only need ordering."""
        return _drop_blank_lines(self._envelopes(self.spark.read, schema))

    def read_stream(
        self, files_per_batch: int, schema: StructType = schemas.ENVELOPE
    ) -> DataFrame:
        """Stream existing and new files, oldest first, regardless of their age on arrival.

        Line numbers are provisional until ``numbered_batch`` is applied, which also needs the ``is_blank`` rows.
        """
        Folder(self.spark, self.path).create()
        return self._envelopes(
            self.spark.readStream.options(
                maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
            ),
            schema,
        )

    def _envelopes(
        self, reader: DataFrameReader | DataStreamReader, schema: StructType
    ) -> DataFrame:
        reader = reader.options(
            pathGlobFilter=self.name_filter, recursiveFileLookup=True, lineSep="\n"
        )
        lines = scan_lines(
            reader,
            self.path,
            col("_metadata.file_modification_time").alias("landed_at"),
        )
        text = col("line_text")
        return with_costly(
            lines, envelope=parse_strict_object(text, schema.toDDL())
        ).select(
            col("file_name").alias("source_file"),
            "line_no",
            "landed_at",
            (~text.rlike(r"(?U)\S")).alias("is_blank"),
            "envelope.*",
        )
