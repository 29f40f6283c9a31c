"""Read a corpus: a directory of Parquet tables for documents, labels, benchmark items and conversations."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chattrail.session import configure

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


@dataclass(frozen=True)
class Corpus:
    """Reader for the tables in ``TABLE_SCHEMAS``.

    Each table is a file or directory at ``<path>/<name>.parquet`` and may have additional columns.
    """

    spark: SparkSession
    path: str

    def __post_init__(self) -> None:
        configure(self.spark)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}.parquet")
