"""Table locations and partitioning for the warehouse layers under an output directory."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from chattrail import schemas
from chattrail.sinks.tables import Table
from chattrail.workspace import new_scratch_path


@dataclass(frozen=True)
class Warehouse:
    """Named tables under ``path``. Jobs write only to their own tables, never to the root directory."""

    spark: SparkSession
    path: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse that is deleted when the run ends."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(self, name: str, schema: StructType, *partition_by: str) -> Table:
        return Table(self.spark, f"{self.path}/{name}", schema, partition_by)

    @property
    def bronze(self) -> Table:
        return self.table("bronze", schemas.BRONZE, "Dia_Real")

    @property
    def parsed(self) -> Table:
        return self.table("parsed_events", schemas.PARSED, "dia_real", "event_type")

    @property
    def enriched(self) -> Table:
        return self.table("enriched_events", schemas.ENRICHED, "dia_real", "event_type")

    @property
    def facts(self) -> Table:
        return self.table("facts", schemas.FACTS, "dia_real")
