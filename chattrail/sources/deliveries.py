"""Replay an archive in its original arrival order, one daily delivery at a time."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from chattrail.folders import Folder
from chattrail.functions.times import utc_date
from chattrail.sinks.tables import Table
from chattrail.workspace import new_scratch_path

WAITING, LANDED = "waiting", "landed"


def delivery_day() -> Column:
    """Return the UTC date on which a line landed."""
    return utc_date(col("landed_at")).alias("delivery_day")


@dataclass(frozen=True)
class Deliveries:
    """Deliveries staged under ``<path>/waiting``, one directory each, with names that sort by date."""

    spark: SparkSession
    path: str

    @classmethod
    def of_rows(cls, df: DataFrame) -> tuple["Deliveries", DataFrame]:
        """Stage rows partitioned by ``delivery_day``. Return the deliveries and a stream of the landed rows."""
        deliveries = cls(
            df.sparkSession, new_scratch_path(df.sparkSession, "deliveries")
        )
        staging_table = Table(
            df.sparkSession,
            f"{deliveries.path}/{WAITING}",
            df.schema,
            ("delivery_day",),
        )
        staging_table.append(df)
        return deliveries, replace(staging_table, path=deliveries.inbox).read_stream()

    @property
    def inbox(self) -> str:
        return f"{self.path}/{LANDED}"

    def land(self) -> Iterator[str]:
        """Move each delivery into ``inbox`` with a single rename, oldest first, and yield its name."""
        for name in Folder(self.spark, f"{self.path}/{WAITING}").names():
            Folder(self.spark, self.path).rename(
                [(f"{WAITING}/{name}", f"{LANDED}/{name}")]
            )
            yield name
