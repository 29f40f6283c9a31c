"""Intermediate tables, materialized on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from chattrail.folders import TempFolder
from chattrail.session import is_local, session_options

_run_dirs: dict[tuple[str, str], str] = {}

# Once a table is materialized, its upstream shuffle files are never read again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _get_checkpoint_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if is_local(spark):
        return tempfile.gettempdir()
    raise ValueError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def _get_run_dir(spark: SparkSession) -> str:
    root = _get_checkpoint_root(spark)
    run_key = (spark.sparkContext.applicationId, root)
    if run_key not in _run_dirs:
        folder = TempFolder(spark, root, "chattrail")
        folder.remove_at_exit()
        _run_dirs[run_key] = folder.path
    return _run_dirs[run_key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``; what is written there lasts until the run ends."""
    return f"{_get_run_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def _materialize(
    rows: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    with session_options(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stored(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize ``rows`` as a Parquet table using the given write ``options`` and read it back.

    This truncates the lineage, enables column pruning downstream, and gives the planner accurate
    size statistics for choosing a join strategy.
    """
    return _materialize(rows, new_scratch_path(rows.sparkSession, "step"), options)


def materialize_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return it with its row count, counting only rows matching ``condition`` if given."""
    materialized_df = stored(rows)
    return (
        materialized_df,
        (
            materialized_df if condition is None else materialized_df.where(condition)
        ).count(),
    )


class RollingCheckpoint:
    """Checkpoints successive DataFrames, such as the iterations of a loop, retaining only the latest."""

    def __init__(self) -> None:
        self._folder: TempFolder | None = None

    def store(
        self, rows: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Materialize ``rows`` like ``stored``, then delete the previous checkpoint, which must not be read again."""
        folder = TempFolder(rows.sparkSession, _get_run_dir(rows.sparkSession), "pass")
        materialized_df = _materialize(rows, f"{folder.path}/rows", options)
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return materialized_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block, such as one micro-batch."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
