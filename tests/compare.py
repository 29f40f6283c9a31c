"""Helpers for comparing Spark results with reference SQL run on the same archive."""

from collections import Counter
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from chattrail.queries import sql
from chattrail.sinks.tables import Table
from chattrail.sources.archive import TABLE_SCHEMAS


def runs(*queries: Callable) -> pytest.MarkDecorator:
    """Parametrize a test to check the ``result`` of each given query on each ``archive``."""
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def get_data_file_mtimes(table: Table, partition: str = "") -> dict[Path, int]:
    """Return the modification time of each committed data file in a table."""
    files = Path(table.path).glob(f"{partition or '*=*'}/**/*.parquet")
    return {path: path.stat().st_mtime_ns for path in files}


def _plain(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return float(f"{value:.11g}") if isinstance(value, float) else value


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC and floats rounded to 11 significant digits."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        tuple(map(_plain, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets. If ``expected`` has a schema, column names and types must match."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    if isinstance(expected, pa.Table):
        assert _normalize_schema(actual) == _normalize_schema(expected)
        expected = collect_rows(expected)
    actual_counts = Counter(collect_rows(actual))
    expected_counts = Counter(tuple(map(_plain, row)) for row in expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} surplus rows: {unexpected[:3]}\n{len(missing)} missing rows: {missing[:3]}"
        )


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_").partition("[")[0])
        for field in table.schema
    ]


class SqlArchive:
    """Exposes an archive's tables as DuckDB views."""

    def __init__(self, path: Path) -> None:
        self.path = str(path)
        self._database = duckdb.connect()
        for name in TABLE_SCHEMAS:
            self._database.read_parquet(f"{path}/{name}.parquet").create_view(name)

    def relation(self, name: str) -> pa.Table:
        return self._database.sql(sql.build_statement(name)).to_arrow_table()

    def select(self, query: str, *relations: str) -> pa.Table:
        """Run a query over the archive's tables and the named relations."""
        for name in relations:
            self._database.execute(
                f"CREATE TABLE IF NOT EXISTS {name} AS {sql.build_statement(name)}"
            )
        return self._database.sql(query).to_arrow_table()
