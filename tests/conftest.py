"""Shared fixtures: one Spark session and three archives (sample, synthetic edge-case and empty).

On data this small, a single query leaves most cores idle. End-to-end queries therefore run in the
background alongside the other tests, and the tests that check their results are scheduled last.
"""

import os
import time
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from chattrail.folders import Folder
from chattrail.session import build_session
from chattrail.sources.envelopes import LandingFolder
from chattrail.warehouse import Warehouse
from tests import made_up
from tests.compare import SqlArchive


def pytest_collection_modifyitems(items: list[pytest.Function]) -> None:
    items.sort(key=lambda item: "result" in item.fixturenames)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Simulate cluster storage, which is only accessible through Spark.
        "spark.hadoop.fs.viewfs.mounttable.cluster.link./data": tmp_path_factory.getbasetemp().as_uri(),
        # Results must not depend on the session time zone, so use one with a half-hour offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", options)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> SqlArchive:
    return SqlArchive(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> SqlArchive:
    return SqlArchive(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> SqlArchive:
    return SqlArchive(made_up.write_edge_case_archive(tmp_path_factory.mktemp("odd")))


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> SqlArchive:
    return SqlArchive(made_up.write_archive(tmp_path_factory.mktemp("empty")))


@pytest.fixture(params=["sample", "odd", "empty"])
def archive(request: pytest.FixtureRequest) -> SqlArchive:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session", autouse=True)
def results(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Iterator[dict[tuple[Callable, str], Future]]:
    def run_query(query: Callable, path: str) -> pa.Table:
        return query(spark.newSession(), path).toArrow()

    # PySpark initializes foreachBatch support on first use, and that initialization is not thread-safe.
    spark.readStream.format("rate").load().writeStream.foreachBatch(print)
    test_params = [
        item.callspec.params
        for item in request.session.items
        if "result" in item.fixturenames
    ]
    query_runs = dict.fromkeys(
        (params["query"], request.getfixturevalue(params["archive"]).path)
        for params in test_params
    )
    pool = ThreadPoolExecutor(max_workers=3)
    yield {run: pool.submit(run_query, *run) for run in query_runs}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(
    results: dict[tuple[Callable, str], Future], query: Callable, archive: SqlArchive
) -> pa.Table:
    return results[query, archive.path].result()


@pytest.fixture(params=["mounted", "remote"])
def folder(request: pytest.FixtureRequest, tmp_path: Path) -> str:
    """Return ``tmp_path`` as either a local path or a cluster storage URI."""
    return (
        str(tmp_path)
        if request.param == "mounted"
        else f"viewfs://cluster/data/{tmp_path.name}"
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def progress(tmp_path: Path) -> str:
    return str(tmp_path / "progress")


@pytest.fixture
def land(spark: SparkSession, tmp_path: Path) -> Callable[..., LandingFolder]:
    """Return a function that atomically writes a message file to the landing folder."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_messages(name: str, *messages: str | None) -> LandingFolder:
        temp_file = landing_dir / f".{name}"
        temp_file.write_text(made_up.envelope_text(messages))
        temp_file.rename(landing_dir / name)
        time.sleep(0.01)
        return LandingFolder(spark, str(landing_dir))

    return write_messages


@pytest.fixture
def stopped(monkeypatch: pytest.MonkeyPatch, tmp_path: Path) -> Callable:
    """Return a context manager that fails a job just before it publishes the ``nth`` file matching a glob."""

    @contextmanager
    def fail_before_publish(pattern: str, nth: int = 1) -> Iterator[None]:
        original_move, matches = Folder._move, []

        def move_or_fail(folder: Folder, source: object, target: object) -> None:
            if str(tmp_path) in str(target) and Path(str(target)).match(pattern):
                matches.append(target)
                if len(matches) >= nth:
                    raise OSError("stopped by the test")
            original_move(folder, source, target)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "_move", move_or_fail)
            yield

    return fail_before_publish
