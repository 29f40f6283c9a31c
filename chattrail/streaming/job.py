"""Build streaming queries and run them, either indefinitely or until all available input is processed."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from chattrail.folders import Folder
from chattrail.operators.expectations import QualityLog, Tally
from chattrail.session import configure, is_local, session_options, get_missing_options
from chattrail.sinks.tables import Receipt, Table
from chattrail.workspace import cached

_POLL_SECONDS = 2
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_HANDLER_OPTIONS = {
    # Spark disables adaptive query execution for stateful streams, but the batch handler's queries are stateless.
    "spark.sql.adaptive.enabled": "true",
    # A cached batch is read too few times to justify the cost of compression.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


def _poll_batch_progress(query: StreamingQuery) -> Iterator[StreamingQueryProgress]:
    """Yield each micro-batch's progress until the query terminates. Polls because Spark retains only recent updates."""
    last_batch_id, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(_POLL_SECONDS)
        for batch_progress in query.recentProgress:
            # An idle stream reports progress under the next batch's ID.
            if (
                batch_progress.batchId > last_batch_id
                and "addBatch" in batch_progress.durationMs
            ):
                last_batch_id = batch_progress.batchId
                yield batch_progress


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start, and a function that reads its output so far.

    Enable ``empty_batches`` only when state expires by event time; with processing-time timeouts the query would
    never terminate. Set ``source`` to the input directory to tune file listing for its file system.
    """

    spark: SparkSession
    writer: DataStreamWriter
    result: Callable[[], DataFrame]
    quality: QualityLog = field(default_factory=QualityLog)
    empty_batches: bool = False
    source: str | None = None

    def _options(self) -> dict[str, str]:
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        defaults = {
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
            # Each compaction copies the names of all files that the stream has ever read.
            "spark.sql.streaming.fileSource.log.compactInterval": "100",
        }
        if is_local(self.spark):
            defaults["spark.sql.shuffle.partitions"] = parallelism
        if self.source and Folder(self.spark, self.source).uri.startswith("file:"):
            # On a mounted file system, distributed listing costs far more per file than a lookup on the driver.
            defaults["spark.sql.sources.parallelPartitionDiscovery.threshold"] = str(
                2**31 - 1
            )
        overrides = {
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                self.empty_batches
            ).lower()
        }
        return get_missing_options(self.spark, defaults) | overrides

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, e.g. "1 minute". Defaults to an ``availableNow`` trigger."""
        configure(self.spark)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with session_options(self.spark, self._options()):
            return self.writer.trigger(**trigger).start()

    @contextmanager
    def running(self, every: str | None = None) -> Iterator[StreamingQuery]:
        """Start the query and stop it when the ``with`` block exits."""
        with session_options(self.spark, self._options()):
            query = self.start(every)
            try:
                yield query
            finally:
                query.stop()

    def follow(self, every: str | None = None) -> Iterator[dict[str, Tally]]:
        """Run the query, yielding cumulative quality counts after each micro-batch. Closing the generator stops it."""
        with self.running(every) as query:
            for batch_progress in _poll_batch_progress(query):
                self.quality.record(batch_progress.observedMetrics)
                yield self.quality.tallies()

    def catch_up(self) -> dict[str, Tally]:
        """Process all available input and return this job's cumulative quality counts."""
        for _ in self.follow():
            pass
        return self.quality.tallies()

    def final_rows(self) -> DataFrame:
        """Process all available input, then read the result."""
        self.catch_up()
        return self.result()

    def rows_after(self, deliveries: Iterable[object]) -> DataFrame:
        """Run the query, fully processing each delivery before the iterator lands the next, and return the result."""
        with self.running("0 seconds") as query:
            for _ in deliveries:
                query.processAllAvailable()
        return self.final_rows()


def get_stream_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """Return a stream ID that is stable for the lifetime of the checkpoint directory."""
    return Folder(spark, checkpoint_dir).settle_note(
        "name", lambda: f"stream {uuid.uuid4().hex}"
    )


def claim(table: Table, checkpoint_dir: str) -> None:
    """Register the stream as the table's owner, since only its checkpoint records what has already been written."""
    table.claim(get_stream_id(table.spark, checkpoint_dir))


def build_foreach_batch_stream(
    df: DataFrame,
    batch_handler: Callable[[DataFrame, Receipt], None],
    read_result: Callable[[], DataFrame],
    checkpoint_dir: str,
    quality: QualityLog | None = None,
    *,
    cache: bool = True,
    has_state: bool = False,
) -> StreamJob:
    """Build a stream that passes each micro-batch to ``batch_handler`` with a receipt that is stable across replays.

    Disable ``cache`` only for stateless streams. Each read of an uncached batch recomputes it
    and increments any ``quality`` counts again.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ExitStack() as stack:
            stack.enter_context(
                session_options(batch_df.sparkSession, _HANDLER_OPTIONS)
            )
            if cache:
                stack.enter_context(cached(batch_df))
            if has_state:
                # State is only committed when the batch is evaluated, which a handler may skip on a replay.
                batch_df.count()
            batch_handler(
                batch_df, Receipt(f"{checkpoint_dir}/receipts", str(batch_id))
            )

    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(run_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    return StreamJob(df.sparkSession, writer, read_result, quality or QualityLog())


def build_append_stream(
    df: DataFrame, table: Table, checkpoint_dir: str, quality: QualityLog | None = None
) -> StreamJob:
    """Build a job that appends each row of a stateless stream exactly once.

    The table remains plain Parquet, so batch jobs can maintain it.
    """
    claim(table, checkpoint_dir)
    return build_foreach_batch_stream(
        df, table.append_once, table.read, checkpoint_dir, quality, cache=False
    )
