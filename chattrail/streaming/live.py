"""Long-running job that keeps the four warehouse tables up to date until it is stopped."""

import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

from chattrail.operators.expectations import Tally
from chattrail.sources.envelopes import LandingFolder
from chattrail.streaming.layers import FILES_PER_BATCH, chain
from chattrail.warehouse import Warehouse


class LiveChain:
    """Polls the landing folder at the interval ``every`` and runs new files through all layers.

    Polling starts on construction. The layers run sequentially, so all files found in one polling cycle are
    ordered as a single delivery, regardless of batch size. After each cycle that finds files, ``report`` is
    called with the cumulative data quality counts. Use as a context manager, or call ``stop``.
    """

    def __init__(
        self,
        landing: LandingFolder,
        warehouse: Warehouse,
        progress: str,
        every: timedelta,
        files_per_batch: int = FILES_PER_BATCH,
        report: Callable[[dict[str, Tally]], None] = lambda counts: None,
    ) -> None:
        self._layers = chain(landing, warehouse, progress, files_per_batch)
        self._every = every
        self._report = report
        self._changed = threading.Condition()
        self._begun = self._finished = self._wanted = 0
        self._stopping = False
        executor = ThreadPoolExecutor(1, "live-chain")
        self._run = executor.submit(self._keep_up)
        executor.shutdown(wait=False)

    def tallies(self) -> dict[str, Tally]:
        """Return each layer's data quality counts since the job started."""
        return {
            rule: counts
            for layer in self._layers
            for rule, counts in layer.quality.tallies().items()
        }

    def catch_up(self) -> None:
        """Block until all files landed so far are loaded into the fact table. Re-raises any job failure."""
        with self._changed:
            self._wanted = target_cycle = self._begun + 1
            self._changed.notify_all()
            self._changed.wait_for(
                lambda: self._finished >= target_cycle or self._stopping
            )
        if self._stopping:
            self.wait()

    def wait(self) -> None:
        """Block until the job is stopped or fails."""
        self._run.result()

    def stop(self) -> None:
        """Stop after the current cycle completes. A new job using the same directories resumes from there."""
        self._end()
        self.wait()

    def __enter__(self) -> "LiveChain":
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    def _end(self) -> None:
        with self._changed:
            self._stopping = True
            self._changed.notify_all()

    def _keep_up(self) -> None:
        try:
            while not self._stopping:
                self._begun += 1
                self._take_in()
                with self._changed:
                    self._finished += 1
                    self._changed.notify_all()
                    self._changed.wait_for(self._is_called, self._every.total_seconds())
        finally:
            self._end()

    def _is_called(self) -> bool:
        return self._stopping or self._wanted > self._finished

    def _take_in(self) -> None:
        bronze_layer, *downstream_layers = self._layers
        has_new_files = bool(list(bronze_layer.follow()))
        # The first cycle also processes any backlog that a previous job left between layers.
        if has_new_files or not self._finished:
            for layer in downstream_layers:
                layer.catch_up()
            self._report(self.tallies())
