"""Data quality expectations evaluated as observed metrics, with no extra pass over the data."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, count_if, expr, lit

WARN, DROP = "warn", "drop"

_log = logging.getLogger(__name__)


class Expectation(NamedTuple):
    """A SQL condition that rows should satisfy. Failing rows are counted, then kept (warn) or removed (drop)."""

    layer: str
    name: str
    condition: str
    action: str

    @property
    def label(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def holds(self) -> Column:
        return coalesce(expr(self.condition), lit(False))

    def counts(self, among: Column | bool = True) -> tuple[Column, Column]:
        return count_if(lit(among)).alias("checked"), count_if(
            ~self.holds & among
        ).alias("failed")


class Tally(NamedTuple):
    checked: int = 0
    failed: int = 0


class QualityLog:
    """Applies expectations to a batch or a stream and accumulates the checked and failed row counts."""

    def __init__(self) -> None:
        self._tallies: dict[str, Tally] = {}
        self._pending: dict[str, Observation] = {}

    def expect(
        self, df: DataFrame, *expectations: Expectation, among: Column | bool = True
    ) -> DataFrame:
        """Count the rows that fail each expectation, and filter them out if its action is ``DROP``.

        ``among`` restricts which rows are counted, not which are dropped.
        """
        for expectation in expectations:
            if expectation.action not in (WARN, DROP):
                raise ValueError(
                    f"action must be {WARN!r} or {DROP!r}, not {expectation.action!r}"
                )
            label = expectation.label
            self._tallies.setdefault(label, Tally())
            observation = (
                label
                if df.isStreaming
                else self._pending.setdefault(label, Observation())
            )
            df = df.observe(observation, *expectation.counts(among))
            if expectation.action == DROP:
                df = df.where(expectation.holds)
        return df

    def check(self, table: DataFrame, expectation: Expectation) -> None:
        """Eagerly count the rows of a completed table that fail an expectation."""
        self._tallies[expectation.label] = Tally(
            *table.agg(*expectation.counts()).first()
        )

    def record(self, metrics: Mapping[str, Mapping[str, int]]) -> None:
        """Add the observed metrics of one micro-batch to the running totals."""
        for label in metrics.keys() & self._tallies.keys():
            checked, failed = self._tallies[label]
            self._tallies[label] = Tally(
                checked + metrics[label]["checked"], failed + metrics[label]["failed"]
            )

    def tallies(self) -> dict[str, Tally]:
        """Log and return the counts keyed by ``layer.name``. For a batch, call this only after an action has run."""
        self.record(
            {label: observation.get for label, observation in self._pending.items()}
        )
        self._pending.clear()
        for label, counts in self._tallies.items():
            _log.info("%s: %d of %d rows failed", label, counts.failed, counts.checked)
        return dict(self._tallies)
