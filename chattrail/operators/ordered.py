"""Skew-resistant window functions that spread a hot key's rows over multiple tasks.

A window partitioned by case sends all rows of a case to one task, and one monitoring probe can
produce a third of a log. This module splits a key's rows into *slices*, contiguous ranges of its sort order:

1. a regular window runs within each slice;
2. each slice is reduced to one summary row, with partial aggregation before the shuffle;
3. a window over a key's few summary rows computes what each slice carries over from the others.

The result equals that of a regular window regardless of the slice boundaries. Keys that are not split
need only the first step.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    coalesce,
    col,
    desc,
    from_json,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    shiftright,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

SLICE_COLUMN = "_slice"

_UNSPLIT_SLICE_ID = -(2**63)
_SLICES_PER_CORE = 4
_MAX_ROWS_PER_SLICE = 10_000_000
_SAMPLES_PER_SLICE = 8
_BOUNDARY_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class WindowMeasure:
    """A value computed over preceding or following rows. Create one with the factory functions below."""

    value: Column
    adds_up: bool
    looks_ahead: bool
    includes_own: bool

    def gather(
        self,
        value: Column,
        partition_by: list[str],
        order_by: tuple[str, ...],
        include_current: bool,
    ) -> Column:
        """Return the measure as a regular window expression over ``value``."""
        direction = desc if self.looks_ahead else asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if include_current else -1
        )
        return (F.sum(value) if self.adds_up else last(value, ignorenulls=True)).over(
            frame
        )

    def summarise(self, position: Column) -> Column:
        """Return an aggregate expression for the value that a slice carries over to other slices."""
        if self.adds_up:
            return F.sum(self.value)
        agg_func = min_by if self.looks_ahead else max_by
        return agg_func(self.value, when(self.value.isNotNull(), position))

    def combine(self, local_col: str, carry_col: str) -> Column:
        if self.adds_up:
            return coalesce(local_col, lit(0)) + coalesce(carry_col, lit(0))
        return coalesce(local_col, carry_col)


def latest(value: Column) -> WindowMeasure:
    """Return a measure for the last non-null value up to and including the current row."""
    return WindowMeasure(value, adds_up=False, looks_ahead=False, includes_own=True)


def previous(value: Column) -> WindowMeasure:
    """Return a measure for the last non-null value before the current row."""
    return WindowMeasure(value, adds_up=False, looks_ahead=False, includes_own=False)


def following(value: Column) -> WindowMeasure:
    """Return a measure for the first non-null value after the current row."""
    return WindowMeasure(value, adds_up=False, looks_ahead=True, includes_own=False)


def running_sum(value: Column) -> WindowMeasure:
    """Return a measure for the sum up to and including the current row."""
    return WindowMeasure(value, adds_up=True, looks_ahead=False, includes_own=True)


def remaining_sum(value: Column) -> WindowMeasure:
    """Return a measure for the sum over the rows after the current row."""
    return WindowMeasure(value, adds_up=True, looks_ahead=True, includes_own=False)


def running_count(condition: Column | None = None) -> WindowMeasure:
    """Return a measure that counts rows (matching ``condition``, if given) up to and including the current row."""
    return running_sum(lit(1) if condition is None else condition.cast("int"))


def _count_below(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of a sorted array that are less than ``value``, using binary search."""

    def try_step(acc: Column, step: Column) -> Column:
        return when(
            try_element_at(sorted_array, acc + step) < value, acc + step
        ).otherwise(acc)

    return aggregate(
        lit([1 << bit for bit in reversed(range(length.bit_length()))]),
        lit(0),
        try_step,
    )


@dataclass(frozen=True)
class Ordering:
    """A window spec: partition by non-null ``keys`` and sort by ``order``, nulls first. Ties are not allowed."""

    keys: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.keys, *self.order)

    @property
    def position(self) -> Column:
        """The row's sort key as a single comparable struct."""
        return struct(*self.order)

    def within(self, *keys: str) -> "Ordering":
        """Return this ordering with additional partition keys. Existing slices remain valid for it."""
        return Ordering((*self.keys, *keys), self.order)

    def last_value(self, value: Column) -> Column:
        """Return an aggregate expression for a group's last non-null value."""
        return latest(value).summarise(self.position)

    def first_value(self, value: Column) -> Column:
        """Return an aggregate expression for a group's first non-null value."""
        return following(value).summarise(self.position)

    def sliced_by_range(self, df: DataFrame, bits: int = 12) -> DataFrame:
        """Slice an integer sort column, such as a line number, into ranges of ``2 ** bits``. This reads no data."""
        return df.withColumn(SLICE_COLUMN, shiftright(self.order[0], bits))

    def sliced(self, df: DataFrame, sample: DataFrame | None = None) -> DataFrame:
        """Split keys that exceed one task's share of ``df`` into slices of roughly equal size.

        Boundaries are sampled from the data, so even a burst of rows with one timestamp is split. They are
        embedded in the plan as literals, so a retried task assigns each row to the same slice. ``df``
        is read several times and should be materialized or cached, unless a ``sample`` of it is provided.
        Slices remain valid for any subset of the rows.
        """
        key = self.keys[0]
        sort_keys = (df if sample is None else sample).select(key, *self.order)
        boundaries = self._find_cuts(sort_keys)
        if not boundaries:
            return df.withColumn(SLICE_COLUMN, lit(_UNSPLIT_SLICE_ID))
        hot_keys, json_boundaries = zip(*boundaries)
        sorted_boundaries = sort_array(
            from_json(
                lit(f"[{','.join(json_boundaries)}]"),
                ArrayType(sort_keys.schema),
                _BOUNDARY_FORMAT_OPTIONS,
            )
        )
        is_hot_key = col(key).isin(sorted(set(hot_keys)))
        slice_id = when(
            is_hot_key,
            _count_below(
                sorted_boundaries, len(boundaries), struct(*sort_keys.columns)
            ),
        )
        return df.withColumn(SLICE_COLUMN, coalesce(slice_id, lit(_UNSPLIT_SLICE_ID)))

    def _find_cuts(self, sort_keys: DataFrame) -> list[tuple[object, str]]:
        """Sample the rows and place a slice boundary after every ``_SAMPLES_PER_SLICE`` samples of a key.

        This yields at most about one boundary per slice. Sampling affects only load balance, never results.
        """
        key, row_count = self.keys[0], sort_keys.count()
        cores = sort_keys.sparkSession.sparkContext.defaultParallelism
        num_slices = max(
            _SLICES_PER_CORE * cores, math.ceil(row_count / _MAX_ROWS_PER_SLICE)
        )
        samples = sort_keys.sample(
            min(1.0, num_slices * _SAMPLES_PER_SLICE / max(row_count, 1)), seed=0
        )
        ranked = samples.withColumn(
            "_rank", row_number().over(Window.partitionBy(key).orderBy(*self.order))
        )
        boundaries = ranked.where(col("_rank") % _SAMPLES_PER_SLICE == 0)
        return boundaries.select(
            key, to_json(struct(*sort_keys.columns), _BOUNDARY_FORMAT_OPTIONS)
        ).collect()

    def scan(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure to a DataFrame that has already been sliced."""
        keys = list(self.keys)
        slice_keys = [*self.keys, SLICE_COLUMN]
        carry_cols = {name: f"_carried_{name}" for name in measures}
        local_values = df.withColumns(
            {
                name: m.gather(m.value, slice_keys, self.order, m.includes_own)
                for name, m in measures.items()
            }
        )
        summaries = (
            df.where(col(SLICE_COLUMN) != _UNSPLIT_SLICE_ID)
            .groupBy(*slice_keys)
            .agg(
                *(
                    m.summarise(self.position).alias(name)
                    for name, m in measures.items()
                )
            )
        )
        carry_values = summaries.select(
            *slice_keys,
            *(
                m.gather(col(name), keys, (SLICE_COLUMN,), False).alias(
                    carry_cols[name]
                )
                for name, m in measures.items()
            ),
        )
        return (
            local_values.join(carry_values, slice_keys, "left")
            .withColumns(
                {
                    name: m.combine(name, carry_cols[name])
                    for name, m in measures.items()
                }
            )
            .drop(*carry_cols.values())
        )
