"""Pre-aggregate events into compact summaries so that stateful functions never receive a skewed case's raw rows."""

from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    element_at,
    lit,
    lpad,
    split,
    when,
)

from chattrail.functions.times import utc_text
from chattrail.operators.ordered import Ordering

_FIELD_SEPARATOR = "\0"


def encode_sortable_payload(
    events: DataFrame, ordering: Ordering, payload: Column
) -> Column:
    """Encode the sort key and ``payload`` as a string that sorts in event order; null if ``payload`` is null."""
    dtypes = dict(events.dtypes)
    encoders = {"timestamp": utc_text, "bigint": lambda number: lpad(number, 19, "0")}
    key_parts = [
        encoders.get(dtypes[name], lambda value: value.cast("string"))(col(name))
        for name in ordering.order
    ]
    return when(
        payload.isNotNull(),
        concat_ws(
            _FIELD_SEPARATOR, *(coalesce(part, lit("")) for part in key_parts), payload
        ),
    )


def extract_payload(encoded: str, num_sort_columns: int) -> str:
    return encoded.split(_FIELD_SEPARATOR, num_sort_columns)[-1]


def extract_payload_column(encoded: Column, num_sort_columns: int) -> Column:
    return element_at(split(encoded, _FIELD_SEPARATOR, num_sort_columns + 1), -1)


def _aggregate_batches(
    aggregations: Mapping[str, str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group_keys = [name for name in batch.schema.names if name not in aggregations]
        aggregated = (
            pa.Table.from_batches([batch])
            .group_by(group_keys, use_threads=False)
            .aggregate(list(aggregations.items()))
        )
        renamed = aggregated.rename_columns(
            {f"{name}_{agg_func}": name for name, agg_func in aggregations.items()}
        )
        yield from renamed.select(batch.schema.names).to_batches()


def pre_aggregate(df: DataFrame, **aggregations: str) -> DataFrame:
    """Reduce each Arrow batch to the "min" or "max" of the given columns, grouped by the rest, without a shuffle."""
    return df.mapInArrow(partial(_aggregate_batches, aggregations), df.schema)
