"""One-line tooltips for request and response payloads.

Tooltips preserve the original key order at every nesting level. Spark's VARIANT type sorts keys,
so payloads that look like JSON objects, and only those, are parsed in a Python UDF.
"""

import json
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    regexp_replace,
    replace,
    when,
)
from pyspark.sql.types import StringType

from chattrail.functions.text import replace_line_breaks
from chattrail.vocabulary import TOOLTIP_SEPARATOR

_QUOTED_COMMAS = ('","', '", "', "','")


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _format_member(key: str, value: object) -> list[str]:
    if not isinstance(value, dict):
        return [f"{key}: {value}"]
    return [
        f"{key}:",
        *(f"   - {name}: {nested_value}" for name, nested_value in value.items()),
    ]


def _flatten_payload(payload: str) -> bytes | None:
    try:
        members = json.loads(payload, parse_constant=_reject_constant).items()
    except (ValueError, RecursionError):
        return None
    items = (item for member in members for item in _format_member(*member))
    # An escaped lone surrogate is valid JSON but cannot be encoded as UTF-8.
    return TOOLTIP_SEPARATOR.join(items).encode(errors="replace")


@arrow_udf(StringType())
def _flatten_batch(payloads: pa.Array) -> pa.Array:
    encoded = payloads.dictionary_encode()
    return pa.array(
        list(map(_flatten_payload, encoded.dictionary.to_pylist())), pa.string()
    ).take(encoded.indices)


def _replace_quoted_comma(text: Column, quoted_comma: str) -> Column:
    return replace(
        text,
        lit(quoted_comma),
        lit(quoted_comma[0] + TOOLTIP_SEPARATOR + quoted_comma[-1]),
    )


def tooltip(payload: Column) -> Column:
    """Format a JSON object as ``key: value`` items; in other text, replace commas between quotes with the separator."""
    as_object = _flatten_batch(when(payload.rlike(r"\A\s*\{"), payload))
    as_text = reduce(
        _replace_quoted_comma, _QUOTED_COMMAS, regexp_replace(payload, r"\A\{|\}\z", "")
    )
    return replace_line_breaks(coalesce(as_object, as_text))
