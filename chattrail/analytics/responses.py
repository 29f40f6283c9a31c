"""Profile integration response fields to reveal schema drift and unchecked error indicators."""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, inline
from pyspark.sql.types import ArrayType, StringType, StructType

from chattrail.functions.json_values import JsonDocument
from chattrail.functions.logic import with_costly
from chattrail.session import configure

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_FIELD_COLUMNS = ("field_path", "json_type")


def _iter_json_fields(response: str) -> Iterator[tuple[str, str]]:
    stack = [("", json.loads(response, parse_int=float))]
    while stack:
        prefix, members = stack.pop()
        for key, value in members.items():
            yield (prefix + key).encode(errors="replace").decode(), _JSON_TYPES[
                type(value)
            ]
            if isinstance(value, dict):
                stack.append((f"{prefix}{key}.", value))


@arrow_udf(
    ArrayType(
        StructType()
        .add(_FIELD_COLUMNS[0], StringType())
        .add(_FIELD_COLUMNS[1], StringType())
    )
)
def _list_fields(responses: pa.Array) -> pa.Array:
    field_type = pa.struct([(name, pa.string()) for name in _FIELD_COLUMNS])
    return pa.array(
        [
            sorted(set(_iter_json_fields(response)))
            for response in responses.to_pylist()
        ],
        pa.list_(field_type),
    )


def profile_response_fields(events: DataFrame) -> DataFrame:
    """Return the call count and first and last day seen for each integration, field path and JSON type.

    Responses have few distinct schemas, so they are grouped by schema first and only one example of
    each is traversed.
    """
    configure(events.sparkSession)
    response = col("int_response_raw")
    body = JsonDocument(response, col("body"))
    response_schemas = (
        with_costly(events, body=JsonDocument.parse(response))
        .where(body.is_object())
        .groupBy("int_nombre", body.type_of())
        .agg(
            count("*").alias("calls"),
            F.min("dia_real").alias("first_day"),
            F.max("dia_real").alias("last_day"),
            F.min(response).alias("example"),
        )
    )
    return (
        response_schemas.select("*", inline(_list_fields("example")))
        .groupBy("int_nombre", *_FIELD_COLUMNS)
        .agg(
            F.sum("calls").alias("calls"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
    )
