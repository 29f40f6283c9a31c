"""Strict JSON parsing for input that may be truncated, have trailing content or not be JSON.

Spark's parsers ignore content after the first value. Where that matters, the text is wrapped with
its own hash as a sentinel, which is parsed back correctly only if there is no trailing content.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    lit,
    octet_length,
    regexp_replace,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from chattrail.functions.logic import let

_CORRUPT_RECORD_COLUMN = "_broken"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
# Matches the next string literal, if it is well formed, and captures the text before it.
_NEXT_STRING_PATTERN = (
    r'\G([^"]*+)"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
)
# Input up to this size cannot exceed the Spark parser's field name or string length limits.
_MAX_DIRECT_PARSE_BYTES = 50_000


def parse_json_fields(text: Column, schema: str) -> Column:
    """Parse the ``schema`` fields of the leading JSON object. Check the result with ``is_valid_object`` before use."""
    return from_json(
        text, f"{schema}, {_CORRUPT_RECORD_COLUMN} string", _STRICT_JSON_OPTIONS
    )


def is_valid_object(parsed: Column) -> Column:
    """Check whether ``parse_json_fields`` parsed a complete object. Truncated input can yield partial results."""
    return parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()


def parse_strict_object(text: Column, schema: str) -> Column:
    """Parse the ``schema`` fields if the text is exactly one JSON object; otherwise return null."""
    wrapped = concat(lit('{"body":'), text, lit(',"seal":'), xxhash64(text), lit("}"))
    return let(
        parse_json_fields(wrapped, f"body struct<{schema}>, seal bigint"),
        lambda parsed: when(
            is_valid_object(parsed) & (parsed["seal"] == xxhash64(text)), parsed["body"]
        ),
    )


def is_json(text: Column) -> Column:
    """Check for exactly one JSON value. Strings in large inputs are emptied first to avoid Spark's parser limits."""
    sanitised = when(octet_length(text) <= _MAX_DIRECT_PARSE_BYTES, text).otherwise(
        regexp_replace(text, _NEXT_STRING_PATTERN, '$1""')
    )
    return JsonDocument(sanitised, JsonDocument.parse(sanitised)).is_valid()


class JsonDocument:
    """Typed accessors for a string column expected to contain exactly one JSON value."""

    def __init__(self, text: Column, parsed: Column) -> None:
        """``parsed`` is a column that holds ``JsonDocument.parse(text)``."""
        self._text = text
        self._parsed = parsed

    @staticmethod
    def parse(text: Column) -> Column:
        return try_parse_json(
            concat(lit("["), text, lit(","), xxhash64(text), lit("]"))
        )

    def is_valid(self) -> Column:
        return try_variant_get(self._parsed, "$[1]", "bigint").eqNullSafe(
            xxhash64(self._text)
        )

    def is_object(self) -> Column:
        return self._text.rlike(r"\A\s*\{") & self.is_valid()

    def type_of(self, path: str = "") -> Column:
        """Return the SQL type at a dotted path, such as BIGINT, STRING or OBJECT<...>, or null if it is missing."""
        return schema_of_variant(self._member(path, "variant"))

    def text_of(self, path: str) -> Column:
        """Return the value at ``path`` as an unescaped string, or null if it is missing or null."""
        return self._member(path, "string")

    def _member(self, path: str, target_type: str) -> Column:
        return try_variant_get(
            self._parsed, f"$[0].{path}" if path else "$[0]", target_type
        )
