"""Escape data-derived file names for storage and unescape them on read."""

from functools import reduce
from urllib.parse import urlsplit

from pyspark.sql import Column
from pyspark.sql.functions import (
    instr,
    lit,
    regexp_replace,
    replace,
    substr,
    url_decode,
    when,
)

# Spark skips names that start with a dot or an underscore, Hadoop rejects colons, and ".." or a
# leading slash would allow path traversal. Each character maps to a regex for its unsafe positions.
_UNSAFE_CHAR_PATTERNS = {
    "%": "%",
    ":": ":",
    ".": r"(?<![^/])\.",
    "_": "(?<![^/])_",
    "/": "(?<![^/])/",
}


def _percent_encode(char: str) -> str:
    return f"%{ord(char):02X}"


def escape_path(path: Column) -> Column:
    """Percent-encode the unsafe characters in a relative path."""
    return reduce(
        lambda acc, char: regexp_replace(
            acc, _UNSAFE_CHAR_PATTERNS[char], _percent_encode(char)
        ),
        _UNSAFE_CHAR_PATTERNS,
        path,
    )


def relative_path(file_uri: Column, folder_uri: str) -> Column:
    """Return a file's path relative to a folder, reversing the encoding applied by ``escape_path``."""
    folder = urlsplit(folder_uri)
    prefix = f"{folder.netloc}{folder.path.rstrip('/')}/"
    encoded = substr(file_uri, instr(file_uri, prefix) + len(prefix))
    path = url_decode(replace(encoded, lit("+"), lit(_percent_encode("+"))))
    for char in reversed(_UNSAFE_CHAR_PATTERNS):
        path = replace(path, lit(_percent_encode(char)), lit(char))
    return when(encoded.contains("%"), path).otherwise(encoded)
