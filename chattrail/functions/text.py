"""Substring extraction and normalisation for free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    instr,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    split_part,
    substr,
    substring_index,
    translate,
    trim,
    unhex,
    when,
)

_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_NUMBER_PATTERN = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def strip(text: Column) -> Column:
    """Remove all leading and trailing whitespace, unlike ``trim``, which removes only spaces."""
    return btrim(text, lit(_WHITE_SPACE))


def replace_line_breaks(text: Column) -> Column:
    """Replace each carriage return and each line feed with a space."""
    return replace(replace(text, lit("\r"), lit(" ")), lit("\n"), lit(" "))


def equals_any_ignore_case(text: Column, *words: str) -> Column:
    """Check whether the text equals any of ``words``, ignoring case. The words are not regex-escaped."""
    return text.rlike(rf"(?i)\A(?:{'|'.join(words)})\z")


def extract_first_group(text: Column, pattern: str) -> Column:
    """Extract the first match's first capture group, trimmed of spaces, or an empty string if nothing matches."""
    return trim(regexp_extract(text, pattern, 1))


def rest_of_last_line(text: Column, marker: str) -> Column:
    """Extract the substring after ``marker`` if it extends to the end of the text without a line break."""
    return extract_first_group(text, rf"\Q{marker}\E\s*(.+)$")


def substring_after_last(text: Column, marker: str) -> Column:
    """Return the stripped text after the last ``marker``, or all of it if the marker is absent."""
    return strip(substring_index(text, marker, -1))


def extract_first_section(text: Column, start: str, end: str) -> Column:
    """Return the stripped text after the first ``start``, up to the next ``start`` or ``end``."""
    return strip(substring_index(split_part(text, lit(start), lit(2)), end, 1))


def between(text: Column, start: str, end: str | None) -> Column:
    """Return the stripped text between the first ``start``, which must be present, and the first ``end``.

    The result extends to the end of the text if there is no ``end``, and is empty if ``end`` comes first.
    """
    prefix = substring_index(text, end, 1) if end else text
    return strip(substr(prefix, instr(text, start) + len(start)))


def is_number(text: Column) -> Column:
    return text.rlike(_NUMBER_PATTERN)


def truncate_to_integer(text: Column) -> Column:
    """Truncate a numeric string towards zero to an integer of up to 38 digits."""
    value = text.try_cast("double")
    integer_part = regexp_replace(text, r"\A\s*([+-]?)(\d*)\.\d*\s*\z", "$10$2")
    is_scientific = text.rlike("[eE]")
    return when(is_scientific, (value - value % 1).try_cast("decimal(38,0)")).otherwise(
        integer_part.try_cast("decimal(38,0)")
    )


def normalise_input(text: Column) -> Column:
    """Lowercase and trim user input and collapse spaces and tabs, preserving accents and emoji."""
    return trim(regexp_replace(lower(text), r"[ \t]+", " "))


def mask_numbers(text: Column, mask: str) -> Column:
    """Collapse whitespace and replace each token that contains a digit with ``mask``."""
    normalised = trim(regexp_replace(text, r"[ \t\r\n]+", " "))
    return regexp_replace(normalised, r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", mask)


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 hash, used as a fixed-size key to compare and shuffle text of any length."""
    return unhex(sha2(text, 256))


def character_ngrams(text: Column, length: int) -> Column:
    """Extract all character n-grams of size ``length`` in a single pass."""
    return regexp_extract_all(text, lit(f"(?s)(?=(.{{{length}}}))."), 1)


def normalise_and_strip_accents(text: Column) -> Column:
    """Apply ``normalise_input`` and strip accents, handling both precomposed characters and combining marks."""
    return regexp_replace(
        translate(normalise_input(text), "áéíóúüñ", "aeiouun"), r"\p{M}", ""
    )
