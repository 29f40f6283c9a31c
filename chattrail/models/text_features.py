"""Feature extraction for short user-typed texts."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, split

from chattrail.functions.text import character_ngrams, normalise_and_strip_accents


def extract_char_trigrams(text: Column) -> Column:
    """Return the character trigrams of the space-padded text. These are robust to typos, which change only a few."""
    return character_ngrams(concat(lit(" "), text, lit(" ")), 3)


def tokenize_text(text: Column) -> Column:
    """Tokenize text into words and character trigrams after normalizing case and stripping accents."""
    return concat(
        split(normalise_and_strip_accents(text), " "),
        extract_char_trigrams(normalise_and_strip_accents(text)),
    )
