"""Per-text counts and the derived ratio features used by quality rules."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, greatest, lit

from chattrail.llm.common.arrays import (
    extend_hashes,
    count_per_list,
    window_coverage_mask,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from chattrail.llm.common.texts import Texts, WordSpans

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
SHORT_WORD_BYTES = 3

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_short_words",
    "n_capitals",
    "n_digits",
)

# Maps each feature to its (numerator, denominator) counts. A denominator of None means the raw count.
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "mean_word_length": ("word_chars", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
    "words": ("n_words", None),
}


def _mark_duplicates(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of the duplicate hashes within each list: all but one occurrence, and all occurrences."""
    keys = extend_hashes(parent_indices(offsets), hashes)
    order = np.argsort(keys)
    equals_previous = ~run_start_mask(keys[order])
    is_redundant, is_repeated = np.empty((2, len(keys)), bool)
    is_redundant[order], is_repeated[order] = (
        equals_previous,
        equals_previous | np.roll(equals_previous, -1),
    )
    return is_redundant, is_repeated


def _count_repeated_words(words: WordSpans) -> np.ndarray:
    hashes, offsets = words.shingles(REPEAT_WINDOW)
    is_repeat_start = np.zeros(len(words.starts), bool)
    is_repeat_start[concat_ranges(words.offsets[:-1], np.diff(offsets))] = (
        _mark_duplicates(hashes, offsets)[1]
    )
    return count_per_list(
        window_coverage_mask(is_repeat_start, REPEAT_WINDOW), words.offsets
    )


def _count(texts: Texts) -> dict[str, np.ndarray]:
    words = texts.words()
    starts, ends, _ = texts.runs(~texts.among(b"\n"))
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    line_hashes = texts.hashes(starts[has_word], ends[has_word])
    line_offsets = starts[has_word].searchsorted(texts.offsets)
    is_char_start = texts.data & 0b11000000 != 0b10000000
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": count_per_list(is_char_start & texts.in_word(), texts.offsets),
        "n_symbols": count_per_list(texts.among(SYMBOLS), texts.offsets),
        "n_dup_lines": count_per_list(
            _mark_duplicates(line_hashes, line_offsets)[0], line_offsets
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": np.diff(line_offsets),
        "n_short_words": count_per_list(
            words.ends - words.starts <= SHORT_WORD_BYTES, words.offsets
        ),
        "n_capitals": count_per_list(texts.in_range("A", "Z"), texts.offsets),
        "n_digits": count_per_list(texts.in_range("0", "9"), texts.offsets),
    }


def compute_text_counts(text: Column) -> Column:
    """Return a struct of all ``COUNT_COLUMNS`` computed over the full text. All counts are 0 for null text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Lines are split on line
    feeds and counted only if they contain a word; ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by an n-gram of ``REPEAT_WINDOW`` words that repeats in the text.
    """

    def count_batch(column: pa.Array) -> pa.Array:
        chunk_counts = [_count(chunk) for chunk in Texts.of(column).parts()]
        return pa.StructArray.from_arrays(
            [
                np.concatenate([counts[name] for counts in chunk_counts])
                for name in COUNT_COLUMNS
            ],
            COUNT_COLUMNS,
        )

    return arrow_udf(
        count_batch, ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    )(text)


def features(counts: Column) -> dict[str, Column]:
    return {
        name: counts[numerator]
        / (greatest(counts[denominator], lit(1)) if denominator else 1)
        for name, (numerator, denominator) in FEATURES.items()
    }
