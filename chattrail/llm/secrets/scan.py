"""Detect and mask secrets in documents using only row-level built-in functions, with no shuffle.

Texts are scanned in full regardless of length; null and empty texts have no findings and pass through unchanged.
A null path is treated as neutral. Rows are processed independently of their id, so duplicates are preserved.
Other columns do not affect detection, and empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    get,
    inline,
    isnull,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    split,
    struct,
    transform,
    when,
)

from chattrail.functions.logic import with_costly
from chattrail.llm.secrets.features import CANDIDATE_PATTERN, CONTEXT_CHARS
from chattrail.llm.secrets.forest import SecretForest

MASK = "[REDACTED]"
MIN_SCORE = 0.5


def _with_findings(docs: DataFrame, path_column: str | None) -> DataFrame:
    """Wrap each document in a ``row`` struct and split its text into candidate ``findings`` and surrounding ``gaps``."""
    text = col("row.text")
    context_chars = lit(CONTEXT_CHARS)
    path = col("row")[path_column] if path_column else lit(None)

    def build_finding(value: Column, index: Column) -> Column:
        return struct(
            path.cast("string").alias("path"),
            right(
                concat_ws("", get("matches", index - 1), get("gaps", index)),
                context_chars,
            ).alias("before"),
            value.alias("value"),
            left(get("gaps", index + 1), context_chars).alias("after"),
        )

    matches_df = with_costly(
        docs.select(struct("*").alias("row")),
        matches=regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0),
    )
    matches_df = with_costly(
        matches_df, gaps=when(array_size("matches") > 0, split(text, CANDIDATE_PATTERN))
    )
    return matches_df.withColumn("findings", transform("matches", build_finding))


def find_secret_candidates(
    docs: DataFrame, path_column: str | None = None
) -> DataFrame:
    """Return one row per candidate secret with its ``doc_id``. Once labelled, these can be used to train a forest."""
    return _with_findings(docs, path_column).select("row.doc_id", inline("findings"))


def _score_and_mask(
    docs: DataFrame, forest: SecretForest, path_column: str | None, min_score: float
) -> DataFrame:
    """Return each ``row`` with its candidate ``scores`` and ``masked`` text, which is null if no secret is found."""
    scored_df = with_costly(
        _with_findings(docs, path_column), scores=transform("findings", forest.score)
    )

    def mask_segment(value: Column, index: Column) -> Column:
        return concat(
            get("gaps", index),
            when(get("scores", index) >= min_score, MASK).otherwise(value),
        )

    masked_text = concat(
        array_join(transform("matches", mask_segment), ""), element_at("gaps", -1)
    )
    return with_costly(
        scored_df, masked=when(array_max("scores") >= min_score, masked_text)
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_column: str | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id``, ``n_secrets``, the highest secret ``score`` (null if none) and the masked ``text`` per row."""
    secret_scores = F.filter("scores", lambda score: score >= min_score)
    return _score_and_mask(docs, forest, path_column, min_score).select(
        "row.doc_id",
        coalesce(array_size(secret_scores), lit(0)).cast("bigint").alias("n_secrets"),
        array_max(secret_scores).alias("score"),
        coalesce("masked", "row.text").alias("text"),
    )


def redact_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_column: str | None = None,
    length_column: str | None = None,
) -> DataFrame:
    """Mask secrets in ``text``, keeping all rows and columns. If given, ``length_column`` is updated on masked rows."""
    redacted_row = col("row").withField("text", col("masked"))
    if length_column:
        redacted_row = redacted_row.withField(
            length_column, length("masked").cast(docs.schema[length_column].dataType)
        )
    output_row = when(isnull("masked"), col("row")).otherwise(redacted_row)
    return (
        _score_and_mask(docs, forest, path_column, MIN_SCORE)
        .select(output_row.alias("row"))
        .select("row.*")
    )
