"""Predict the destination block for a free-text request typed at a menu."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, isnotnull, isnull, struct, when

from chattrail import vocabulary as words
from chattrail.functions.text import normalise_and_strip_accents
from chattrail.models.text_features import tokenize_text
from chattrail.operators.ordered import following, latest
from chattrail.plans.blocks import CASE_ORDER, get_named_block, build_case_timeline
from chattrail.plans.events import is_timed, is_type
from chattrail.schemas import LINE_KEY
from chattrail.workspace import stored, materialize_and_count

_NUM_FEATURES = 2**12


def routed_requests(events: DataFrame, menu_block: str) -> DataFrame:
    """Return each ``input_text`` typed in ``menu_block`` whose next navigation event names an ``actual_block``."""
    is_user_input = (
        is_timed() & (col("var_emisor") == words.USER) & (col("var_valor") != "")
    )
    timeline_df = build_case_timeline(
        events.where(is_user_input | is_type(words.NAVIGATION)),
        col("var_valor").alias("input_text"),
        get_named_block().alias("named"),
    )
    block_context_df = CASE_ORDER.scan(
        timeline_df,
        block=latest(col("named")),
        move=following(when(isnull("input_text"), struct("named"))),
    )
    requests_df = block_context_df.where(
        isnotnull("input_text") & (col("block") == menu_block) & isnotnull("move.named")
    )
    return stored(
        requests_df.select(
            *LINE_KEY, "ts_utc", "input_text", col("move.named").alias("actual_block")
        )
    )


def train(requests: DataFrame, path: str) -> PipelineModel | None:
    """Fit a multinomial logistic regression and save it to a new ``path``. Return None if ``requests`` is empty."""
    request_counts_df = requests.groupBy(
        normalise_and_strip_accents(col("input_text")).alias("text"), "actual_block"
    ).count()
    training_df, num_examples = materialize_and_count(
        request_counts_df.withColumn("tokens", tokenize_text(col("text")))
    )
    if not num_examples:
        return None
    label_indexer = StringIndexer(inputCol="actual_block", outputCol="label").fit(
        training_df
    )
    stages = [
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        LogisticRegression(
            family="multinomial",
            weightCol="count",
            regParam=1 / num_examples,
            standardization=False,
            tol=1e-3,
        ),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_block",
            labels=label_indexer.labels,
        ),
    ]
    Pipeline(stages=stages).fit(label_indexer.transform(training_df)).save(path)
    return PipelineModel.load(path)


def route(model: PipelineModel | None, texts: DataFrame) -> DataFrame:
    """Add ``predicted_block`` and ``confidence`` for each ``input_text``. Both are null if ``model`` is None."""
    if model is None:
        return texts.selectExpr(
            "*", "string(NULL) AS predicted_block", "double(NULL) AS confidence"
        )
    predictions_df = model.transform(
        texts.withColumn("tokens", tokenize_text(col("input_text")))
    )
    return predictions_df.select(
        *texts.columns,
        "predicted_block",
        array_max(vector_to_array("probability")).alias("confidence")
    )
