"""Predict, at the user's first message, whether a conversation will be abandoned."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    concat_ws,
    explode,
    floor,
    lit,
    log2,
    pmod,
    sort_array,
    when,
)

from chattrail.analytics.cases import case_outcomes
from chattrail.functions.text import mask_numbers, normalise_input
from chattrail.operators.ordered import running_count
from chattrail.plans.blocks import CASE_ORDER, build_case_timeline
from chattrail.plans.events import is_timed, is_user_message
from chattrail.workspace import stored

# Number of feature hashing buckets, which also bounds the set of signals collected per case.
_NUM_FEATURES = 2**14
# Regularization strength, expressed as the number of cases needed to move a signal's weight away from zero.
_PRIOR_CASES = 10


def signals() -> Column:
    """Return an event's non-null signals as an array of hashed feature indices."""
    normalized_value = mask_numbers(normalise_input(col("var_valor")), "#")
    signal_cols = {
        "form": col("rule_no"),
        "block": col("nav_bloque"),
        "segment": col("ctx_valor"),
        "status": col("int_status"),
        "slowness": floor(log2("int_duracion_ms")),
        "variable": when(
            col("var_es_contexto"), concat_ws("=", "var_nombre", normalized_value)
        ),
        "said": when(is_user_message(), normalized_value),
    }
    feature_indices = (
        when(signal.isNotNull(), pmod(F.hash(lit(name), signal), lit(_NUM_FEATURES)))
        for name, signal in signal_cols.items()
    )
    return array_compact(array(*feature_indices))


def build_decision_points(events: DataFrame) -> DataFrame:
    """Return each case's first user message time, its ``signals`` up to that message and its ``unfinished`` label."""
    is_timed_message = is_timed() & is_user_message()
    timeline_df = build_case_timeline(
        events, "rule_no", is_timed_message.alias("speaks"), signals().alias("signals")
    )
    running_counts_df = CASE_ORDER.scan(
        timeline_df.where(is_timed()), messages=running_count(col("speaks"))
    )
    decision_points_df = (
        running_counts_df.where(col("messages") == col("speaks").cast("int"))
        .withColumn("signal", explode("signals"))
        .groupBy("case_id")
        .agg(
            F.max(when(col("speaks"), col("ts_utc"))).alias("decided_at"),
            sort_array(collect_set("signal")).alias("signals"),
        )
        .where("decided_at IS NOT NULL")
    )
    return stored(
        decision_points_df.join(
            case_outcomes(timeline_df).selectExpr(
                "case_id", "NOT completed AS unfinished"
            ),
            "case_id",
        )
    )


def _encode_signals(decision_points: DataFrame) -> DataFrame:
    """Cast the signal indices to string tokens so that ``CountVectorizer`` treats each as a separate feature."""
    return decision_points.withColumn("numbers", col("signals").cast("array<string>"))


def train(decision_points: DataFrame, path: str) -> PipelineModel:
    """Fit a logistic regression on past decision points, save it to a new ``path`` and return the reloaded model."""
    training_df = decision_points.groupBy(
        "signals", col("unfinished").cast("double").alias("label")
    ).count()
    # Add one dummy row per class, with a signal no event can have, so fitting works on empty or single-class data.
    dummy_df = decision_points.sparkSession.range(2, numPartitions=1).select(
        array(lit(_NUM_FEATURES)), col("id").cast("double"), lit(1)
    )
    stages = [
        CountVectorizer(inputCol="numbers", outputCol="features"),
        LogisticRegression(
            weightCol="count",
            regParam=_PRIOR_CASES / (decision_points.count() + 2),
            standardization=False,
            tol=1e-4,
        ),
    ]
    Pipeline(stages=stages).fit(
        _encode_signals(stored(training_df.union(dummy_df)))
    ).save(path)
    return PipelineModel.load(path)


def with_risk(model: PipelineModel, decision_points: DataFrame) -> DataFrame:
    """Replace the ``signals`` of each decision point with ``risk``, its predicted probability of abandonment."""
    risk = vector_to_array("probability")[1].alias("risk")
    return model.transform(_encode_signals(decision_points)).select(
        *decision_points.drop("signals").columns, risk
    )
