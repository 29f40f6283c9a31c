"""Multinomial logistic regression on the words and word pairs of a paragraph.

MLlib fits it, with an L1 penalty that leaves most weights zero. Applying it is a join of n-grams with the
table of weights and a sum, all in built-in functions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_intersect,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    element_at,
    exp,
    explode,
    get,
    lit,
    lower,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    stack,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from chattrail.llm.common.frames import (
    bounded_sample,
    nested_literal,
    create_literal_df,
)
from chattrail.llm.licenses.catalog import (
    LICENSE_FAMILIES,
    UNKNOWN_LICENSE,
    LicenseFamily,
)
from chattrail.workspace import stored

# An n-gram of nothing but these would bring nearly every paragraph into the sums.
_STOP_WORDS = tuple(
    "a an and are as at be by for from he in is it of on or she that the this to was with".split()
)
_HELD_OUT_ONE_IN = 4
_TEMPERATURES = np.geomspace(0.25, 4, 33)


def ngrams(paragraphs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row of ``keys`` and ``ngram`` for each word and each pair of words in ``text``, spelled uniformly."""
    plain = F.replace(lower("text"), lit("licence"), lit("license"))
    split = paragraphs.select(
        *keys, regexp_extract_all(plain, lit(r"[a-z0-9\p{L}]+"), 0).alias("words")
    )
    word = col("word")
    following = get("words", col("place") + 1)
    is_telling = ~word.isin(*_STOP_WORDS)
    pair = when(
        is_telling | ~following.isin(*_STOP_WORDS), concat(word, lit(" "), following)
    )
    return (
        split.select("*", posexplode_outer("words").alias("place", "word"))
        .select(*keys, stack(lit(2), when(is_telling, word), pair).alias("ngram"))
        .dropna(subset="ngram")
    )


@dataclass(frozen=True)
class LicenseClassifier:
    """``weights`` has a number per class for each n-gram that matters, and ``templates`` the n-grams of each."""

    classes: tuple[str, ...]
    intercepts: tuple[float, ...]
    weights: Mapping[str, Sequence[float]]
    templates: Mapping[str, Sequence[Sequence[str]]]
    temperature: float = 1.0
    min_probability: float = 0.5

    @classmethod
    def train(
        cls,
        paragraphs: DataFrame,
        families: Mapping[str, LicenseFamily] = LICENSE_FAMILIES,
        max_examples: int = 50_000,
        max_ngrams: int = 20_000,
        false_alarm_rate: float = 0.01,
    ) -> "LicenseClassifier":
        """Fit on at most ``max_examples`` rows of ``family`` and ``text``; rows with a null are left out.

        A quarter of them is held out to calibrate: the temperature makes the probabilities true to it, and
        ``min_probability`` lets no more than ``false_alarm_rate`` of its unknown paragraphs pass for a family.
        """
        sample = bounded_sample(
            paragraphs.select("family", "text").dropna().distinct(), max_examples
        )
        sample = stored(sample.withColumn("example", xxhash64("text", "family")))
        is_held_out = pmod("example", lit(_HELD_OUT_ONE_IN)) == 0
        keys = ["example", "family"]
        training = (
            ngrams(sample.where(~is_held_out), keys)
            .groupBy(*keys)
            .agg(collect_set("ngram").alias("ngrams"))
        )
        training = stored(bounded_sample(training, max_examples))
        classes = sorted(training.agg(collect_set("family")).first()[0])
        if UNKNOWN_LICENSE not in classes or len(classes) < 2:
            raise ValueError(
                f"training needs paragraphs of some family and paragraphs labelled {UNKNOWN_LICENSE!r}"
            )
        counts = (
            training.select(explode("ngrams").alias("ngram"))
            .groupBy("ngram")
            .count()
            .where("count > 2")
        )
        vocabulary = [
            row.ngram for row in counts.orderBy(desc("count"), "ngram").take(max_ngrams)
        ]
        vectors = CountVectorizerModel.from_vocabulary(
            vocabulary, "ngrams", "features"
        ).transform(training)
        labelled = vectors.withColumn(
            "label", array_position(lit(classes), col("family")) - 1.0
        )
        model = LogisticRegression(
            family="multinomial",
            regParam=2e-4,
            elasticNetParam=0.5,
            standardization=False,
            maxIter=40,
        ).fit(labelled)
        columns = model.coefficientMatrix.toArray().T.round(4)
        weights = {
            ngram: column.tolist()
            for ngram, column in zip(vocabulary, columns)
            if column.any()
        }

        texts = [
            (name, text)
            for name, family in families.items()
            for text in (*family.names, *family.passages)
        ]
        wording = create_literal_df(
            paragraphs.sparkSession, texts, "family string, text string"
        )
        templates = {name: [] for name in families}
        listed = ngrams(
            wording.withColumn("template", col("text")), ["family", "template"]
        )
        for name, _, found in sorted(
            listed.groupBy("family", "template").agg(collect_set("ngram")).collect()
        ):
            templates[name].append(sorted(found))
        fitted = cls(
            tuple(classes),
            tuple(model.interceptVector.toArray().round(4).tolist()),
            weights,
            templates,
        )
        return fitted._calibrated(sample.where(is_held_out), false_alarm_rate)

    def _calibrated(
        self, held_out: DataFrame, false_alarm_rate: float
    ) -> "LicenseClassifier":
        rows = self._logits(
            held_out.where(col("family").isin(*self.classes)), ["example", "family"]
        ).collect()
        if not rows:
            return self
        logits = np.array([row.logits for row in rows])
        truth = np.array([self.classes.index(row.family) for row in rows])

        def log_probabilities(temperature: float) -> np.ndarray:
            return logits / temperature - np.logaddexp.reduce(
                logits / temperature, axis=1, keepdims=True
            )

        temperature = max(
            _TEMPERATURES,
            key=lambda t: log_probabilities(t)[np.arange(len(rows)), truth].sum(),
        )
        unknown = self.classes.index(UNKNOWN_LICENSE)
        alarms = np.exp(
            np.delete(log_probabilities(temperature), unknown, axis=1).max(axis=1)
        )[truth == unknown]
        bar = (
            np.quantile(alarms, 1 - false_alarm_rate, method="higher")
            if len(alarms)
            else 0
        )
        return replace(
            self, temperature=float(temperature), min_probability=max(float(bar), 0.5)
        )

    def _logits(self, paragraphs: DataFrame, keys: Sequence[str]) -> DataFrame:
        """The ``logits`` and the known ``ngrams`` of each paragraph that has any."""
        in_templates = {
            ngram
            for family in self.templates.values()
            for template in family
            for ngram in template
        }
        known = (
            (ngram, self.weights.get(ngram))
            for ngram in sorted(in_templates | set(self.weights))
        )
        # The vocabulary was bounded in training.
        table = broadcast(
            create_literal_df(
                paragraphs.sparkSession, known, "ngram string, weights array<double>"
            )
        )
        present = (
            ngrams(paragraphs, keys)
            .join(table, "ngram", "left_semi")
            .distinct()
            .join(table, "ngram")
        )
        found = present.groupBy(*keys).agg(
            sort_array(collect_list(struct("ngram", "weights"))).alias("found")
        )
        logits = aggregate(
            array_compact("found.weights"),
            nested_literal(self.intercepts, "array<double>"),
            lambda sums, weights: zip_with(
                sums, weights, lambda total, weight: total + weight
            ),
        )
        return found.select(
            *keys, logits.alias("logits"), col("found.ngram").alias("ngrams")
        )

    def classify(
        self, paragraphs: DataFrame, keys: Sequence[str], min_similarity: float = 0.8
    ) -> DataFrame:
        """For paragraphs of ``keys`` and ``text``: ``predicted`` class, ``probability``, ``similarity`` and ``family``.

        The similarity is the greatest share of the n-grams of one of the predicted family's templates that
        the paragraph holds. The family is ``UNKNOWN`` unless both numbers are high enough. A paragraph with
        no known n-gram at all is unknown too, and gives no row.
        """
        top = array_max("logits")
        scaled = transform(
            "logits", lambda logit: exp((logit - top) / self.temperature)
        )
        predicted = element_at(
            lit(list(self.classes)), array_position("logits", top).cast("int")
        )

        def share_held(template: Column) -> Column:
            return size(array_intersect(template, "ngrams")) / size(template)

        templates = try_element_at(
            nested_literal(self.templates, "map<string, array<array<string>>>"),
            predicted,
        )
        scored = self._logits(paragraphs, keys).select(
            *keys,
            predicted.alias("predicted"),
            (1 / aggregate(scaled, lit(0.0), lambda total, term: total + term)).alias(
                "probability"
            ),
            coalesce(array_max(transform(templates, share_held)), lit(0.0)).alias(
                "similarity"
            ),
        )
        is_sure = (col("probability") > self.min_probability) & (
            col("similarity") >= min_similarity
        )
        return scored.withColumn(
            "family", when(is_sure, col("predicted")).otherwise(UNKNOWN_LICENSE)
        )
