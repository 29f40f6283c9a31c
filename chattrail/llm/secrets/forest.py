"""Random forest classifier for secret findings, trained with MLlib and evaluated as native column expressions."""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from chattrail.functions.logic import let
from chattrail.llm.common.frames import bounded_sample
from chattrail.llm.secrets.features import FINDING_COLUMNS, features
from chattrail.workspace import stored

_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


class Split(NamedTuple):
    """An internal decision tree node. Leaves are class labels: 1 for a secret, 0 otherwise."""

    feature: str
    threshold: float
    up_to: "Split | int"
    above: "Split | int"


def _parse_tree(lines: Iterator[str], feature_names: Sequence[str]) -> Split | int:
    """Parse a decision tree from the lines of its MLlib debug string."""
    line = next(lines).strip()
    if not (split_match := _SPLIT_PATTERN.fullmatch(line)):
        return int(float(line.removeprefix("Predict: ")))
    left = _parse_tree(lines, feature_names)
    _ = next(lines)
    right = _parse_tree(lines, feature_names)
    return Split(feature_names[int(split_match[1])], float(split_match[2]), left, right)


def _predict_tree(
    tree: Split | int, feature_values: Mapping[str, Column]
) -> Column | int:
    if not isinstance(tree, Split):
        return tree
    left, right = (
        _predict_tree(branch, feature_values) for branch in (tree.up_to, tree.above)
    )
    return when(feature_values[tree.feature] <= tree.threshold, left).otherwise(right)


@dataclass(frozen=True)
class SecretForest:
    trees: tuple[Split | int, ...]

    @classmethod
    def train(
        cls,
        findings: DataFrame,
        max_examples: int = 100_000,
        num_trees: int = 21,
        max_depth: int = 9,
    ) -> "SecretForest":
        """Fit on at most ``max_examples`` findings labelled by ``is_secret``, ignoring null labels.

        Without labelled data no finding can be ruled out, so the forest classifies all of them as secrets.
        """
        feature_cols = features(struct(*FINDING_COLUMNS))
        labelled_df = findings.select(
            *FINDING_COLUMNS, col("is_secret").cast("double").alias("label")
        ).dropna(subset="label")
        training_df = stored(
            bounded_sample(labelled_df, max_examples)
            .withColumns(feature_cols)
            .drop(*FINDING_COLUMNS)
        )
        if training_df.isEmpty():
            return cls((1,))
        assembled_df = VectorAssembler(
            inputCols=list(feature_cols), outputCol="features"
        ).transform(training_df)
        model = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=2, seed=0
        ).fit(assembled_df)
        tree_dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in model.trees)
        return cls(
            tuple(_parse_tree(lines, list(feature_cols)) for lines in tree_dumps)
        )

    def score(self, finding: Column) -> Column:
        """Return the fraction of trees that classify the finding as a secret."""
        feature_cols = features(finding)

        def average_votes(row: Column) -> Column:
            feature_values = {name: row[name] for name in feature_cols}
            return sum(
                (_predict_tree(tree, feature_values) for tree in self.trees), lit(0)
            ) / len(self.trees)

        return let(
            struct(*(feature.alias(name) for name, feature in feature_cols.items())),
            average_votes,
        )
