"""Decision lists, learned by sequential covering with reduced-error pruning.

Follows Fürnkranz and Widmer, "Incremental reduced error pruning" (1994), with the pruning
metric from Cohen, "Fast effective rule induction" (1995).
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit

from chattrail.functions.logic import all_of, first_match

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: Mapping[str, Column] | Examples) -> Column | np.ndarray:
        return (
            values[self.feature] > self.threshold
            if self.above
            else values[self.feature] <= self.threshold
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def holds(self, values: Mapping[str, Column] | Examples) -> Column | np.ndarray:
        return all_of(condition.holds(values) for condition in self.conditions)

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Rejection rules in evaluation order. Rows that match no rule are accepted."""

    rules: tuple[Rule, ...] = ()

    def reason(self, values: Mapping[str, Column]) -> Column:
        """Build a ``CASE`` expression that returns the text of the first matching rule, or null if none match."""
        if not self.rules:
            return lit(None).cast("string")
        return first_match((rule.holds(values), str(rule)) for rule in self.rules)


def _find_candidate_conditions(
    examples: Examples, is_bad: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[float, float, Condition]]:
    """Yield ``(gain, margin, condition)`` for the split with the highest FOIL gain per feature and direction."""
    total, total_bad = len(rows), is_bad[rows].sum()
    for feature, column in examples.items():
        order = rows[np.argsort(column[rows], kind="stable")]
        values = column[order]
        splits = np.flatnonzero(np.diff(values) > 0)
        if not len(splits):
            continue
        bad_below = np.cumsum(is_bad[order])[splits]
        for above, num_bad, num_covered in (
            (True, total_bad - bad_below, total - splits - 1),
            (False, bad_below, splits + 1),
        ):
            gains = num_bad * np.log2(
                np.maximum(num_bad, 1) / num_covered * total / total_bad
            )
            low, high = values[splits[gains.argmax()] :][:2]
            yield gains.max(), (high - low) / values.std(), Condition(
                feature, above, float(low + high) / 2
            )


def _grow_rule(examples: Examples, is_bad: np.ndarray, rows: np.ndarray) -> Rule:
    """Greedily add conditions until the rule covers no good rows or no gain remains. Break ties by widest margin."""
    conditions = []
    while is_bad[rows].any() and not is_bad[rows].all():
        gain, _, best = max(
            _find_candidate_conditions(examples, is_bad, rows),
            key=lambda candidate: candidate[:2],
            default=(0, 0, None),
        )
        if gain < 1e-9:
            break
        conditions.append(best)
        rows = rows[best.holds(examples)[rows]]
    return Rule(tuple(conditions))


def _prune_rule(
    rule: Rule, examples: Examples, is_bad: np.ndarray, rows: np.ndarray
) -> Rule:
    """Return the shortest prefix of the rule that scores best on the held-out ``rows``."""

    def score_prefix(prefix: Rule) -> float:
        covered_labels = is_bad[rows[prefix.holds(examples)[rows]]]
        return (2 * covered_labels.sum() - len(covered_labels)) / (
            len(covered_labels) + 2
        )

    return max(
        (Rule(rule.conditions[: end + 1]) for end in range(len(rule.conditions))),
        key=score_prefix,
    )


def learn_decision_list(
    examples: Examples,
    is_bad: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 3,
    max_attempts: int = 3,
) -> DecisionList:
    """Learn rules sequentially, each from the examples that earlier rules do not cover.

    Each rule is grown on two thirds of those examples and pruned on the rest. It must cover ``min_support``
    bad examples and reach ``min_precision`` both on the pruning set and overall. Training stops after
    ``max_attempts`` consecutive random splits fail to produce such a rule.
    """
    rng = np.random.default_rng(0)
    rules = []
    remaining = np.arange(len(is_bad))
    failures = 0
    while failures < max_attempts and is_bad[remaining].sum() >= min_support:
        shuffled = rng.permutation(remaining)
        pruning_rows = shuffled[np.argsort(is_bad[shuffled], kind="stable")][::3]
        rule = _grow_rule(examples, is_bad, np.setdiff1d(remaining, pruning_rows))
        failures = failures + 1
        if not rule.conditions:
            continue
        rule = _prune_rule(rule, examples, is_bad, pruning_rows)
        is_covered = rule.holds(examples)
        holdout_labels = is_bad[pruning_rows[is_covered[pruning_rows]]]
        covered_labels = is_bad[remaining[is_covered[remaining]]]
        if (
            len(holdout_labels)
            and covered_labels.sum() >= min_support
            and min(holdout_labels.mean(), covered_labels.mean()) >= min_precision
        ):
            rules.append(rule)
            remaining = remaining[~is_covered[remaining]]
            failures = 0
    return DecisionList(tuple(rules))
