"""Ordered substring rules as column expressions."""

from collections.abc import Sequence

from pyspark.sql import Column

from chattrail.functions.logic import all_of, any_of, first_match
from chattrail.vocabulary import Rule


def _matches(text: Column, rule: Rule) -> Column:
    return all_of(text.contains(needle) for needle in rule.needles)


def first_matching_rule(text: Column, rules: Sequence[Rule]) -> Column:
    """Return the number of the first matching rule, or null if none matches."""
    return first_match((_matches(text, rule), rule.number) for rule in rules)


def event_type(rule_number: Column, rules: Sequence[Rule]) -> Column:
    """Map a rule number to its event type."""
    numbers_by_type: dict[str, list[int]] = {}
    for rule in rules:
        numbers_by_type.setdefault(rule.event_type, []).append(rule.number)
    return first_match(
        (rule_number.isin(numbers), type_name)
        for type_name, numbers in numbers_by_type.items()
    )


def may_match(raw_json: Column, rules: Sequence[Rule]) -> Column:
    """Build a cheap pre-filter on raw JSON that never rejects a line matching one of the rules.

    Needles without quotes, slashes or control characters can only appear literally or with Unicode
    escapes, so a line containing neither the needles nor such an escape does not need to be parsed.
    """
    return any_of(
        [*(_matches(raw_json, rule) for rule in rules), raw_json.contains("\\u")]
    )
