"""Building blocks for table-driven expressions."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, transform, when


def first_match(branches: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN expression that returns the value for the first true condition, or null if none is true."""
    (condition, value), *rest = branches
    return reduce(lambda acc, branch: acc.when(*branch), rest, when(condition, value))


def map_lookup(key_column: Column, mapping: Mapping[object, object]) -> Column:
    """Return the column or literal that ``key_column`` maps to, or null if the key is not found."""
    return first_match((key_column == key, value) for key, value in mapping.items())


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def is_in_list(column_name: str, values: Iterable[str]) -> Column:
    """Build an ``isin`` predicate for a long list with one Py4J call instead of one per value."""
    literals = ", ".join(f"string(X'{value.encode().hex()}')" for value in values)
    return expr(f"{column_name} IN ({literals})" if literals else "false")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often ``func`` references it."""
    return transform(array(value), func)[0]


def with_costly(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, evaluating each once per row however often it is used downstream.

    Predicate pushdown inlines projected expressions into filters, which would repeat a JSON parse for every
    predicate on its result. Unpivoting a single column group leaves the rows unchanged but blocks pushdown
    for those columns. Filters on other columns still reach the scan, and unused columns are still pruned.
    """
    inputs = {f"_costly_{name}": column for name, column in columns.items()}
    unpivot = f"UNPIVOT INCLUDE NULLS (({', '.join(columns)}) FOR _group IN (({', '.join(inputs)})))"
    staged = rows.withColumns(inputs).drop(*columns)
    return rows.sparkSession.sql(
        f"SELECT * EXCEPT (_group) FROM {{staged}} {unpivot}", staged=staged
    )
