"""Reference implementations of the queries in DuckDB SQL over the archive's tables.

The statements use plain windows and joins, are not tuned for scale, and share no code with the Spark
plans, so tests can compare the two. Each file defines one relation and lists its dependencies in
``-- needs:`` lines. The dependency ``facts(lines = other)`` defines ``facts_of_other``: the relation
``facts`` with ``other`` substituted for its input ``lines``.
"""

import re
from importlib.resources import files

_DEPENDENCY_HEADER_PATTERN = re.compile(r"^-- needs: (.+)$", re.MULTILINE)
_DEPENDENCY_PATTERN = re.compile(r"(\w+)(?:\((\w+) = (\w+)\))?")


def names() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def _add_relation_with_dependencies(name: str, ctes: dict[str, str]) -> None:
    """Add a relation to ``ctes`` after recursively adding its dependencies."""
    if name in ctes:
        return
    query = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    for dependency, table, override in _DEPENDENCY_PATTERN.findall(
        " ".join(_DEPENDENCY_HEADER_PATTERN.findall(query))
    ):
        _add_relation_with_dependencies(override or dependency, ctes)
        if override:
            ctes[f"{dependency}_of_{override}"] = build_statement(
                dependency, **{table: override}
            )
    ctes[name] = query


def build_statement(name: str, **input_overrides: str) -> str:
    """Build a single SQL statement for a relation, depending only on the archive's tables and any input overrides."""
    ctes = {
        table: f"SELECT * FROM {override}"
        for table, override in input_overrides.items()
    }
    _add_relation_with_dependencies(name, ctes)
    cte_sql = ",\n".join(
        f"{relation} AS MATERIALIZED (\n{query})" for relation, query in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
