"""Reference SQL implementations (DuckDB dialect) of the queries.

They are stored in the `sql` folder next to each query's code and are written for clarity, not speed.
The tests run them over the same input tables and compare the results. A file declares its
dependencies in a line such as `-- uses: table_records AS records, logs`.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether the named query has reference SQL. Estimates and models do not."""
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Return `<name>.sql` as a single statement, with its dependencies inlined as CTEs."""
    sql, ctes = _read_sql(name), {}
    _collect_dependencies(sql, ctes)
    definitions = ",\n".join(
        f"{alias} AS (\n{cte_sql})" for alias, cte_sql in ctes.items()
    )
    return f"WITH {definitions}\nFROM (\n{sql})" if ctes else sql


def _collect_dependencies(sql: str, ctes: dict[str, str]) -> None:
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            name, _, alias = dependency.partition(" AS ")
            # The first definition of an alias takes precedence, so a file can override a dependency's inputs.
            if (alias or name) not in ctes:
                cte_sql = _read_sql(name)
                _collect_dependencies(cte_sql, ctes)
                ctes[alias or name] = cte_sql


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")
