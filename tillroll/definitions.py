"""Reference SQL definitions of the library's results, in DuckDB's dialect.

Each package has one file per result in its `sql` folder. The files specify the expected output and
are not optimised for scale; the tests compare the Spark jobs against them. A `-- uses: a, b` line
declares the other definitions that a file depends on.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_definition(name: str) -> str:
    """Load the named definition as a single SQL statement over the source tables."""
    return with_dependencies(_read_sql(name))


def with_dependencies(statement: str) -> str:
    """Return `statement` with its direct and transitive dependencies prepended as CTEs."""
    dependencies = _resolve_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _resolve_dependencies(statement: str) -> dict[str, str]:
    dependencies = {}
    for line in _USES_PATTERN.findall(statement):
        for name in line.split(", "):
            sql = _read_sql(name)
            dependencies |= _resolve_dependencies(sql) | {name: sql}
    return dependencies


def _read_sql(name: str) -> str:
    for path in Path(__file__).parent.glob(f"*/sql/{name}.sql"):
        return path.read_text(encoding="utf-8")
    raise KeyError(f"no SQL definition is called {name}")
