"""Reference implementations of the queries in plain DuckDB SQL, which the tests compare against.

`sql/<name>.sql` defines the query of that name, or a table shared by several queries. It may read
the input tables and the dependencies it declares in a `-- uses: first, second` line. A file whose
name ends in `_of` is a SQL fragment reused across several tables; `$name` expands to its text.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_RULE_PLACEHOLDER_PATTERN = re.compile(r"\$(\w+_of)\b")


def has_definition(name: str) -> bool:
    """Check whether the query has a SQL definition."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_definition(name: str) -> str:
    """Load a definition's SELECT statement and expand its placeholders."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()
    return _RULE_PLACEHOLDER_PATTERN.sub(
        lambda match: f"\n{load_definition(match[1])}\n", sql
    )


def resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of `name` in topological order."""
    match = _USES_PATTERN.search(load_definition(name))
    direct_deps = match[1].split(", ") if match else []
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in (*resolve_dependencies(direct_dep), direct_dep)
        )
    )


def build_standalone_sql(name: str) -> str:
    """Build a single statement that computes `name` from the input tables, with dependencies as CTEs."""
    cte_names = (*resolve_dependencies(name), name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{load_definition(cte_name)}\n)"
        for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
