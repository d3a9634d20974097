"""Reference SQL for the queries, in DuckDB's dialect, over views named after the input tables.

The SQL favors clarity over scalability, and the tests validate the Spark jobs against it. A file declares its
dependencies on other queries, or on definitions in `shared/`, with `-- uses: a, b` on its first line.
"""

from importlib.resources import files

_SQL_DIR = files(__name__)
_USES_DIRECTIVE = "-- uses:"


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load a query as a single self-contained SQL statement."""
    return prepend_shared_ctes((_SQL_DIR / f"{name}.sql").read_text())


def prepend_shared_ctes(sql: str) -> str:
    """Prepend the direct and transitive dependencies of `sql` as CTEs."""
    ctes = _resolve_shared_ctes(sql)
    if not ctes:
        return sql
    cte_sql = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{sql})"


def _resolve_shared_ctes(sql: str) -> dict[str, str]:
    ctes: dict[str, str] = {}
    if sql.startswith(_USES_DIRECTIVE):
        for name in (
            sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
        ):
            body = (
                (_SQL_DIR if name in names() else _SQL_DIR / "shared") / f"{name}.sql"
            ).read_text()
            ctes |= _resolve_shared_ctes(body) | {name: body}
    return ctes
