"""DuckDB reference queries that the tests use to verify job output.

``<job>.sql`` defines a job's expected result over views named after the input tables. A first line
such as ``-- uses: bars, known_figures`` declares its dependencies, found here or in ``shared/``.
The queries favor readability over performance.
"""

from importlib.resources import files

_SQL_DIR = files(__name__)
_USES_DIRECTIVE = "-- uses:"


def load_job_statements() -> dict[str, str]:
    """Return the complete reference query for each job that has one, keyed by job name."""
    filenames = sorted(
        path.name for path in _SQL_DIR.iterdir() if path.name.endswith(".sql")
    )
    return {
        name: build_statement(name)
        for name in (name.removesuffix(".sql") for name in filenames)
    }


def build_statement(name: str) -> str:
    """Build a self-contained query with all of its dependencies included as CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{query})" for cte_name, query in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    path = _SQL_DIR / f"{name}.sql"
    query = (path if path.is_file() else _SQL_DIR / "shared" / path.name).read_text()
    if query.startswith(_USES_DIRECTIVE):
        header, query = query.split("\n", 1)
        for dependency in header.removeprefix(_USES_DIRECTIVE).split(","):
            _collect_dependencies(dependency.strip(), ctes)
    ctes.setdefault(name, query)
