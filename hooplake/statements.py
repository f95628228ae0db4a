"""Reference SQL for validating query results with DuckDB.

Each statement is a file in the `sql` directory of the package that defines its query. A first line such as
`-- uses: stg_plays, game_results` declares dependencies on other statements, which are included as CTEs.
"""

from pathlib import Path

_USES_PREFIX = "-- uses:"
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_statement(name: str) -> str:
    """Load the named statement and its dependencies as one query over views named after the feed tables."""
    return load_statement_from_file(_SQL_FILES[name])


def load_statement_from_file(path: Path) -> str:
    """Like `load_statement`, but for an arbitrary path. Dependencies may also be files in the same directory."""
    ctes: dict[str, str] = {}
    _collect_dependencies(path, ctes)
    cte_sql = ",\n".join(f"{name} AS (\n{body}\n)" for name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {path.stem}"


def has_statement(name: str) -> bool:
    """Return whether reference SQL exists for `name`. Estimates and fitted models have none."""
    return name in _SQL_FILES


def _collect_dependencies(path: Path, ctes: dict[str, str]) -> None:
    body = path.read_text(encoding="utf-8").strip()
    first_line = body.partition("\n")[0]
    if first_line.startswith(_USES_PREFIX):
        for dependency in (
            first_line.removeprefix(_USES_PREFIX).replace(",", " ").split()
        ):
            _collect_dependencies(
                _SQL_FILES.get(dependency) or path.with_stem(dependency), ctes
            )
    ctes.setdefault(path.stem, body)
