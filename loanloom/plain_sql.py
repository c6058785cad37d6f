"""Reference implementations of the jobs in plain SQL, for DuckDB.

Each ``.sql`` file is stored next to its job. It favors readability and correctness over speed, and
the tests compare the job's output against it. A ``-- uses: a, b`` line declares dependencies on
other SQL files, which are included as CTEs.
"""

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses: "


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def has_plain_sql(name: str) -> bool:
    return name in _load_sql_files()


def build_plain_sql(name: str) -> str:
    """Build a self-contained query over the warehouse tables, assuming the default ``ReportConfig``."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    directives = [
        line.removeprefix(_USES_PREFIX)
        for line in _load_sql_files()[name].splitlines()
        if line.startswith(_USES_PREFIX)
    ]
    dependencies = [
        dependency for directive in directives for dependency in directive.split(", ")
    ]
    return [
        cte_name
        for dependency in dependencies
        for cte_name in _resolve_dependencies(dependency)
    ] + [name]
