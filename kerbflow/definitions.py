"""Reference SQL queries that define each job's output, in DuckDB's dialect.

Each query is stored in a `sql` folder next to its job's code and reads the input tables by name. The queries
favour readability over speed, so they serve as documentation and as independent tests. A first line such as
`-- uses: flatten_forecasts` declares dependencies on other queries.
"""

from __future__ import annotations

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_sql_definition(name: str) -> str:
    """Return the named query with its transitive dependencies included as CTEs."""
    sql_files = find_sql_files()
    queries: dict[str, str] = {}

    def load_with_dependencies(query_name: str) -> None:
        sql = sql_files[query_name].read_text(encoding="utf-8")
        first_line = sql.partition("\n")[0]
        if first_line.startswith(_USES_DIRECTIVE):
            for dependency in first_line.removeprefix(_USES_DIRECTIVE).split(","):
                load_with_dependencies(dependency.strip())
        queries.setdefault(query_name, sql)

    load_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in queries.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
