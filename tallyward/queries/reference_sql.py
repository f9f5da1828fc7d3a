"""Reference DuckDB SQL for the reports, used to verify the Spark plans in tests.

Each ``sql/NAME.sql`` file defines one query, which may reference input tables and other queries by name.
"""

import re
from functools import cache
from importlib.resources import files


def list_statement_names() -> list[str]:
    return sorted(_texts())


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for the named query, with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_texts()[cte_name]})"
        for cte_name in _steps(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _texts() -> dict[str, str]:
    sql_dir = files(__package__) / "sql"
    return {
        sql_file.name.removesuffix(".sql"): sql_file.read_text(encoding="utf-8")
        for sql_file in sql_dir.iterdir()
    }


def _steps(name: str) -> list[str]:
    dependencies = [
        table
        for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", _texts()[name])
        if table in _texts()
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dependency in dependencies
                    for cte_name in _steps(dependency)
                ),
                name,
            ]
        )
    )
