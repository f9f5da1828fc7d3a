"""Compare a report with its reference SQL in DuckDB."""

import math
from typing import Any

import duckdb
import pyarrow as pa

from tallyward.queries.reference_sql import build_statement
from tallyward.sources.tables import SCHEMAS


class ReferenceDatabase:
    """Exposes a folder's input tables as DuckDB views."""

    def __init__(self, folder: str) -> None:
        self.connection = duckdb.connect()
        for name in SCHEMAS:
            self.connection.execute(
                f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'"
            )

    def result(self, query_name: str) -> pa.Table:
        return self.connection.sql(build_statement(query_name)).to_arrow_table()

    def rows(self, query_name: str) -> list[dict]:
        return self.result(query_name).to_pylist()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns and rows, ignoring row order but counting duplicates. Doubles use a small tolerance."""
    assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        sorted(table.to_pylist(), key=_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _sort_key(row: dict) -> list[str]:
    return [
        repr(value)
        for value in sorted(row.values(), key=lambda value: isinstance(value, float))
    ]


def _values_match(left: Any, right: Any) -> bool:
    if left == right:
        return type(left) is type(right)
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and all(
            map(_values_match, left.values(), right.values())
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return False
