"""Build Spark SQL expression strings from Python values."""

from collections.abc import Iterable, Mapping
from datetime import datetime

Sql = str


def literal(value: str | int | float | bool | datetime | None) -> Sql:
    """Render ``value`` as a SQL literal. Datetimes become ``TIMESTAMP_NTZ`` literals."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"
    if isinstance(value, str):
        # Escape the brace to prevent Spark's ${...} variable substitution.
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    return f"{value!r}D" if isinstance(value, float) else repr(value)


def string_array(values: Iterable[str]) -> Sql:
    """Build an array literal that is typed as ``ARRAY<STRING>`` even when empty."""
    return f"CAST(array({', '.join(map(literal, values))}) AS ARRAY<STRING>)"


def is_in(value: Sql, choices: Iterable[str | int]) -> Sql:
    """Build an ``IN`` predicate that supports scan pruning. Null for a null value; false if ``choices`` is empty."""
    in_list = ", ".join(map(literal, choices))
    return f"{value} IN ({in_list})" if in_list else "false"


def is_in_null_safe(value: Sql, choices: Iterable[str | int]) -> Sql:
    """Like ``is_in``, but false instead of null, so the result can be negated or stored as a flag."""
    return f"coalesce({is_in(value, choices)}, false)"


def switch(value: Sql, branches: Mapping[str, Sql]) -> Sql:
    """Build a ``CASE`` expression that selects the branch whose key equals ``value``, or null if none matches."""
    when_clauses = " ".join(
        f"WHEN {literal(key)} THEN {result}" for key, result in branches.items()
    )
    return f"CASE {value} {when_clauses} END" if when_clauses else "NULL"


def record(**fields: Sql) -> Sql:
    """Build a struct with the given fields. Structs sort field by field, nulls first."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def inline_records(records: Iterable[Sql]) -> Sql:
    """Build a generator expression that explodes structs into rows, with one column per field."""
    return f"inline(array({', '.join(records)}))"
