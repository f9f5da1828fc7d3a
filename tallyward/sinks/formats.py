"""Output file formats. Spark SQL serializes each record, and the write task only assembles records into files."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from tallyward.functions.sql import Sql, literal

# Spark reader options for files written with ``csv_format``.
CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n", "multiLine": True}


@dataclass(frozen=True)
class FileFormat:
    """``record`` serializes a row to a non-null value, and ``encode`` builds a file from up to ``max_records`` of them."""

    extension: str
    record: Sql
    encode: Callable[[pa.Array], bytes]
    max_records: int = 2**31


def csv_format(schema: StructType) -> FileFormat:
    """Return an RFC 4180 CSV format with a header and LF line endings.

    Values are not trimmed, and both nulls and empty strings are written as empty fields. A single lambda quotes all
    fields, because per-column expressions on a wide schema generate code too large for the JVM to compile.
    """
    header = ",".join(schema.names).encode() + b"\n"
    string_casts = ", ".join(f"string({name})" for name in schema.names)
    quoted_fields = (
        f"transform(array({string_casts}), field -> {_quote_csv_field('field')})"
    )
    return FileFormat(
        "csv",
        _line(f"array_join({quoted_fields}, ',', '')"),
        partial(joined, start=header),
    )


def json_format(columns: Sequence[str]) -> FileFormat:
    """Return a JSON Lines format that includes null fields."""
    return FileFormat(
        "json",
        _line(
            f"to_json(struct({', '.join(columns)}), map('ignoreNullFields', 'false'))"
        ),
        joined,
    )


def text_format(column: str) -> FileFormat:
    return FileFormat("txt", _line(f"coalesce({column}, '')"), joined)


def parquet_format(columns: Sequence[str]) -> FileFormat:
    return FileFormat("parquet", f"struct({', '.join(columns)})", _encode_parquet)


def joined(texts: pa.Array, start: bytes = b"") -> bytes:
    """Concatenate ``texts`` into a single byte string prefixed with ``start``."""
    return (
        start
        + pc.binary_join(
            pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.binary())), b""
        )[0].as_py()
    )


def _line(expr: Sql) -> Sql:
    return f"concat({expr}, '\\n')"


def _quote_csv_field(expr: Sql) -> Sql:
    needs_quotes = " OR ".join(
        f"contains({expr}, {literal(character)})" for character in ',"\n\r'
    )
    return (
        f"""IF({needs_quotes}, concat('"', replace({expr}, '"', '""'), '"'), {expr})"""
    )


def _encode_parquet(records: pa.StructArray) -> bytes:
    stream = pa.BufferOutputStream()
    pq.write_table(pa.Table.from_struct_array(records), stream)
    return stream.getvalue().to_pybytes()
