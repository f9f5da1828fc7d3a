"""Decode CSV and XLSX files into rows, mapping columns by each file's own header.

Only decoding runs in Python: ``decode_files`` converts each file into chunks of string records. The
manifest, cell scan, header mapping and staged rows are native Spark transformations over those chunks.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyward.config import DEFAULTS, FIELDS, Settings
from tallyward.functions.sql import Sql, is_in, literal, record, inline_records, switch
from tallyward.keys import PERIOD, SOURCE_FILE_KEY
from tallyward.operators.staging import LINEAGE_COLUMNS, clean_fields
from tallyward.runtime import map_batches, spread
from tallyward.sources.csv_file import parse_csv
from tallyward.sources.drops import classify_files
from tallyward.sources.workbook import iter_workbook_records
from tallyward.storage import TaskFileSystem

# Keep chunks small because Spark reads thousands of them per batch.
RECORDS_PER_CHUNK = 128
_RECORDS_PER_BATCH = 10_000
_BYTES_PER_TASK = 64 * 2**20
_FILE_COLUMNS = ("file_id", PERIOD, *SOURCE_FILE_KEY, "landed_at", "byte_count")
_CHUNK_SCHEMA = """file_id bigint, reporting_period string, source_file_type string, source_file_name string,
    landed_at timestamp_ntz, byte_count bigint, file_state string, problem string, row_count bigint,
    headers array<string>, rows_before bigint, records array<array<string>>"""
_RECORD_TYPE = pa.list_(pa.string())


def decode_files(
    files_df: DataFrame, settings: Settings = DEFAULTS, with_records: bool = True
) -> DataFrame:
    """Decode files in parallel into chunks of records, producing at least one chunk per file.

    A file's state is ``loaded``, ``ignored`` (not a feed file) or ``unreadable``. An unreadable file produces
    no records, reports its error in ``problem`` and does not affect other files. If ``with_records`` is false,
    files are only validated and counted, and each produces one empty chunk. If there is no ``content`` column,
    the decoding task reads each feed file from its ``uri``.
    """
    format_expr = switch(
        "source_file_type",
        {feed.name: literal(feed.file_format) for feed in settings.feeds},
    )
    source_col, repartitioned_df = (
        ("content", spread(files_df, "file_id"))
        if "content" in files_df.columns
        else ("uri", _repartition_by_size(files_df))
    )
    input_df = classify_files(repartitioned_df, settings).selectExpr(
        *_FILE_COLUMNS,
        f"{format_expr} AS file_format",
        f"IF(source_file_type IS NULL, NULL, {source_col}) AS {source_col}",
    )
    schema = StructType.fromDDL(_CHUNK_SCHEMA)
    return map_batches(
        input_df,
        partial(_decode_batches, to_arrow_schema(schema), with_records),
        schema,
    )


def build_file_manifest(chunks_df: DataFrame) -> DataFrame:
    """Return one row per file with its load status and row count."""
    return chunks_df.where("rows_before = 0").select(
        *_FILE_COLUMNS, "file_state", "problem", "row_count"
    )


def unreadable_files(chunks_df: DataFrame) -> DataFrame:
    """Return the feed files that failed to decode and must be resent, with their error messages."""
    return (
        build_file_manifest(chunks_df)
        .where("file_state = 'unreadable'")
        .select(PERIOD, *SOURCE_FILE_KEY, "problem")
    )


def extract_raw_records(chunks_df: DataFrame) -> DataFrame:
    """Return one row per data record, with its lineage columns, the file's ``headers`` and its raw ``cells``."""
    return _explode_records(chunks_df).select(*LINEAGE_COLUMNS, "headers", "cells")


def build_header_mapping(
    chunks_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the source header and column position of each feed field in each loaded file."""
    field_mappings = [
        record(
            field_name=literal(field),
            column_num=_column_position_expr(field, settings),
            in_feed=is_in(
                "source_file_type",
                [feed.name for feed in settings.feeds if field in feed.aliases],
            ),
        )
        for field in FIELDS
    ]
    return (
        chunks_df.where("rows_before = 0 AND file_state = 'loaded'")
        .selectExpr(PERIOD, *SOURCE_FILE_KEY, "headers", inline_records(field_mappings))
        .where("in_feed")
        .selectExpr(
            PERIOD,
            *SOURCE_FILE_KEY,
            "field_name",
            "headers[column_num - 1] AS source_header",
            "column_num",
        )
    )


def stage_files(chunks_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return staged rows, preserving each source record in ``raw_payload_json``.

    Headers are resolved once per chunk, not per row. For duplicate headers, the leftmost column is used.
    Chunks are rebalanced first so that a very large file is cleaned and written by many tasks.
    """
    bucketed_df = chunks_df.selectExpr(
        "*", f"rows_before DIV {_RECORDS_PER_BATCH} AS stretch"
    )
    indexed_df = bucketed_df.hint(
        "rebalance", PERIOD, "source_file_type", "stretch"
    ).selectExpr(
        "*",
        *(
            f"{_column_position_expr(field, settings)} - 1 AS {field}_index"
            for field in FIELDS
        ),
        """map_from_arrays(
            array_distinct(headers), transform(array_distinct(headers), name -> array_position(headers, name) - 1)
        ) AS header_indexes""",
    )
    cells_by_header = "transform_values(header_indexes, (name, index) -> cells[index])"
    payload_expr = f"to_json(map_filter({cells_by_header}, (name, cell) -> NOT {is_in('cell', ('', *settings.null_words))}))"
    raw_df = _explode_records(indexed_df).selectExpr(
        *LINEAGE_COLUMNS,
        *(f"cells[{field}_index] AS {field}" for field in FIELDS),
        f"{payload_expr} AS raw_payload_json",
    )
    return clean_fields(raw_df, settings, keep=["raw_payload_json"])


def _repartition_by_size(listing_df: DataFrame) -> DataFrame:
    """Repartition a listing by the total size of its files, since the listing's own size does not reflect the work."""
    total_bytes = listing_df.selectExpr("coalesce(sum(byte_count), 0)").first()[0]
    parallelism = listing_df.sparkSession.sparkContext.defaultParallelism
    return listing_df.repartition(
        max(parallelism, math.ceil(total_bytes / _BYTES_PER_TASK)), "file_id"
    )


def _explode_records(chunks_df: DataFrame) -> DataFrame:
    return chunks_df.selectExpr(
        "*", "posexplode(records) AS (position, cells)"
    ).selectExpr("*", "rows_before + position + 1 AS source_row_num")


def _column_position_expr(field: str, settings: Settings) -> Sql:
    position_by_feed = {}
    for feed in settings.feeds:
        if positions := [
            f"nullif(array_position(headers, {literal(name)}), 0)"
            for name in feed.headers_for(field)
        ]:
            position_by_feed[feed.name] = f"coalesce({', '.join(positions)})"
    return f"CAST({switch('source_file_type', position_by_feed)} AS INT)"


def _decode_batches(
    schema: pa.Schema, with_records: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode files into chunks, buffering those of small files to amortize the overhead of each batch sent to Spark."""
    chunk_metadata = []
    chunk_arrays = []
    pending_rows = 0
    fs = TaskFileSystem()
    for batch in batches:
        for row_index in range(len(batch)):
            (file,) = batch.slice(row_index, 1).to_pylist()
            content = (
                fs.read(uri)
                if (uri := file.pop("uri", None))
                else file.pop("content", None)
            )
            status, records = _decode_file(file.pop("file_format"), content)
            output_count = len(records) if with_records else 0
            for starts in batched(
                range(0, output_count or 1, RECORDS_PER_CHUNK),
                _RECORDS_PER_BATCH // RECORDS_PER_CHUNK,
            ):
                end = min(starts[-1] + RECORDS_PER_CHUNK, output_count)
                chunk_metadata += [
                    file | status | {"rows_before": start} for start in starts
                ]
                chunk_arrays.append(pa.ListArray.from_arrays([*starts, end], records))
                pending_rows += end - starts[0] + 1
                if pending_rows >= _RECORDS_PER_BATCH:
                    yield _build_chunk_batch(chunk_metadata, chunk_arrays, schema)
                    chunk_metadata = []
                    chunk_arrays = []
                    pending_rows = 0
    if chunk_metadata:
        yield _build_chunk_batch(chunk_metadata, chunk_arrays, schema)


def _decode_file(
    file_format: str | None, content: bytes | None
) -> tuple[dict, pa.Array]:
    """Decode one file and return its status metadata and records."""
    if file_format is None:
        return {"file_state": "ignored"}, pa.array([], _RECORD_TYPE)
    try:
        headers, records = (
            parse_csv(content) if file_format == "csv" else _parse_workbook(content)
        )
    except ValueError as error:
        return {"file_state": "unreadable", "problem": str(error)}, pa.array(
            [], _RECORD_TYPE
        )
    return {
        "file_state": "loaded",
        "headers": headers,
        "row_count": len(records),
    }, records


def _parse_workbook(content: bytes) -> tuple[list[str], pa.Array]:
    records = iter_workbook_records(content)
    if (headers := next(records, None)) is None:
        raise ValueError("there is no header")
    arrays = [
        pa.array(batch, _RECORD_TYPE) for batch in batched(records, _RECORDS_PER_BATCH)
    ]
    return headers, pa.concat_arrays(arrays or [pa.array([], _RECORD_TYPE)])


def _build_chunk_batch(
    chunk_metadata: list[dict], chunk_arrays: list[pa.Array], schema: pa.Schema
) -> pa.RecordBatch:
    columns = [
        pa.array([chunk.get(field.name) for chunk in chunk_metadata], field.type)
        for field in list(schema)[:-1]
    ]
    return pa.record_batch([*columns, pa.concat_arrays(chunk_arrays)], schema=schema)
