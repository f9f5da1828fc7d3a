"""Decode dropped CSV files of any size in parallel, by cutting them into pieces of whole records.

Tasks read the lines that begin in their range of bytes, but a line end may lie inside a quoted cell. Lines are
therefore kept in bundles, each summed up twice: as if it began outside and inside quotes. Chaining those
summaries tells how each bundle really begins, and it is then cut at its record ends. Quotes and record
ends are found by the code that decodes small files, so the size of a file cannot change its rows.
"""

import codecs
import re
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.config import DEFAULTS, Settings
from tallyward.functions.sql import Sql, is_in_null_safe, literal
from tallyward.keys import PERIOD
from tallyward.operators.joins import lookup_join
from tallyward.runtime import map_batches, get_shuffle_partitions, written
from tallyward.sources.csv_file import get_quoted_mask, find_record_ends
from tallyward.sources.drops import FILE_NAME_EXPR, LANDED_AT_EXPR, classify_files
from tallyward.sources.feed_files import decode_files
from tallyward.storage import TaskFileSystem

LARGE_FILE_BYTES = 32 * 2**20
RECORDS_PER_PIECE = 2_048
_BUNDLE_BYTES = 2**20
_BUNDLE = ["uri", "split", "bundle"]
_BUNDLE_SCHEMA = "uri string, split bigint, bundle bigint"
_SUMMED_BUNDLE = f"{_BUNDLE_SCHEMA}, content binary, ends_quoted array<boolean>, record_count array<bigint>"


def decode_files_of_any_size(
    files: DataFrame,
    scratch: str,
    settings: Settings = DEFAULTS,
    large_file_bytes: int = LARGE_FILE_BYTES,
    with_records: bool = True,
) -> DataFrame:
    """Like ``decode_files``, but large CSV files that have a ``uri`` are read from there by many tasks.

    The result reads working tables in the ``scratch`` folder.
    """
    if "uri" not in files.columns:
        return decode_files(files, settings, with_records)
    is_cut = (
        f"{_is_too_large(settings, large_file_bytes)} AND source_file_type IS NOT NULL"
    )
    whole = classify_files(
        exclude_large_file_contents(files, settings, large_file_bytes), settings
    ).filter(f"NOT ({is_cut})")
    chunks = decode_files(whole, settings, with_records)
    large = classify_files(files, settings).drop("content").filter(is_cut)
    if "content" in files.columns:
        bundles = _read_blocks_from_text_source(large, settings, large_file_bytes)
    else:
        bundles = _read_blocks_from_ranges(large, max(large_file_bytes, 1))
    if bundles is None:
        return chunks
    pieces = _splits_to_files(
        written(
            _split_on_record_boundaries(written(bundles, f"{scratch}/bundles")),
            f"{scratch}/pieces",
        ),
        large,
    )
    parts = written(decode_files(pieces, settings, with_records), f"{scratch}/parts")
    return chunks.unionByName(_merge_split_chunks(parts, large))


def exclude_large_file_contents(
    files: DataFrame,
    settings: Settings = DEFAULTS,
    large_file_bytes: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """The same table or stream of files, but those that are read from their ``uri`` are never opened as one value."""
    if not {"uri", "content"} <= set(files.columns):
        return files
    classified = classify_files(files, settings)
    is_too_large = _is_too_large(settings, large_file_bytes)
    unopened = classified.filter(is_too_large).withColumn(
        "content", F.lit(None).cast("binary")
    )
    return (
        classified.filter(f"NOT ({is_too_large})")
        .union(unopened)
        .select(*files.columns)
    )


def _is_too_large(settings: Settings, large_file_bytes: int) -> Sql:
    workbooks = is_in_null_safe(
        "source_file_type",
        [feed.name for feed in settings.feeds if feed.file_format != "csv"],
    )
    return f"byte_count > {large_file_bytes} AND NOT {workbooks}"


def _read_blocks_from_ranges(large: DataFrame, split_bytes: int) -> DataFrame | None:
    """The bundles of the ``large`` files, if there are any. Their sizes give the ranges, so no folder is listed."""
    if large.isEmpty():
        return None
    splits = large.selectExpr(
        "uri", f"explode(sequence(0, byte_count - 1, {split_bytes})) AS split"
    )
    shared_out = splits.repartition(
        get_shuffle_partitions(large.sparkSession), "uri", "split"
    )
    return map_batches(
        shared_out, partial(_byte_ranges_to_blocks, split_bytes), _SUMMED_BUNDLE
    )


def _read_blocks_from_text_source(
    large: DataFrame, settings: Settings, large_file_bytes: int
) -> DataFrame | None:
    """The same for files that tasks may not reach by themselves. Only their folders, one per period, are collected."""
    folder = F.expr("regexp_replace(uri, '/[^/]*$', '') AS folder")
    earliest = dict(large.groupBy(folder).agg(F.min("landed_at")).collect())
    if not earliest:
        return None

    def read(path: str) -> DataFrame:
        return large.sparkSession.read.text(
            re.sub(r"([\\*?\[\]{}])", r"\\\1", path), lineSep="\n"
        ).selectExpr(
            f"concat({literal(path)}, '/', {FILE_NAME_EXPR}) AS uri",
            "_metadata.file_block_start AS split",
            f"{FILE_NAME_EXPR} AS source_file_name",
            "_metadata.file_size AS byte_count",
            f"{LANDED_AT_EXPR} AS landed_at",
            "CAST(value AS BINARY) AS line",
        )

    lines = reduce(DataFrame.union, map(read, earliest))
    # These filters read file metadata alone, so they prune the listing. Two listings may round a time differently.
    since = f"{literal(min(earliest.values()))} - INTERVAL 1 HOUR"
    is_new_feed_file = f"source_file_type IS NOT NULL AND landed_at >= {since}"
    chosen = (
        classify_files(lines, settings)
        .filter(_is_too_large(settings, large_file_bytes))
        .filter(is_new_feed_file)
    )
    return map_batches(
        chosen.select("uri", "split", "line"), _lines_to_blocks, _SUMMED_BUNDLE
    )


def _split_on_record_boundaries(bundles: DataFrame) -> DataFrame:
    """Each file's header as piece -1, and its data records as pieces numbered from 0."""
    chained = f"{_BUNDLE_SCHEMA}, quoted boolean, records bigint, never_closed boolean"
    beginnings = (
        bundles.drop("content")
        .groupBy("uri")
        .applyInArrow(_resolve_block_states, chained)
    )
    placed = bundles.join(beginnings.filter("NOT never_closed"), _BUNDLE)
    fragments = map_batches(
        placed.select(*_BUNDLE, "quoted", "records", "content"),
        partial(_split_blocks, RECORDS_PER_PIECE),
        f"{_BUNDLE_SCHEMA}, piece bigint, content binary",
    )
    in_order = "sort_array(collect_list(struct(split, bundle, content))).content"
    pieces = fragments.groupBy("uri", "piece").agg(
        F.expr(
            f"aggregate({in_order}, X'', (piece, fragment) -> concat(piece, fragment)) AS content"
        )
    )
    # An open quote would make the rest of its file one piece. The quote alone gets the file refused just as well.
    return pieces.union(
        beginnings.filter("never_closed")
        .select("uri", F.lit(-1), F.lit(b'"'))
        .distinct()
    )


def _splits_to_files(pieces: DataFrame, files: DataFrame) -> DataFrame:
    """Make each piece a CSV file of its own, with its number as ``file_id``."""
    # Reading has dropped the file's byte-order mark. With a new one, decoding will not drop a second.
    header = F.concat(F.lit(codecs.BOM_UTF8), "content").alias("header")
    headers = (
        pieces.filter("piece = -1").select("uri", header).join(files, "uri", "right")
    )
    bodies = lookup_join(
        pieces.filter("piece >= 0"), headers, ["uri"], spread_by=["piece"], how="inner"
    )
    heads = headers.withColumns({"piece": F.lit(-1), "content": F.lit(b"")})
    return bodies.unionByName(heads).withColumns(
        {
            "file_id": F.col("piece"),
            "content": F.expr("concat(coalesce(header, X''), content)"),
        }
    )


def _merge_split_chunks(parts: DataFrame, files: DataFrame) -> DataFrame:
    """Turn the chunks of pieces into chunks of their files. One unreadable piece makes its file unreadable."""
    file = [PERIOD, "source_file_name"]
    of_file = f"PARTITION BY {', '.join(file)}"
    placed_problem = f"concat('counting from record ', greatest(piece, 0) * {RECORDS_PER_PIECE} + 1, ': ', problem)"
    chunks = parts.withColumnRenamed("file_id", "piece")
    totals = chunks.filter("rows_before = 0").selectExpr(
        *file,
        "piece",
        f"sum(row_count) OVER ({of_file} ORDER BY piece) - row_count AS rows_in_earlier_pieces",
        f"sum(row_count) OVER ({of_file}) AS file_rows",
        f"min({placed_problem}) OVER ({of_file}) AS file_problem",
    )
    of_files = totals.join(files.select(*file, "file_id"), file)
    changes = {
        "file_state": "IF(file_problem IS NULL, 'loaded', 'unreadable')",
        "problem": "file_problem",
        "row_count": "IF(file_problem IS NULL, file_rows, NULL)",
        "rows_before": "rows_before + coalesce(rows_in_earlier_pieces, 0)",
        "records": "IF(file_problem IS NULL, records, array())",
    }
    return (
        lookup_join(chunks, of_files, [*file, "piece"], spread_by=["rows_before"])
        .filter(
            "IF(file_problem IS NULL AND file_rows > 0, row_count > 0, piece = -1 AND rows_before = 0)"
        )
        .selectExpr(*(f"{changes.get(name, name)} AS {name}" for name in parts.columns))
    )


def _scan_record_ends(lines: bytes, quoted: bool) -> tuple[np.ndarray, bool]:
    """Where records end in whole ``lines`` that begin inside a ``quoted`` cell or not, and whether one is left open."""
    opened = b'"' * quoted + lines
    is_quoted = get_quoted_mask(opened)
    return find_record_ends(
        np.frombuffer(opened, np.uint8), is_quoted
    ) + 1 - quoted, bool(is_quoted[-1])


def _build_block_with_summary(
    uri: str, split: int, number: int, lines: bytes
) -> pa.RecordBatch:
    ends, ends_quoted = zip(
        _scan_record_ends(lines, False), _scan_record_ends(lines, True)
    )
    bundle = {"uri": uri, "split": split, "bundle": number, "content": lines}
    return pa.RecordBatch.from_pylist(
        [bundle | {"ends_quoted": ends_quoted, "record_count": [*map(len, ends)]}]
    )


def _byte_ranges_to_blocks(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Like the text source, this drops a file's byte-order mark and ends its last line."""
    files = TaskFileSystem()
    for uri, split in (row.values() for batch in batches for row in batch.to_pylist()):
        with files.open_seekable(uri) as stream:
            if split:
                stream.seek(split - 1)
                stream.readline(split_bytes + 1)
            number = 0
            while (start := stream.tell()) < split + split_bytes:
                lines = (
                    stream.read(min(_BUNDLE_BYTES, split + split_bytes - start - 1))
                    + stream.readline()
                )
                if not (
                    lines := lines if start else lines.removeprefix(codecs.BOM_UTF8)
                ):
                    break
                yield _build_block_with_summary(
                    uri, split, number, lines.removesuffix(b"\n") + b"\n"
                )
                number += 1


def _lines_to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = 0
    for batch in batches:
        stretches = (
            np.cumsum(pc.binary_length(batch["line"]).to_numpy(), dtype=np.int64)
            // _BUNDLE_BYTES
        )
        rows = zip(
            stretches.tolist(),
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            ),
        )
        for (_, uri, split), lines in groupby(rows, itemgetter(0, 1, 2)):
            yield _build_block_with_summary(
                uri, split, number, b"\n".join([*map(itemgetter(3), lines), b""])
            )
            number += 1


def _resolve_block_states(bundles: pa.Table) -> pa.Table:
    """For each bundle of a file: whether it begins ``quoted``, after how many ``records``, and how the file ends."""
    bundles = bundles.sort_by([("split", "ascending"), ("bundle", "ascending")])
    quoted, records = [False], [0]
    for ends_quoted, record_count in zip(
        bundles["ends_quoted"].to_pylist(), bundles["record_count"].to_pylist()
    ):
        records.append(records[-1] + record_count[quoted[-1]])
        quoted.append(ends_quoted[quoted[-1]])
    states = {
        "quoted": quoted[:-1],
        "records": records[:-1],
        "never_closed": quoted[-1:] * len(bundles),
    }
    return pa.table({name: bundles[name] for name in _BUNDLE} | states)


def _split_blocks(
    records_per_piece: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bundle in batch.to_pylist():
            content, before = bundle.pop("content"), bundle.pop("records")
            ends, _ = _scan_record_ends(content, bundle.pop("quoted"))
            cuts = pairwise(
                [
                    0,
                    *ends[-before % records_per_piece :: records_per_piece],
                    len(content),
                ]
            )
            numbered = enumerate(cuts, (before - 1) // records_per_piece)
            yield pa.RecordBatch.from_pylist(
                [
                    bundle | {"piece": piece, "content": content[start:end]}
                    for piece, (start, end) in numbered
                ]
            )
