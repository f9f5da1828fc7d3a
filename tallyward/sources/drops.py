"""List landing files, classify them by feed and check that each period has all required feeds.

A files DataFrame has ``file_id``, ``reporting_period``, ``source_file_name``, ``landed_at`` and either
``content`` or both ``uri`` and ``byte_count``.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.config import DEFAULTS, Settings
from tallyward.functions.sql import is_in, literal, record, inline_records, switch
from tallyward.keys import PERIOD, PERIOD_GLOB, PERIOD_PATTERN, checked_period
from tallyward.runtime import (
    create_local_df,
    get_hadoop_fs_and_path,
    map_batches,
    scratch_path,
    written,
)
from tallyward.storage import (
    TaskFileSystem,
    list_file_names,
    qualify_path,
    is_accessible_from_tasks,
)

# File source metadata, available without opening the file. Filters on these columns prune the file listing.
FILE_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
LANDED_AT_EXPR = (
    "convert_timezone('UTC', CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ))"
)

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_SCHEMA = (
    f"{PERIOD} string, source_file_name string, landed_millis bigint, byte_count bigint"
)
_FILES_PER_BATCH = 10_000


def read_landing_files(
    spark: SparkSession,
    root: str,
    periods: Sequence[str] | None = None,
    streaming: bool = False,
) -> DataFrame:
    """Read the files in ``root/YYYY-MM/`` as a batch or streaming files DataFrame, optionally limited to ``periods``.

    Batch reads materialize ``list_landing_files``, so every step of a job sees the same files and each file is opened
    only by the task that decodes it. Streaming reads, and file systems that tasks cannot list, use Spark's file source
    instead, which lists on the driver and skips empty files and names with a leading dot or underscore.
    """
    if not streaming and is_accessible_from_tasks(spark, root):
        return written(
            list_landing_files(spark, root, periods), scratch_path(spark, "listing")
        )
    root = qualify_path(spark, root)
    reader = (
        (spark.readStream if streaming else spark.read)
        .format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
    )
    existing_periods = [
        period
        for period in list_file_names(spark, root, PERIOD_GLOB)
        if periods is None or period in periods
    ]
    # Avoid streaming from a glob pattern: it emits files twice when a sibling's name contains glob characters.
    source_df = reader.load(
        root if streaming else [f"{root}/{period}" for period in existing_periods],
        recursiveFileLookup=True,
    )
    root_regex = (
        f"^[^/]*(//[^/]*)?+(/[^/]+){{{get_hadoop_fs_and_path(spark, root)[1].depth()}}}"
    )
    files_df = source_df.filter(
        F.col("_metadata.file_path").rlike(f"{root_regex}/{PERIOD_PATTERN}/[^/]+$")
    ).selectExpr(
        f"split_part(_metadata.file_path, '/', -2) AS {PERIOD}",
        f"{FILE_NAME_EXPR} AS source_file_name",
        f"{LANDED_AT_EXPR} AS landed_at",
        "_metadata.file_size AS byte_count",
        "content",
    )
    return _add_file_id_and_uri(
        files_df if periods is None else files_df.filter(is_in(PERIOD, periods)), root
    )


def list_landing_files(
    spark: SparkSession, root: str, periods: Sequence[str] | None = None
) -> DataFrame:
    """List all files in ``periods`` (default: all), including empty and hidden ones, using one task per folder.

    The driver lists only folder names, if anything, and the folders of other periods are never opened.
    """
    root = qualify_path(spark, root)
    periods = (
        list_file_names(spark, root, PERIOD_GLOB)
        if periods is None
        else sorted(set(map(checked_period, periods)))
    )
    period_index_df = spark.range(len(periods), numPartitions=max(len(periods), 1))
    listing_df = map_batches(
        period_index_df, partial(_list_folders, root, periods), _LISTING_SCHEMA
    )
    landed_at_expr = "TIMESTAMP_NTZ'1970-01-01' + landed_millis * INTERVAL '0.001' SECOND AS landed_at"
    return _add_file_id_and_uri(
        listing_df.selectExpr(PERIOD, "source_file_name", landed_at_expr, "byte_count"),
        root,
    )


def classify_files(files_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``byte_count`` and ``source_file_type``. The type is null for unmatched, hidden and zero-byte files."""
    size_expr = (
        "byte_count"
        if "byte_count" in files_df.columns
        else "CAST(length(content) AS BIGINT)"
    )
    when_clauses = " ".join(
        f"WHEN source_file_name RLIKE {literal(_glob_to_regex(feed.pattern))} THEN {literal(feed.name)}"
        for feed in settings.feeds
    )
    feed_expr = f"CASE WHEN {size_expr} = 0 OR left(source_file_name, 1) IN ('.', '_') THEN NULL {when_clauses} END"
    return files_df.withColumns(
        {"byte_count": F.expr(size_expr), "source_file_type": F.expr(feed_expr)}
    )


def plan_refresh(
    files_df: DataFrame,
    periods: Sequence[str] | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Summarize each period and feed: the files found, whether the feed is missing and whether the period is ready.

    ``periods`` defaults to every period with at least one file. Nothing is written.
    """
    classified_df = classify_files(files_df, settings).select(
        PERIOD, "source_file_type", "source_file_name"
    )
    if periods is not None:
        requested_periods_df = create_local_df(
            files_df.sparkSession,
            [{PERIOD: period} for period in periods],
            classified_df.schema.toNullable(),
        )
        classified_df = classified_df.filter(is_in(PERIOD, periods)).union(
            requested_periods_df
        )
    file_name_exprs = {
        feed.name: switch("source_file_type", {feed.name: "source_file_name"})
        for feed in settings.feeds
    }
    is_ready = " AND ".join(
        [
            "true",
            *(
                f"count({file_name_exprs[feed.name]}) > 0"
                for feed in settings.feeds
                if feed.required
            ),
        ]
    )
    summaries = [
        record(
            source_file_type=literal(feed_name),
            file_count=f"count({file_name_expr})",
            first_file=f"min({file_name_expr})",
            last_file=f"max({file_name_expr})",
            is_missing=f"count({file_name_expr}) = 0",
            period_ready=is_ready,
        )
        for feed_name, file_name_expr in file_name_exprs.items()
    ]
    return classified_df.groupBy(PERIOD).agg(F.expr(inline_records(summaries)))


def _add_file_id_and_uri(files_df: DataFrame, root: str) -> DataFrame:
    uri_expr = f"concat_ws('/', {literal(root)}, {PERIOD}, source_file_name)"
    return files_df.selectExpr(
        f"xxhash64({uri_expr}) AS file_id", "*", f"{uri_expr} AS uri"
    )


def _list_folders(
    root: str, periods: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for period in (
        periods[index] for batch in batches for index in batch["id"].to_pylist()
    ):
        for files in batched(
            TaskFileSystem().listing(f"{root}/{period}"), _FILES_PER_BATCH
        ):
            yield pa.record_batch(
                {
                    PERIOD: [period] * len(files),
                    "source_file_name": [file.base_name for file in files],
                    "landed_millis": [file.mtime_ns // 10**6 for file in files],
                    "byte_count": [file.size for file in files],
                }
            )


def _glob_to_regex(pattern: str) -> str:
    return "(?s)^" + ".*".join(map(re.escape, pattern.split("*"))) + r"\z"
