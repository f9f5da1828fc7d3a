"""Refresh steps as standalone jobs. Each ``write_`` function overwrites its period partitions and returns the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.config import DEFAULTS, Settings
from tallyward.functions.sql import is_in, literal
from tallyward.keys import PERIOD, collect_periods
from tallyward.operators.validation import issue_log
from tallyward.rules import ReferenceData
from tallyward.runtime import scratch_folder, scratch_path, utc_now, written
from tallyward.sinks.formats import json_format
from tallyward.sinks.parts import OutputSpec
from tallyward.sinks.published import PublishedFolder
from tallyward.sources.feed_files import (
    extract_raw_records,
    build_file_manifest,
    stage_files,
    unreadable_files,
)
from tallyward.sources.large_csv import decode_files_of_any_size
from tallyward.store import schemas
from tallyward.store.table import Table


def scan_files(
    files: DataFrame, report_path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the raw records of all readable files, and list unreadable files as JSON under a new ``report_path``."""
    scratch_dir = scratch_path(files.sparkSession, "scan")
    chunks = written(
        decode_files_of_any_size(files, scratch_dir, settings), f"{scratch_dir}/decoded"
    )
    unreadable_files(chunks).write.json(report_path)
    return extract_raw_records(chunks)


def write_staging_table(
    files: DataFrame, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stage all readable feed files, whether or not their periods are complete."""
    with scratch_folder(files.sparkSession, "staging") as scratch_dir:
        staged = stage_files(
            decode_files_of_any_size(files, scratch_dir, settings), settings
        )
        return _overwrite_periods(
            staged, collect_periods(files), path, schemas.STAGED, rebalance=False
        )


def write_manifest(
    files: DataFrame, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write a manifest entry for every file, with the load timestamp."""
    with scratch_folder(files.sparkSession, "manifest") as scratch_dir:
        manifest = build_file_manifest(
            decode_files_of_any_size(files, scratch_dir, settings, with_records=False)
        )
        timestamped = manifest.withColumn("loaded_at", F.expr(literal(utc_now())))
        return _overwrite_periods(
            timestamped, collect_periods(files), path, schemas.MANIFEST
        )


def write_issue_log(
    issues: DataFrame, path: str, periods: Sequence[str] | None = None
) -> DataFrame:
    """Write issues with a ``created_at`` timestamp. Any of the given ``periods`` that now has no issues is cleared."""
    timestamped = issues.withColumn("created_at", F.expr(literal(utc_now())))
    return _overwrite_periods(
        timestamped, periods, path, schemas.ISSUE, rebalance=False
    )


def precheck_files(
    files: DataFrame,
    report_dir: str,
    periods: Sequence[str] | None = None,
    reference: ReferenceData | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Log the issues that senders can fix before a refresh, for ``periods`` (default: all). No run is recorded.

    Overwrites those periods in ``issues`` and ``unreadable_files`` under ``report_dir`` and returns the full issue log.
    """
    periods = collect_periods(files) if periods is None else periods
    with scratch_folder(files.sparkSession, "precheck") as scratch_dir:
        period_files = files.filter(is_in(PERIOD, periods))
        chunks = written(
            decode_files_of_any_size(period_files, scratch_dir, settings),
            f"{scratch_dir}/decoded",
        )
        unreadable = unreadable_files(chunks)
        report = OutputSpec(
            "unreadable_files.json",
            unreadable,
            json_format(unreadable.columns),
            order="source_file_name",
        )
        PublishedFolder(files.sparkSession, f"{report_dir}/unreadable_files").publish(
            [report], periods
        )
        staged = written(
            stage_files(chunks, settings).drop("raw_payload_json"),
            f"{scratch_dir}/staged",
        )
        return write_issue_log(
            issue_log(staged, None, reference, settings),
            f"{report_dir}/issues",
            periods,
        )


def _overwrite_periods(
    rows: DataFrame,
    periods: Sequence[str] | None,
    path: str,
    ddl: str,
    rebalance: bool = True,
) -> DataFrame:
    table = Table(rows.sparkSession, path, ddl, [PERIOD], rebalance)
    if periods is None:
        table.replace_partitions(rows)
    else:
        table.replace_periods(rows, periods)
    return table.read()
