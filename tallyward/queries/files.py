"""Reports on the CSV and XLSX files in the landing zone."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.config import DEFAULTS
from tallyward.functions.sql import is_in
from tallyward.keys import PERIOD, SOURCE_FILE_KEY
from tallyward.operators.validation import FINDING
from tallyward.plans import intake
from tallyward.runtime import limit_batches, scratch_path
from tallyward.sources.drops import classify_files, plan_refresh
from tallyward.sources.feed_files import decode_files, build_header_mapping
from tallyward.sources.tables import read_table


def refresh_plan(spark: SparkSession, folder: str) -> DataFrame:
    """List the files found for each period and feed, and flag missing required feeds."""
    return plan_refresh(read_table(spark, folder, "feed_files"))


def csv_feed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read each roster and audit record as strings, along with its file's header."""
    return _scan_by_format(spark, folder, "csv")


def xlsx_feed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read each onboarding workbook row as strings, along with its sheet's header."""
    return _scan_by_format(spark, folder, "xlsx")


def header_alias_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Map each file's headers to canonical fields to expose schema drift and missing columns."""
    return build_header_mapping(
        decode_files(read_table(spark, folder, "feed_files"), with_records=False)
    )


def feed_file_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Write all readable files to the staging table and return it, including lineage and raw payloads."""
    limit_batches(spark)
    return intake.write_staging_table(
        read_table(spark, folder, "feed_files"), scratch_path(spark, "staging")
    )


def source_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source file's load status (loaded, ignored or unreadable) and row count."""
    manifest = intake.write_manifest(
        read_table(spark, folder, "feed_files"), scratch_path(spark, "manifest")
    )
    return manifest.drop("problem", "landed_at", "loaded_at")


def drop_precheck(spark: SparkSession, folder: str) -> DataFrame:
    """Find source file issues detectable without reference data, so senders can fix them before a refresh."""
    issues = intake.precheck_files(
        read_table(spark, folder, "feed_files"), scratch_path(spark, "precheck")
    )
    return issues.select(PERIOD, *SOURCE_FILE_KEY, "row_identifier", *FINDING, "status")


def _scan_by_format(spark: SparkSession, folder: str, file_format: str) -> DataFrame:
    feed_names = [
        feed.name for feed in DEFAULTS.feeds if feed.file_format == file_format
    ]
    files = classify_files(read_table(spark, folder, "feed_files")).filter(
        is_in("source_file_type", feed_names)
    )
    raw_rows = intake.scan_files(files, scratch_path(spark, "unreadable"))
    return raw_rows.select(
        PERIOD, "source_file_name", "source_row_num", "headers", "cells"
    )
