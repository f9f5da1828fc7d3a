"""Check the file-based queries against an independent parse of the sample files using pandas and regexes."""

import html
import io
import re
from collections import Counter
from contextlib import suppress
from datetime import datetime, timedelta
from fnmatch import fnmatchcase
from zipfile import BadZipFile, ZipFile

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tallyward.config import STANDARD_FEEDS
from tallyward.operators.runs import RUN_COUNT_COLUMNS
from tallyward.queries import files as reports
from tallyward.queries.refresh import monthly_refresh
from tallyward.queries.streams import stream_file_ingest
from tests.builders import values
from tests.comparison import ReferenceDatabase, assert_same_rows
from tests.odd_tables import write_tables


def read_csv(content):
    records = (
        pd.read_csv(io.BytesIO(content), header=None, dtype=str, na_filter=False)
        .to_numpy()
        .tolist()
    )
    return [[cell or None for cell in record] for record in records]


def read_workbook(content):
    """Parse a sample XLSX workbook into rows. Assumes every styled cell is a date, which holds for the samples."""
    archive = ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    shared_strings = re.findall(
        r"<si><t[^>]*>(.*?)</t>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )
    sheet = parts[
        "xl/"
        + re.search(
            r'Id="rId1"[^>]*Target="([^"]*)"', parts["xl/_rels/workbook.xml.rels"]
        )[1]
    ]
    cells = {}
    for column, row, attributes, body in re.findall(
        r'<c r="([A-Z])(\d+)"([^>/]*)>(.*?)</c>', sheet, re.DOTALL
    ):
        text = re.sub("<[^>]*>", "", body)
        if ' s="' in attributes:
            text = str(datetime(1899, 12, 30) + timedelta(days=int(text)))
        if text := html.unescape(
            shared_strings[int(text)] if 't="s"' in attributes else text
        ):
            cells[int(row), column] = text
    columns = sorted(column for row, column in cells if row == 1)
    return [
        [cells.get((row, column)) for column in columns]
        for row in range(1, max(cells)[0] + 1)
    ]


@pytest.fixture(scope="module")
def feed_files(medium_tables):
    """Return the sample files that match a feed, each with its ``feed`` and, if readable, ``header`` and ``records``."""
    matched_files = []
    for file in pq.read_table(f"{medium_tables}/feed_files.parquet").to_pylist():
        for feed in STANDARD_FEEDS:
            if file["content"] and fnmatchcase(file["source_file_name"], feed.pattern):
                with suppress(ValueError, BadZipFile):
                    reader = read_csv if feed.file_format == "csv" else read_workbook
                    file["header"], *file["records"] = reader(file["content"])
                matched_files.append(
                    file
                    | {
                        "feed": feed,
                        "key": (file["reporting_period"], file["source_file_name"]),
                    }
                )
    return matched_files


def resolve_column_positions(file):
    candidate_headers = {
        field: file["feed"].headers_for(field) for field in file["feed"].aliases
    }
    return {
        field: next(
            (file["header"].index(name) for name in names if name in file["header"]),
            None,
        )
        for field, names in candidate_headers.items()
    }


def files_to_feed_tables(files, medium_tables, output_dir):
    """Write the parsed rows as feed tables and return a database for running the reference SQL on them."""
    reference_tables = ("ref_markets", "ref_teams", "ref_providers")
    tables = {
        name: pq.read_table(f"{medium_tables}/{name}.parquet").to_pylist()
        for name in reference_tables
    }
    for file in files:
        for row_num, record in enumerate(file.get("records", []), 1):
            cells = {
                field: record[index]
                for field, index in resolve_column_positions(file).items()
                if index is not None
            }
            tables.setdefault(file["feed"].name, []).append(
                file | cells | {"source_row_num": row_num}
            )
    write_tables(output_dir, tables)
    return ReferenceDatabase(str(output_dir))


def test_csv_and_xlsx_scans_match_reference(spark, medium_tables, feed_files):
    scanned_df = reports.csv_feed_scan(spark, medium_tables).union(
        reports.xlsx_feed_scan(spark, medium_tables)
    )
    assert sorted(scanned_df.collect()) == sorted(
        (*file["key"], row_num, file["header"], record)
        for file in feed_files
        for row_num, record in enumerate(file.get("records", []), 1)
    )


def test_manifest_matches_reference(spark, medium_tables, feed_files):
    manifest_df = reports.source_file_manifest(spark, medium_tables).where(
        "file_state != 'ignored'"
    )
    assert values(manifest_df, "file_id", "file_state", "row_count") == sorted(
        (
            file["file_id"],
            *(
                ("loaded", len(file["records"]))
                if "records" in file
                else ("unreadable", None)
            ),
        )
        for file in feed_files
    )


def test_header_mapping_matches_reference(spark, medium_tables, feed_files):
    mapping_df = reports.header_alias_mapping(spark, medium_tables)
    assert values(
        mapping_df,
        "reporting_period",
        "source_file_name",
        "field_name",
        "column_num - 1",
    ) == sorted(
        (*file["key"], *entry)
        for file in feed_files
        if "header" in file
        for entry in resolve_column_positions(file).items()
    )


def test_batch_and_streaming_staging_match_reference(
    spark, medium_tables, feed_files, tmp_path
):
    expected = files_to_feed_tables(feed_files, medium_tables, tmp_path).result(
        "staged_records"
    )
    assert_same_rows(
        reports.feed_file_staging(spark, medium_tables)
        .drop("raw_payload_json")
        .toArrow(),
        expected,
    )
    assert_same_rows(stream_file_ingest(spark, medium_tables).toArrow(), expected)


def test_monthly_refresh_matches_reference(spark, medium_tables, feed_files, tmp_path):
    def is_valid_period(period):
        period_files = [
            file for file in feed_files if file["reporting_period"] == period
        ]
        return len({file["feed"].name for file in period_files}) == 3 and all(
            "records" in file for file in period_files
        )

    valid_files = [
        file for file in feed_files if is_valid_period(file["reporting_period"])
    ]
    # Header-only files are counted too, even though no row references them.
    file_counts = Counter(file["reporting_period"] for file in valid_files)
    expected = [
        (
            row["reporting_period"],
            file_counts[row["reporting_period"]],
            *(row[name] for name in RUN_COUNT_COLUMNS[1:]),
        )
        for row in files_to_feed_tables(valid_files, medium_tables, tmp_path).rows(
            "history_backfill"
        )
    ]
    runs_df = monthly_refresh(spark, medium_tables)
    assert values(
        runs_df.where("run_status = 'success'"), "reporting_period", *RUN_COUNT_COLUMNS
    ) == sorted(expected)
    assert values(runs_df.where("run_status = 'failed'"), "reason") == [
        "missing_feed",
        "unreadable_file",
    ]
