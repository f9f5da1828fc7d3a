"""Tests for discovering, decoding and staging landing files. The malformed files here are corrupted on purpose."""

import json
from datetime import date

from tallyward import Feed, Settings
from tallyward.plans.intake import scan_files
from tallyward.sources.drops import plan_refresh, read_landing_files
from tallyward.sources.feed_files import (
    RECORDS_PER_CHUNK,
    decode_files,
    build_file_manifest,
    build_header_mapping,
    stage_files,
)
from tests.builders import make_csv_bytes, make_files_table, values, make_workbook_bytes


def test_columns_are_mapped_from_each_file_header(spark):
    chunks_df = decode_files(
        make_files_table(
            spark,
            {
                "provider_roster_a.csv": b"NPI,Market,County,Notes,NPI\n 1 ,North,,N/A,9\n",
                "provider_roster_b.csv": b"Market,npi,Effective Date,provider_npi\nSouth,8,3/7/2025,2\n",
                "onboarding_tracker_.xlsx": make_workbook_bytes(
                    [["County", "NPI"], ["East", "3"]]
                ),
            },
        )
    )
    staged_df = stage_files(chunks_df)
    assert values(staged_df, "provider_npi", "market_name", "effective_date") == [
        ("1", None, None),
        ("2", "South", date(2025, 3, 7)),
        ("3", None, None),
    ]
    payload = staged_df.filter("provider_npi = '1'").first().raw_payload_json
    assert json.loads(payload) == {"NPI": " 1 ", "Market": "North"}
    market_mapping_df = build_header_mapping(chunks_df).filter(
        "field_name = 'market_name'"
    )
    assert values(market_mapping_df, "source_header", "column_num") == [
        (None, None),
        ("County", 3),
        ("Market", 1),
    ]


def test_manifest_accounts_for_every_file(spark):
    contents = {
        "provider_roster_ok.csv": b"NPI\n1\n1\n",
        "provider_roster_header.csv": b"NPI",
        "provider_roster_zero.csv": b"",
        "PROVIDER_ROSTER_A.CSV": b"NPI\n1\n",
        "provider_roster_ok.csv.bak": b"NPI\n1\n",
        "provider_roster_blank.csv": b"\n\n",
        "onboarding_tracker_cut.xlsx": b"PK",
    }
    manifest_df = build_file_manifest(decode_files(make_files_table(spark, contents)))
    assert values(
        manifest_df, "file_id", "file_state", "source_file_type", "row_count"
    ) == [
        (1, "loaded", "provider_roster", 2),
        (2, "loaded", "provider_roster", 0),
        (3, "ignored", None, None),
        (4, "ignored", None, None),
        (5, "ignored", None, None),
        (6, "unreadable", "provider_roster", None),
        (7, "unreadable", "onboarding_tracker", None),
    ]


def test_multi_chunk_files_preserve_row_numbers_or_are_rejected_entirely(
    spark, tmp_path
):
    row_count = 100 * RECORDS_PER_CHUNK + 7
    large_csv = make_csv_bytes(
        [["NPI"], *([str(row_num)] for row_num in range(1, row_count + 1))]
    )
    files_df = make_files_table(
        spark,
        {
            "provider_roster_a.csv": large_csv,
            "provider_roster_b.csv": large_csv + b"too,wide",
        },
    )
    cells_df = scan_files(files_df, str(tmp_path / "unreadable"))
    assert values(cells_df, "source_row_num", "cells[0]") == [
        (row_num, str(row_num)) for row_num in range(1, row_count + 1)
    ]
    assert values(
        spark.read.json(str(tmp_path / "unreadable")), "source_file_name"
    ) == ["provider_roster_b.csv"]


def test_patterns_formats_and_aliases_come_from_settings(spark):
    settings = Settings(
        feeds=(
            Feed("provider_roster", "list (*).xlsx", "xlsx", {"provider_npi": ("Id",)}),
        )
    )
    files_df = make_files_table(
        spark,
        {
            "list (1).xlsx": make_workbook_bytes([["Id"], ["7"]]),
            "provider_roster_a.csv": b"NPI\n8",
        },
    )
    assert values(
        stage_files(decode_files(files_df, settings), settings), "provider_npi"
    ) == ["7"]


def test_plan_reports_missing_feeds_in_period_directories(spark, tmp_path):
    file_names = [
        "provider_roster_b 100%.csv",
        "provider_roster_B.csv",
        "onboarding_tracker_a.xlsx",
        "directory_audit_.csv",
    ]
    for dir_name, dir_files in {
        "2025-01": file_names,
        "2025-02": file_names[:3],
        "archive": file_names,
    }.items():
        (tmp_path / dir_name).mkdir()
        for name in dir_files:
            (tmp_path / dir_name / name).write_text("NPI")
    files_df = read_landing_files(spark, str(tmp_path))
    plan_df = plan_refresh(files_df)
    assert values(
        plan_df.filter("file_count = 2"),
        "reporting_period",
        "first_file",
        "last_file",
        "period_ready",
    ) == [
        ("2025-01", "provider_roster_B.csv", "provider_roster_b 100%.csv", True),
        ("2025-02", "provider_roster_B.csv", "provider_roster_b 100%.csv", False),
    ]
    assert values(
        plan_df.filter("is_missing"), "reporting_period", "source_file_type"
    ) == [("2025-02", "directory_audit")]
    assert (
        values(plan_refresh(files_df, ["2025-03"]), "reporting_period", "is_missing")
        == [("2025-03", True)] * 3
    )
