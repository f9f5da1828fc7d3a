"""Tests for the warehouse and published files after corrections, failures and tampering. All corruption is simulated."""

import shutil
from datetime import datetime
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from tallyward.operators import controls
from tallyward.operators.events import build_events
from tallyward.plans import intake, publish
from tallyward.plans.catch_up import catch_up
from tallyward.plans.refresh import refresh_from_files, replay_runs
from tallyward.plans.review import OperatingReview
from tallyward.sinks.formats import FileFormat
from tallyward.sources.drops import read_landing_files
from tallyward.store.marts import read_run_extracts
from tallyward.store.spells import StatusIntervalHistory
from tallyward.store.warehouse import Warehouse
from tests.builders import (
    make_files_table,
    make_reference_data,
    roster,
    stage,
    table,
    values,
    make_workbook_bytes,
)


def refresh(spark, root, roster_csv):
    warehouse = Warehouse(spark, str(root / "store"))
    files_df = make_files_table(spark, {"provider_roster_a.csv": roster_csv})
    return refresh_from_files(
        warehouse,
        files_df,
        make_reference_data(spark),
        str(root / "published"),
        allow_missing=True,
    ).first()


def contents(directory):
    return {
        str(path.relative_to(directory)): path.read_bytes()
        for path in directory.rglob("*")
        if path.is_file()
    }


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("refreshed")
    run = refresh(spark, root, b"NPI,Market\n1,North\n")
    output_dirs = {
        f"file:{path.parent}"
        for path in root.glob("published/**/part-*")
        if path.suffix != ".json"
    }
    assert sorted(run.output_paths) == sorted(output_dirs) and len(output_dirs) == 15
    return root


@pytest.fixture
def site(refreshed, tmp_path):
    return shutil.copytree(
        refreshed, tmp_path / "site", ignore=shutil.ignore_patterns("*.crc")
    )


@pytest.fixture
def warehouse(spark, site):
    return Warehouse(spark, str(site / "store"))


def test_publish_failure_fails_run_and_preserves_existing_files(
    spark, site, warehouse, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("disk full")

    files_before = contents(site / "published")
    monkeypatch.setattr(
        publish,
        "text_format",
        lambda column: FileFormat("txt", column, raise_disk_full),
    )
    with pytest.raises(PythonException, match="disk full"):
        refresh(spark, site, b"NPI,Market\n2,South\n")
    assert values(
        warehouse.ledger.runs(), "run_id", "run_status", "is_current", "notes"
    ) == [
        (1, "success", True, None),
        (2, "failed", False, "OSError: disk full"),
    ]
    files_after = contents(site / "published")
    assert files_before.items() <= files_after.items() and all(
        name.startswith("versions/") for name in files_after.keys() - files_before
    )


def test_catch_up_refreshes_only_stale_periods_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    on_time_rows = [roster("2024-12"), roster("2025-01"), roster("2025-02")]
    staged_df = stage(
        spark,
        *on_time_rows,
        roster(market_name="South", landed_at=datetime(2025, 6, 1)),
        roster("2025-03"),
    )
    run_fields = {"run_status": "success", "run_started_at": datetime(2025, 3, 5)}
    run_log_df = table(
        spark,
        "refresh_runs",
        [
            row | run_fields | {"run_id": run_id}
            for run_id, row in enumerate(on_time_rows, 1)
        ],
    )
    warehouse = Warehouse(spark, str(tmp_path))
    replay_runs(warehouse, run_log_df, staged_df, make_reference_data(spark))

    freshness_df = catch_up(warehouse, staged_df, make_reference_data(spark))
    assert values(
        freshness_df, "reporting_period", "old_run_id", "unseen_rows", "reason"
    ) == [
        ("2024-12", 1, 0, "up_to_date"),
        ("2025-01", 2, 1, "late_rows"),
        ("2025-02", 3, 0, "stale_history"),
        ("2025-03", None, 1, "never_refreshed"),
    ]
    monkeypatch.setattr("tallyward.plans.catch_up.build_events", None)
    assert (
        values(catch_up(warehouse, staged_df, make_reference_data(spark)), "reason")
        == ["up_to_date"] * 4
    )
    assert values(warehouse.ledger.current(), "run_id") == [1, 4, 5, 6]


def test_file_from_another_run_makes_extract_inconsistent(site, warehouse):
    warehouse.events.append(
        warehouse.events.read().drop("run_id").selectExpr("*", "2 AS run_id")
    )
    partition_dir = (
        site / "store" / "fact_provider_ops_event" / "reporting_period=2025-01"
    )
    shutil.copy(next(partition_dir.glob("run_id=2/part-*")), partition_dir / "run_id=1")
    checks_df = controls.check_extracts(
        warehouse.ledger.successful(), read_run_extracts(warehouse)
    )
    assert values(
        checks_df.filter("NOT is_consistent"), "run_id", "extract_name", "row_count"
    ) == [(1, "events", 2)]


def test_modified_export_fails_parity_and_missing_export_is_not_ready(
    spark, site, warehouse
):
    (summary_path,) = site.glob("published/versions/*/*/report_pack/summary/part-*")
    summary_table = pq.ParquetFile(summary_path).read()
    rows = summary_table.to_pylist()
    rows[0]["actual_value"] += 1e-6
    pq.write_table(pa.Table.from_pylist(rows, summary_table.schema), summary_path)
    exported_df = publish.read_exported_summary(spark, str(site / "published"))
    parity_df = controls.check_export_parity(
        warehouse.ledger.successful(), warehouse.snapshots.read(), exported_df
    )
    assert values(parity_df, "export_available", "differing_kpis", "parity") == [
        (True, 1, False)
    ]

    summary_path.unlink()
    assert (
        OperatingReview(warehouse, str(site / "published"), "2025-01")
        .trust()
        .first()
        .trust_label
        == "Not ready"
    )


def test_remerging_loaded_period_preserves_earlier_history(spark, tmp_path):
    def merge_and_read_intervals(*rows):
        history.merge_month(build_events(stage(spark, *rows)), "2025-03")
        return values(
            history.read("2025-03"),
            "first_period",
            "last_period",
            "team_code",
            "month_count",
        )

    history = StatusIntervalHistory(spark, str(tmp_path / "spells"))
    history.load(
        build_events(
            stage(spark, roster("2025-01"), roster("2025-02"), roster("2025-03"))
        )
    )
    assert merge_and_read_intervals(roster("2025-03")) == [
        ("2025-01", "2025-03", "T1", 3)
    ]
    closed_interval = ("2025-01", "2025-02", "T1", 2)
    assert merge_and_read_intervals(roster("2025-03", team_code="T2")) == [
        closed_interval,
        ("2025-03", "2025-03", "T2", 1),
    ]
    assert merge_and_read_intervals() == [closed_interval]


def test_precheck_needs_no_reference_data_and_clears_issues_for_corrected_period(
    spark, tmp_path
):
    def run_precheck(npi, period):
        # The unknown market, missing case owner and premature audit are logged only by a full refresh.
        source_files = {
            "provider_roster_a.csv": f"NPI,Market,Roster Status\n{npi},Nowhere,pending\n".encode(),
            "onboarding_tracker_a.xlsx": make_workbook_bytes(
                [tracker_header, ["1234567893", "Nowhere", "pending"]]
            ),
            "directory_audit_a.csv": b"NPI,Market,Directory Status\n1234567893,Nowhere,published\n",
        }
        issues_df = intake.precheck_files(
            make_files_table(spark, source_files, period), str(tmp_path)
        )
        return values(issues_df, "reporting_period", "row_identifier", "issue_type")

    tracker_header = ["NPI", "Market", "Onboarding Stage"]
    january_issue = ("2025-01", "provider_roster_a.csv:1", "invalid_npi_format")
    february_issue = ("2025-02", "provider_roster_a.csv:1", "invalid_npi_checksum")
    assert run_precheck("123", "2025-01") == [january_issue]
    assert run_precheck("1234567890", "2025-02") == [january_issue, february_issue]
    assert run_precheck("1234567893", "2025-01") == [february_issue]


def test_manifest_marks_empty_and_hidden_files_as_ignored(spark, tmp_path):
    landing_files = {
        ".lock": b"x",
        "_notes": b"x",
        "provider_roster_a b+c.csv": b"NPI\n1\n",
        "provider_roster_b.csv": b"",
    }
    (tmp_path / "drops" / "2025-01").mkdir(parents=True)
    for name, content in landing_files.items():
        (tmp_path / "drops" / "2025-01" / name).write_bytes(content)
    manifest_df = intake.write_manifest(
        read_landing_files(spark, str(tmp_path / "drops")), str(tmp_path / "manifest")
    )
    assert values(
        manifest_df, "source_file_name", "file_state", "byte_count", "row_count"
    ) == [
        (".lock", "ignored", 1, None),
        ("_notes", "ignored", 1, None),
        ("provider_roster_a b+c.csv", "loaded", 6, 1),
        ("provider_roster_b.csv", "ignored", 0, None),
    ]
