"""Tests for versioned refresh runs: failures, restarts and history. Malformed input files are intentional."""

from datetime import datetime
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from tallyward.operators import controls, runs
from tallyward.operators.runs import RUN_COUNT_COLUMNS
from tallyward.plans.load import RunLoader
from tallyward.plans.refresh import backfill, refresh_from_files, replay_runs
from tallyward.queries import dimensions
from tallyward.store.warehouse import IntegrityError, Warehouse
from tests.builders import (
    make_files_table,
    frame,
    make_reference_data,
    roster,
    session_settings,
    stage,
    table,
    values,
    make_workbook_bytes,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "store"))


def logged_runs(spark, *entries):
    """Build a refresh_runs table from (period, status, start time) tuples, assigning run IDs from 1."""
    columns = ("run_id", "reporting_period", "run_status", "run_started_at")
    return table(
        spark,
        "refresh_runs",
        [
            dict(zip(columns, (run_id, *entry)))
            for run_id, entry in enumerate(entries, 1)
        ],
    )


def test_invalid_periods_fail_without_blocking_later_periods(
    spark, warehouse, tmp_path
):
    valid_files = {
        "provider_roster_a.csv": b"NPI,Market\n1,North\n",
        "onboarding_tracker_a.xlsx": make_workbook_bytes([["NPI"]]),
        "directory_audit_a.csv": b"NPI\n1\n",
    }
    files_by_period = {
        "2025-01": {"provider_roster_a.csv": b'"', "directory_audit_a.csv": b""},
        "2025-02": valid_files | {"directory_audit_b.csv": b'"'},
        "2025-03": valid_files | {"provider_roster_a.csv": b"NPI\n"},
        "2025-04": valid_files,
    }
    files_df = reduce(
        DataFrame.union,
        (
            make_files_table(spark, contents, period)
            for period, contents in files_by_period.items()
        ),
    )
    result_df = refresh_from_files(
        warehouse, files_df, make_reference_data(spark), str(tmp_path / "published")
    )
    assert values(result_df, "run_id", "run_status", "reason", *RUN_COUNT_COLUMNS) == [
        (1, "failed", "missing_feed", 0, 0, 0, 0, 0, 0),
        (2, "failed", "unreadable_file", 0, 0, 0, 0, 0, 0),
        (3, "failed", "no_events", 0, 0, 0, 0, 0, 0),
        (4, "success", None, 3, 2, 1, 5, 18, 0),
    ]
    assert (
        values(warehouse.issues.read(), "issue_type")
        == ["invalid_npi_format"] * 2 + ["missing_required_field"] * 3
    )
    assert values(warehouse.staged.read(), "run_id") == [4, 4]


def test_failed_run_is_recorded_but_not_published(spark, warehouse, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("disk full " * 100)

    backfill(warehouse, stage(spark, roster()), make_reference_data(spark))
    monkeypatch.setattr(RunLoader, "store_forecasts", raise_disk_full)
    with pytest.raises(OSError, match="disk full"):
        backfill(
            warehouse,
            stage(spark, roster(market_name="South")),
            make_reference_data(spark),
        )
    assert values(
        warehouse.ledger.runs(), "run_id", "run_status", "is_current", "length(notes)"
    ) == [
        (1, "success", True, None),
        (2, "failed", False, 500),
    ]
    assert values(warehouse.events.read(), "market_name") == ["North", "South"]
    assert values(warehouse.published(warehouse.events), "market_name") == ["North"]


def test_backfill_matches_incremental_monthly_refreshes(spark, warehouse, tmp_path):
    markets_by_period = {
        "2024-11": "NS",
        "2024-12": "S",
        "2025-02": "NSS",
        "2025-03": "N",
    }
    rows = [
        roster(period, provider_npi=str(i), market_name=market)
        for period, markets in markets_by_period.items()
        for i, market in enumerate(markets)
    ]
    staged_df = stage(spark, *rows)
    incremental_warehouse = Warehouse(spark, str(tmp_path / "stepwise"))
    backfill(warehouse, staged_df, make_reference_data(spark))
    for period in markets_by_period:
        backfill(
            incremental_warehouse, staged_df, make_reference_data(spark), period, period
        )
    assert (
        values(warehouse.forecasts.read().filter("cut_name = 'S'"), "reporting_period")[
            -1
        ]
        == "2025-03"
    )
    for name in (
        "events",
        "snapshots",
        "forecasts",
        "markets",
        "teams",
        "dates",
        "kpis",
    ):
        assert_same_rows(
            getattr(incremental_warehouse, name).read().toArrow(),
            getattr(warehouse, name).read().toArrow(),
        )


def test_restatement_changes_prior_period_values_only_for_later_runs(spark, warehouse):
    early_ts = datetime(2025, 3, 5)
    late_ts = datetime(2025, 4, 5)
    staged_df = stage(
        spark,
        roster(),
        roster(provider_npi="late", landed_at=late_ts),
        roster("2025-02"),
    )
    run_log = [
        ("2025-01", "success", early_ts),
        ("2025-02", "success", early_ts),
        ("2025-01", "running", late_ts),
    ]
    replay_runs(
        warehouse, logged_runs(spark, *run_log), staged_df, make_reference_data(spark)
    )
    initial_files = set(warehouse.snapshots.read().inputFiles())

    run_log[2:] = [
        ("2025-01", "success", late_ts),
        ("2025-02", "success", late_ts),
        ("2025-02", "failed", late_ts),
    ]
    ledger_df = replay_runs(
        warehouse, logged_runs(spark, *run_log), staged_df, make_reference_data(spark)
    )
    assert values(ledger_df.filter("is_current"), "run_id") == [3, 4]
    assert initial_files < set(warehouse.snapshots.read().inputFiles())
    totals_df = warehouse.snapshots.read().filter(
        "cut_type = 'overall' AND kpi_code = 'total_records_received'"
    )
    kpi_values = values(totals_df, "run_id", "actual_value", "prior_period_value")
    assert kpi_values == [(1, 1, None), (2, 1, 1), (3, 2, None), (4, 1, 2)]
    assert values(
        runs.find_restatements(totals_df, ledger_df), "run_id", "old_value", "new_value"
    ) == [(3, 1, 2)]


def test_integrity_check_detects_duplicate_dimension_key(warehouse):
    warehouse.add_kpis()
    warehouse.add_kpis()
    warehouse.check_integrity()
    warehouse.kpis.append(warehouse.kpis.read())
    with pytest.raises(IntegrityError, match="2 dimension rows"):
        warehouse.check_integrity()


def test_integrity_check_detects_orphaned_fact_row(spark, warehouse):
    with warehouse.ledger.attempt(["2025-01"]) as attempt:
        events = RunLoader(warehouse, attempt.open_runs).store_events(
            attempt.assign(stage(spark, roster()))
        )
        attempt.succeed({"event_row_count": events})
    with pytest.raises(IntegrityError, match="0 dimension rows"):
        warehouse.check_integrity()


def test_extract_with_mismatched_run_id_is_inconsistent(spark):
    schema = "extract_run_id bigint, run_id bigint"
    extracts = {
        "sound": [(1, 1)],
        "mixed": [(1, 1), (1, 2)],
        "unmarked": [(1, None)],
        "empty": [],
    }
    checks_df = controls.check_extracts(
        logged_runs(spark, ("2025-01", "success")),
        {name: frame(spark, schema, rows) for name, rows in extracts.items()},
    )
    consistency_by_extract = dict(values(checks_df, "extract_name", "is_consistent"))
    assert consistency_by_extract == {
        "sound": True,
        "mixed": False,
        "unmarked": False,
        "empty": True,
    }


def test_run_without_issues_is_ready(spark):
    count_exprs = (
        "3 AS source_file_count",
        "9 AS kpi_snapshot_count",
        "0 AS validation_issue_count",
    )
    run_df = logged_runs(spark, ("2025-01", "success")).selectExpr("*", *count_exprs)
    assert values(controls.assess_readiness(run_df, run_df), "tone") == ["ready"]


def test_finish_times_are_formatted_without_timezone_conversion(spark):
    dst_gap_ts = datetime(2025, 3, 9, 2, 30, 59)
    run = {"run_id": 1234, "reporting_period": "2025-02", "run_status": "success"}
    finished_run_df = table(
        spark, "refresh_runs", [run | {"run_finished_at": dst_gap_ts}]
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Chicago"}):
        run_with_counts_df = finished_run_df.selectExpr(
            "*", "3 AS source_file_count", "14 AS validation_issue_count"
        )
        description_df = controls.describe_current_runs(run_with_counts_df)
        details = [text for _, text in values(description_df, "item_num", "details")]
    assert details == [
        "Run 1,234",
        "Feb 2025",
        "Successful",
        "Mar 09, 2025 · 02:30",
        "3 file(s)",
        "14 exception(s)",
    ]


@pytest.mark.parametrize(
    ("report", "key"),
    [
        (dimensions.dim_market_upsert, "market_name"),
        (dimensions.dim_team_upsert, "team_code"),
    ],
)
def test_dimensions_have_one_row_per_member(
    spark, small_tables, small_expected, report, key
):
    events_desc = sorted(
        small_expected.rows("event_fact"),
        key=lambda event: event["reporting_period"],
        reverse=True,
    )
    first_periods = {
        event[key]: event["reporting_period"] for event in events_desc if event[key]
    }
    members = report(spark, small_tables).collect()
    assert sorted((member[key], member.first_period) for member in members) == sorted(
        first_periods.items()
    )
    assert len({member[0] for member in members} - {None}) == len(members)


def test_kpi_catalog_shows_latest_overall_values(spark, small_tables, small_expected):
    overall_rows = [
        row
        for row in small_expected.rows("kpi_snapshot")
        if row["cut_type"] == "overall"
    ]
    latest_values = {
        row["kpi_code"]: row["actual_value"]
        for row in sorted(overall_rows, key=lambda row: row["reporting_period"])
    }
    assert values(
        dimensions.kpi_catalog(spark, small_tables), "kpi_code", "actual_value"
    ) == sorted(latest_values.items())


def test_events_round_trip_through_star_schema(spark, small_tables, small_expected):
    expected = [
        (event["reporting_period"], event["roster_file"], event["roster_row"])
        + (
            event["event_date"],
            event["market_name"] or None,
            event["team_code"] or None,
        )
        for event in small_expected.rows("versioned_events")
        if event["run_id"] is None
    ]
    actual_df = dimensions.star_schema_load(spark, small_tables)
    columns = (
        "reporting_period",
        "roster_file",
        "roster_row",
        "event_date",
        "market_name",
        "team_code",
    )
    assert values(actual_df, *columns) == sorted(expected)
