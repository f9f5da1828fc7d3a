"""Tests for concurrent writers that coordinate only through storage: threads, processes and crash recovery."""

import os
import shutil
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest

from tallyward.operators.runs import RUN_COUNT_COLUMNS
from tallyward.plans.publish import complete_pending_publications
from tallyward.plans.refresh import refresh_from_staged
from tallyward.queries.refresh import overlapping_refreshes
from tallyward.sinks.published import PublishedFolder
from tallyward.store.journal import CommitLog, MultiWriterTable
from tallyward.store.ledger import RunAttempt
from tallyward.store.warehouse import Warehouse
from tests.builders import (
    make_feed_tables,
    frame,
    make_hadoop_only_path,
    onboarding,
    make_reference_data,
    roster,
    stage,
    values,
    read_published_files,
)
from tests.odd_tables import write_tables

CLAIM_SCRIPT = """
import sys
from tallyward.runtime import build_session
from tallyward.store.warehouse import Warehouse

ledger = Warehouse(build_session("local[1]"), sys.argv[1]).ledger
print(*ledger.claim(1), flush=True)
print(*(run_id for _ in range(25) for run_id in ledger.claim(2)))
"""


def test_run_ids_are_unique_across_processes(spark, tmp_path):
    ledger = Warehouse(spark, str(tmp_path)).ledger
    parent_run_ids = []
    env = os.environ | {"PYTHONPATH": str(Path(__file__).parents[1])}
    command = [sys.executable, "-c", CLAIM_SCRIPT, tmp_path]
    with subprocess.Popen(
        command, cwd=tmp_path, env=env, stdout=subprocess.PIPE, text=True
    ) as child:
        child_run_ids = [int(child.stdout.readline())]
        while child.poll() is None:
            parent_run_ids += ledger.claim(3)
        child_run_ids += map(int, child.stdout.read().split())
    assert len(child_run_ids) == 51 and min(parent_run_ids) < max(child_run_ids)
    assert sorted(parent_run_ids + child_run_ids) == list(
        range(1, len(parent_run_ids) + 52)
    )
    ledger.reserve_up_to(10**6)
    assert ledger.claim(1) == range(10**6 + 1, 10**6 + 2)


def test_commit_log_prevents_lost_updates(spark, tmp_path):
    def increment(commit_log):
        return commit_log.append(
            lambda previous: {"count": (previous or {"count": 0})["count"] + 1}
        )["count"]

    with ThreadPoolExecutor(8) as pool:
        assert sorted(
            pool.map(increment, [CommitLog(spark, str(tmp_path / "counter"))] * 70)
        ) == list(range(1, 71))
    assert (
        increment(CommitLog(spark, f"{make_hadoop_only_path(spark, tmp_path)}/counter"))
        == 71
    )
    assert len(list(tmp_path.glob("counter/*.json"))) == 71 and not list(
        tmp_path.glob("counter/.offer*")
    )


def test_multi_writer_table_deduplicates_keys_and_compacts_segments(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyward.store.journal._MAX_SEGMENTS", 3)
    frame(spark, "id bigint", [(-1,), (0,)]).write.parquet(str(tmp_path / "plain"))
    table = MultiWriterTable(spark, str(tmp_path / "plain"), "id bigint")
    initial_snapshot_df = table.read()
    with ThreadPoolExecutor(4) as pool:
        list(
            pool.map(
                lambda start: table.append_unseen(spark.range(start, start + 4), "id"),
                range(0, 12, 3),
            )
        )
    table.append_unseen(spark.range(5), "id")
    assert values(table.read(), "id") == list(range(-1, 13))
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3
    assert (
        values(initial_snapshot_df, "id") == [-1, 0]
        and len(list(tmp_path.glob("plain/segment-*"))) == 4
    )


def test_refreshes_proceed_after_writer_crash_and_complete_pending_publications(
    spark, tmp_path, monkeypatch
):
    def refresh(root, period):
        warehouse = Warehouse(spark, str(root / "store"))
        refresh_from_staged(
            warehouse,
            stage(spark, roster(period)),
            make_reference_data(spark),
            str(root / "out"),
            [period],
        )
        return warehouse

    def finish_with_snapshots(attempt, results):
        shutil.copytree(tmp_path / "live", tmp_path / "before")
        original_finish(attempt, results)
        shutil.copytree(tmp_path / "live", tmp_path / "after")

    original_finish = RunAttempt.finish
    with monkeypatch.context() as patcher:
        patcher.setattr(RunAttempt, "finish", finish_with_snapshots)
        refresh(tmp_path / "live", "2025-01")

    warehouse = refresh(tmp_path / "before", "2025-02")
    assert values(warehouse.ledger.runs(), "run_id", "run_status") == [
        (1, "running"),
        (2, "success"),
    ]
    assert values(warehouse.published(warehouse.events), "run_id") == [2]
    assert PublishedFolder(spark, str(tmp_path / "before/out")).periods() == ["2025-02"]

    folder = PublishedFolder(spark, str(tmp_path / "after/out"))
    assert folder.periods() == []
    complete_pending_publications(
        Warehouse(spark, str(tmp_path / "after/store")), folder
    )
    previews = [
        read_published_files(
            tmp_path / subdir / "out", "2025-01", "commentary_preview.txt"
        )
        for subdir in ("live", "after")
    ]
    assert (
        previews[0] == previews[1] != [] and folder.current().damaged_files().isEmpty()
    )


@pytest.fixture
def drill(spark, tmp_path, monkeypatch):
    """Return the warehouse and published folder used by `overlapping_refreshes`, redirected to known paths."""
    warehouse = Warehouse(spark, str(tmp_path / "store"))
    monkeypatch.setattr(
        "tallyward.queries.refresh.empty_warehouse", lambda _: warehouse
    )
    monkeypatch.setattr(
        "tallyward.queries.refresh.scratch_path", lambda *_: str(tmp_path / "out")
    )
    return warehouse, PublishedFolder(spark, str(tmp_path / "out"))


def test_concurrent_refreshes_are_isolated_and_do_not_duplicate_rows(
    spark, small_tables, small_expected, drill
):
    warehouse, folder = drill
    runs = sorted(
        overlapping_refreshes(spark, small_tables).collect(), key=lambda run: run.run_id
    )
    expected_counts = {
        row["reporting_period"]: row for row in small_expected.rows("history_backfill")
    }
    snapshots = small_expected.rows("kpi_snapshot")
    assert [run.run_id for run in runs] == list(range(1, len(expected_counts) + 3))
    assert sorted(run.run_label for run in runs[-3:]) == [
        "complete",
        "on_time",
        "repeat",
    ]
    for run in (run for run in runs if run.run_label != "on_time"):
        assert [run[name] for name in RUN_COUNT_COLUMNS] == [
            expected_counts[run.reporting_period][name] for name in RUN_COUNT_COLUMNS
        ]
        period_values = [
            row["actual_value"]
            for row in snapshots
            if row["reporting_period"] == run.reporting_period
        ]
        assert run.actual_total == pytest.approx(sum(period_values))

    (on_time_run,) = (run for run in runs if run.run_label == "on_time")
    year, month = map(int, on_time_run.reporting_period.split("-"))
    cutoff = datetime(year + month // 12, month % 12 + 1, 6)
    rows = [
        row
        for row in small_expected.rows("staged_records")
        if row["reporting_period"] == on_time_run.reporting_period
    ]
    assert on_time_run.staged_row_count == sum(
        row["landed_at"] < cutoff for row in rows
    )
    warehouse.check_integrity()
    current_run_ids = {
        run.reporting_period: run.run_id for run in runs[-3:] if run.is_current
    }
    assert {
        period: folder.manifest(period)["run_id"] for period in folder.periods()
    } == current_run_ids
    exported_df = (
        folder.current().read_csv("fact_kpi_snapshot.csv", ["run_id"]).distinct()
    )
    assert values(exported_df, "bigint(run_id)") == sorted(current_run_ids.values())


def test_refresh_without_roster_fails_while_concurrent_refresh_succeeds(
    spark, tmp_path, drill
):
    write_tables(tmp_path, {})
    assert overlapping_refreshes(spark, str(tmp_path)).isEmpty()
    rows = [
        onboarding(landed_at=datetime(2025, 2, 5, 23, 59)),
        roster(landed_at=datetime(2025, 2, 6)),
    ]
    write_tables(
        tmp_path,
        {
            name: feed_df.toArrow().to_pylist()
            for name, feed_df in make_feed_tables(spark, rows).items()
        },
    )
    runs_df = overlapping_refreshes(spark, str(tmp_path))
    assert values(
        runs_df,
        "run_label",
        "run_status",
        "is_current",
        "staged_row_count",
        "actual_total > 0",
    ) == [
        ("complete", "success", True, 2, True),
        ("on_time", "failed", False, 0, False),
    ]
