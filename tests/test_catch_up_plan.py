"""Tests for which events a catch-up builds to detect stale periods."""

from tallyward.keys import collect_periods
from tallyward.operators.events import build_events
from tallyward.operators.kpis import compute_kpi_snapshots
from tallyward.operators.series import with_variance
from tallyward.plans.catch_up import assess_period_staleness
from tallyward.plans.load import RunLoader
from tallyward.store.warehouse import Warehouse
from tests.builders import roster, stage, table, values
from tests.test_gathering import FIRST, SECOND


def test_late_periods_are_merged_only_if_followed_by_period_without_late_rows(
    spark, tmp_path, monkeypatch
):
    def spy_build_events(df, *args):
        merged_periods.extend(collect_periods(df))
        return build_events(df, *args)

    merged_periods = []
    warehouse = Warehouse(spark, str(tmp_path))
    run = {
        "run_id": 1,
        "reporting_period": "2024-12",
        "run_status": "success",
        "run_started_at": FIRST,
    }
    warehouse.ledger.adopt(table(spark, "refresh_runs", [run]))
    snapshots_df = with_variance(
        compute_kpi_snapshots(build_events(stage(spark, roster("2024-12"))))
    )
    RunLoader(warehouse, {1: "2024-12"}).store_snapshots(
        snapshots_df.selectExpr("*", "1L AS run_id")
    )
    staged_df = stage(
        spark,
        roster("2024-11", landed_at=SECOND),
        roster("2024-12"),
        roster("2025-01", landed_at=SECOND),
    )
    monkeypatch.setattr("tallyward.plans.catch_up.build_events", spy_build_events)
    assert values(
        assess_period_staleness(warehouse, staged_df), "reporting_period", "reason"
    ) == [
        ("2024-11", "never_refreshed"),
        ("2024-12", "stale_history"),
        ("2025-01", "never_refreshed"),
    ]
    assert merged_periods == ["2024-11"]
