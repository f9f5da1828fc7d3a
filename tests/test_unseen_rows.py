"""Rows that landed after the last run for their reporting period are filtered out before any shuffle."""

import pytest

from tallyward.queries import inputs
from tests.builders import roster, stage, table, values
from tests.test_gathering import FIRST, SECOND


@pytest.mark.parametrize(
    ("report", "operator"), [("issues", "issue_log"), ("lean_events", "build_events")]
)
def test_operators_receive_only_rows_visible_to_a_run_without_duplicates(
    spark, small_tables, monkeypatch, report, operator
):
    successful_run = {
        "reporting_period": "2025-01",
        "run_status": "success",
        "run_started_at": FIRST,
    }
    failed_run = successful_run | {
        "run_id": 3,
        "run_status": "failed",
        "run_started_at": SECOND,
    }
    run_inputs = inputs.RunInputs(spark, small_tables)
    run_inputs.logged_runs = table(
        spark,
        "refresh_runs",
        [successful_run | {"run_id": 1}, successful_run | {"run_id": 2}, failed_run],
    )
    run_inputs._all_rows = stage(
        spark, roster(landed_at=FIRST), roster(landed_at=SECOND), roster("2024-12")
    )
    monkeypatch.setattr(inputs, operator, lambda df, *args, **kwargs: df)
    assert values(getattr(run_inputs, report), "source_row_num") == [1]
