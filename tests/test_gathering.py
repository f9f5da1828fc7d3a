"""Tests that shuffles are minimal and shared across runs, and that results match replicating rows per run first."""

import re
from datetime import datetime
from functools import partial

import pytest

from tallyward.operators.runs import rows_seen_by
from tallyward.operators.validation import issue_log
from tallyward.plans.intake import write_issue_log
from tallyward.queries.inputs import Inputs
from tallyward.store.table import Table
from tests.builders import (
    NPI,
    audit,
    frame,
    onboarding,
    make_reference_data,
    roster,
    stage,
)
from tests.comparison import assert_same_rows

FIRST = datetime(2025, 2, 3, 8)
SECOND = datetime(2025, 2, 9)


def get_shuffle_keys(df):
    """Return the hash partitioning keys of each shuffle in the physical plan of ``df``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"\bExchange hashpartitioning\((.*), \d+\)", plan)
    ]


def capture_write_shuffle_keys(monkeypatch):
    """Return a dict that records the shuffle keys of each table's latest write from now on, by directory name."""

    def spy_writer(table, *args):
        writer = original_writer(table, *args)
        keys_by_table[table.path.rpartition("/")[2]] = get_shuffle_keys(writer._df)
        return writer

    keys_by_table, original_writer = {}, Table._writer
    monkeypatch.setattr(Table, "_writer", spy_writer)
    return keys_by_table


def make_late_skew_data(spark):
    """Return staged rows and two runs, where late-arriving rows skew two keys in the second run only."""
    early_rows = [
        roster(),
        roster(provider_npi=" ", workflow_status="pending"),
        audit(provider_npi=None),
        onboarding(),
    ]
    early_rows += [roster(market_name="South", provider_name="Ada Other")] * 2
    late_rows = [
        roster(landed_at=SECOND),
        audit(provider_npi=None, landed_at=SECOND),
    ] * 16_500
    late_rows += [roster(market_name="South", landed_at=SECOND)]
    schema = "run_id bigint, reporting_period string, run_started_at timestamp_ntz"
    return stage(spark, *early_rows, *late_rows), frame(
        spark, schema, [(1, "2025-01", FIRST), (2, "2025-01", SECOND)]
    )


@pytest.mark.usefixtures("as_if_large")
def test_large_issue_log_uses_one_shuffle_for_provider_lookup_and_duplicate_check(
    spark, odd_tables, tmp_path, monkeypatch
):
    keys_by_table = capture_write_shuffle_keys(monkeypatch)
    write_issue_log(Inputs(spark, odd_tables).issues, str(tmp_path / "log"))
    assert ["provider_npi"] in keys_by_table["log"] and [
        "reporting_period"
    ] not in keys_by_table["log"]
    assert not any("workflow_status" in keys for keys in keys_by_table["log"])


def test_per_run_issues_match_baseline_when_late_rows_cause_skew(spark, request):
    staged_df, runs_df = make_late_skew_data(spark)
    reference = make_reference_data(
        spark, [{"provider_npi": NPI, "provider_name": "Ada Quill"}]
    )
    expected = issue_log(rows_seen_by(runs_df, staged_df), None, reference).toArrow()
    request.getfixturevalue("as_if_large")
    assert_same_rows(
        issue_log(
            staged_df, None, reference, per_run=partial(rows_seen_by, runs_df)
        ).toArrow(),
        expected,
    )
