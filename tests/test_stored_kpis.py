"""Tests for KPIs over stored events, where NPIs are shuffled separately from the sum aggregates."""

from itertools import product

import pytest

from tallyward.operators.events import build_events
from tallyward.operators.kpis import compute_kpi_snapshots
from tallyward.runtime import written
from tests.builders import NPI, OTHER_NPI, roster, stage
from tests.comparison import assert_same_rows
from tests.test_gathering import get_shuffle_keys


@pytest.mark.usefixtures("as_if_large")
def test_npis_are_shuffled_once_for_all_cuts_without_changing_results(spark, tmp_path):
    market_team_pairs = [
        ("North", "T1"),
        ("South", "T1"),
        ("East", "T2"),
        (None, " "),
        (" ", None),
    ]
    rows = [
        roster(provider_npi=npi, market_name=market, team_code=team)
        for npi, (market, team) in product(
            [NPI, OTHER_NPI, " ", None], market_team_pairs
        )
    ]
    staged_df = stage(
        spark, *rows, roster("2025-02"), roster("2025-03", provider_npi=None)
    )
    events_df = written(build_events(staged_df), str(tmp_path / "events"))
    snapshots_df = compute_kpi_snapshots(events_df, stored=True)
    fine_grained_shuffle_keys = [
        keys for keys in get_shuffle_keys(snapshots_df) if keys[-1] != "cut_name"
    ]
    assert fine_grained_shuffle_keys == [["provider_npi", "reporting_period"]]
    assert_same_rows(snapshots_df.toArrow(), compute_kpi_snapshots(events_df).toArrow())
