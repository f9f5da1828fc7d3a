"""Tests for the shuffle keys of reports built from logged runs."""

import pytest

from tallyward.operators.events import build_events, mask_free_text
from tallyward.queries.inputs import RunInputs
from tests.comparison import assert_same_rows
from tests.test_gathering import get_shuffle_keys


@pytest.mark.usefixtures("as_if_large")
def test_rows_are_replicated_per_run_only_after_shuffle(spark, odd_tables):
    inputs = RunInputs(spark, odd_tables)
    assert not any(
        "run_id" in keys
        for df in (inputs.lean_events, inputs.issues)
        for keys in get_shuffle_keys(df)
    )
    assert_same_rows(
        inputs.lean_events.toArrow(),
        build_events(mask_free_text(inputs.staged)).toArrow(),
    )


@pytest.mark.usefixtures("as_if_large")
def test_materialized_events_share_one_npi_shuffle_across_all_cuts(spark, odd_tables):
    snapshots_df = RunInputs(spark, odd_tables, save_events=True).snapshots
    assert ["provider_npi", "reporting_period"] in get_shuffle_keys(snapshots_df)
    assert_same_rows(
        snapshots_df.toArrow(), RunInputs(spark, odd_tables).snapshots.toArrow()
    )
