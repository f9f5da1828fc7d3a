"""Tests for shuffles and sorts in warehouse load plans."""

from functools import partial

import pytest

from tallyward.operators.events import build_events
from tallyward.operators.gathering import ShuffleStrategy
from tallyward.operators.runs import rows_seen_by
from tallyward.queries.inputs import Inputs, empty_warehouse
from tallyward.queries.refresh import run_ledger
from tests.builders import session_settings
from tests.comparison import assert_same_rows
from tests.test_gathering import make_late_skew_data, capture_write_shuffle_keys

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_replay_shuffles_once_for_all_runs_without_reshuffling_on_write(
    spark, odd_tables, odd_expected, monkeypatch
):
    shuffle_keys_by_table = capture_write_shuffle_keys(monkeypatch)
    assert_same_rows(
        run_ledger(spark, odd_tables).toArrow(), odd_expected.result("run_ledger")
    )
    assert shuffle_keys_by_table["fact_provider_ops_event"] == [
        ["reporting_period", "_bucket"]
    ]
    assert not any(
        "run_id" in keys for keys in shuffle_keys_by_table["fact_validation_issue"]
    )


def test_preaggregating_skewed_items_before_shuffle_preserves_events(spark):
    staged_df, runs = make_late_skew_data(spark)
    strategy = ShuffleStrategy.of(staged_df, partial(rows_seen_by, runs))
    assert [df.count() for df in strategy.divided(staged_df)] == [4, 33_003]
    expected_df = build_events(rows_seen_by(runs, staged_df))
    assert_same_rows(
        build_events(staged_df, gathering=strategy).toArrow(), expected_df.toArrow()
    )


@pytest.mark.parametrize(("given", "in_force"), [("0", "48"), ("5", "5")])
def test_load_enables_concurrent_writers_unless_already_configured(
    spark, given, in_force
):
    with session_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": given}):
        empty_warehouse(spark)
        assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == in_force


def test_candidate_structs_are_built_after_shuffle(spark, odd_tables):
    staged_df = Inputs(spark, odd_tables).staged
    node = (
        build_events(staged_df, gathering=ShuffleStrategy.of(staged_df))
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    while node.nodeName() != "RepartitionByExpression":
        node = node.children().head()
    shuffle_schema = node.schema().toDDL()
    assert (
        "provider_name" in shuffle_schema
        and "STRUCT" not in shuffle_schema
        and "address_line" not in shuffle_schema
    )
