"""Tests for the data that the KPI stream caches and keeps in its state store."""

from tallyward.operators.events import EVENT_STATE_COLUMNS
from tallyward.operators.staging import stage_feeds
from tallyward.runtime import cached
from tallyward.streaming.kpis import KpiMaintenance
from tallyward.streaming.replay import replay
from tests.builders import audit, make_feed_tables, onboarding, roster, values


def test_text_unused_by_events_is_pruned_from_state_and_cache(
    spark, tmp_path, monkeypatch
):
    def cache_spy(df):
        cached_columns.append(set(df.columns))
        return cached(df)

    cached_columns = []
    job = KpiMaintenance(spark, str(tmp_path))
    monkeypatch.setattr("tallyward.streaming.kpis.cached", cache_spy)
    rows = [
        roster(),
        onboarding(owner_name="Owner"),
        audit(audit_result="pass", audit_issue_type="long " * 500),
    ]
    replay(job, make_feed_tables(spark, rows), "landed_at", stage_feeds, deliveries=1)

    assert cached_columns[0] == {"reporting_period", *EVENT_STATE_COLUMNS, "batch_id"}
    state_df = spark.read.format("statestore").load(
        str(tmp_path / "_progress" / "KpiMaintenance")
    )
    ((_, onboarding_state, audit_state),) = [
        entry.value for entry in state_df.collect()
    ]
    assert (onboarding_state.owner_name, audit_state.audit_issue_type) == (None, "")
    assert values(job.events(), "qa_issue_flag") == [True]
