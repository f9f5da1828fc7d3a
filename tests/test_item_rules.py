"""Tests that item-level validation rules reuse the shuffle of row-level rules on large inputs."""

from itertools import product

import pytest

from tallyward.operators import validation
from tallyward.operators.events import build_events
from tests.builders import (
    NPI,
    OTHER_NPI,
    audit,
    onboarding,
    make_reference_data,
    roster,
    stage,
    values,
)
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("with_events", [False, True])
def test_reshuffles_only_items_with_blank_key(spark, request, monkeypatch, with_events):
    def items_spy(df, *args):
        reshuffled_keys.update(values(df, "provider_npi", "market_name"))
        return original_items(df, *args)

    keys = set(product([NPI, OTHER_NPI, " ", None], ["North", None]))
    base_rows = [
        roster(workflow_status="pending", team_code="T9"),
        audit(),
        audit(),
        audit(workflow_status=None),
    ]
    base_rows += [
        onboarding(workflow_status="pending", received_date="2024-01-05"),
        audit(),
    ]
    rows = [
        row | {"provider_npi": npi, "market_name": market}
        for npi, market in keys
        for row in base_rows
    ]
    staged_df = stage(spark, *rows)
    reference = make_reference_data(spark, [{"provider_npi": NPI, "team_code": "T1"}])
    events_df = build_events(staged_df) if with_events else None
    expected = validation.issue_log(staged_df, events_df, reference).toArrow()
    item_issue_types = {
        "audit_onboarding_mismatch",
        "unexpected_status_transition",
        "stale_backlog_record",
    }
    assert item_issue_types < set(expected["issue_type"].to_pylist())

    reshuffled_keys = set()
    original_items = validation._items
    request.getfixturevalue("as_if_large")
    monkeypatch.setattr(validation, "_items", items_spy)
    assert_same_rows(
        validation.issue_log(staged_df, events_df, reference).toArrow(), expected
    )
    assert len(reshuffled_keys) == 6 and not any(map(all, reshuffled_keys))
