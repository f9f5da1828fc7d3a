"""Tests for commentary drafting and review. All model responses and people here are fictional."""

import json
from datetime import datetime

import pytest

from tallyward.operators.drafts import validate_responses, with_refusals
from tallyward.plans.drafting import (
    TextModel,
    draft_commentary,
    draft_from_recorded_responses,
)
from tallyward.plans.publish import load_current_facts
from tallyward.plans.refresh import backfill
from tallyward.store.drafts import DraftStore
from tallyward.store.table import KeyedTable
from tallyward.store.warehouse import Warehouse
from tests.builders import LANDED_AT, make_reference_data, roster, stage, table, values

VALID_RESPONSE = '{"executive_summary": "Fine."}'


def make_responses(spark, texts, run_id=1):
    metadata = {
        "run_id": run_id,
        "model_provider": "acme",
        "model_name": "scribe",
        "created_at": LANDED_AT,
    }
    rows = [
        metadata | {"draft_id": draft_id, "response_json": text}
        for draft_id, text in enumerate(texts, 1)
    ]
    return table(spark, "draft_responses", rows)


def runs(spark):
    return table(
        spark,
        "refresh_runs",
        [{"run_id": 1, "reporting_period": "2025-01", "run_status": "success"}],
    )


def make_review_requests(spark, *entries):
    """Build review requests from tuples of review ID, draft ID, status, day of month and optional reviewer."""
    columns = ("review_id", "draft_id", "review_status", "reviewed_at", "reviewer_name")
    rows = [
        dict(zip(columns, (*entry[:3], datetime(2025, 2, entry[3]), *entry[4:])))
        for entry in entries
    ]
    return table(spark, "draft_reviews", rows)


@pytest.fixture
def store(spark, tmp_path):
    draft_store = DraftStore(spark, str(tmp_path))
    draft_store.add_responses(
        make_responses(spark, [VALID_RESPONSE, VALID_RESPONSE, "junk"]), runs(spark)
    )
    return draft_store


def test_malformed_or_mistyped_responses_are_invalid(spark):
    malformed = [None, "", "null", '"text"', f"[{VALID_RESPONSE}]", VALID_RESPONSE[:-1]]
    malformed += [VALID_RESPONSE.replace('"', "'"), VALID_RESPONSE.replace(".", "\t")]
    malformed += [
        VALID_RESPONSE + suffix
        for suffix in (
            " ok",
            "}",
            "]",
            VALID_RESPONSE,
            f",{VALID_RESPONSE}",
            ', "more": 1',
        )
    ]
    malformed += [
        VALID_RESPONSE.replace("}", suffix)
        for suffix in (",}", ', "score": NaN}', ', "deep": [1,]}')
    ]
    mistyped = [
        {},
        {"Executive_Summary": "a"},
        *({"executive_summary": value} for value in (None, 1, True, ["a"], {})),
    ]
    invalid_risks = (None, "a", '["a"]', {}, [1], ["a", None], [["a"]])
    mistyped += [{"executive_summary": "a", "risks": value} for value in invalid_risks]
    texts = malformed + [json.dumps(document) for document in mistyped]
    validated_df = validate_responses(make_responses(spark, texts), runs(spark))
    assert dict(values(validated_df, "response_json", "outcome")) == dict.fromkeys(
        texts, "invalid_response"
    )


def test_draft_text_includes_only_non_empty_sections(spark):
    full_response = {
        "review_cautions": [""],
        "risks": [" é ", "2"],
        "actions": [],
        "executive_summary": " Up\n",
        "extra": 1,
    }
    texts = [
        f" {json.dumps(full_response)}\n",
        '{"executive_summary": "old", "executive_summary": ""}',
    ]
    validated_df = validate_responses(make_responses(spark, texts), runs(spark))
    assert values(validated_df, "draft_text") == [
        "",
        " Up\n\n\nRisks:\n-  é \n- 2\n\nReview cautions:\n- ",
    ]
    assert values(
        validate_responses(
            make_responses(spark, [VALID_RESPONSE], run_id=9), runs(spark)
        ),
        "outcome",
    ) == ["unknown_run"]


def test_add_responses_is_idempotent(spark, store):
    store.add_responses(
        make_responses(spark, [VALID_RESPONSE, VALID_RESPONSE, "junk"]), runs(spark)
    )
    assert values(store.outcomes(), "draft_id", "outcome") == [
        (1, "stored"),
        (2, "stored"),
        (3, "invalid_response"),
    ]


def test_latest_valid_review_wins_despite_duplicate_or_out_of_order_delivery(
    spark, store
):
    approval = (1, 1, "approved", 9, "Kim")
    rejection = (2, 1, "rejected", 9)
    late_arrival = (3, 1, "approved", 8, "Lee")
    invalid_requests = [
        (4, 1, "Approved", 20),
        (5, 1, None, 20),
        (6, 3, "approved", 20),
    ]
    store.apply_reviews(
        make_review_requests(spark, rejection, rejection, *invalid_requests)
    )
    store.apply_reviews(
        make_review_requests(
            spark, late_arrival, approval, rejection, *invalid_requests
        )
    )
    assert values(
        store.current(),
        "draft_id",
        "review_status",
        "reviewer_name",
        "review_count",
        "draft_text",
    ) == [
        (1, "rejected", None, 3, "Fine."),
        (2, "pending_review", None, 0, "Fine."),
    ]
    reasons = values(store.refused_reviews.read(), "review_id", "reason")
    assert reasons == [(4, "bad_status"), (5, "bad_status"), (6, "unknown_draft")]


def test_retry_completes_partially_applied_review(spark, store, monkeypatch):
    def fail(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(KeyedTable, "upsert", fail)
        store.apply_reviews(make_review_requests(spark, (1, 1, "approved", 9)))
    store.apply_reviews(make_review_requests(spark, (1, 1, "approved", 9)))
    assert values(store.current(), "review_status", "review_count") == [
        ("approved", 1),
        ("pending_review", 0),
    ]


def test_apply_reviews_pushes_down_disjoint_draft_id_ranges(spark, store, monkeypatch):
    def spy_with_refusals(requests_df, drafts_df):
        scans.append(
            (
                values(drafts_df, "draft_id"),
                drafts_df._jdf.queryExecution().executedPlan().toString(),
            )
        )
        return with_refusals(requests_df, drafts_df)

    scans = []
    store.add_responses(make_responses(spark, [VALID_RESPONSE] * 500), runs(spark))
    monkeypatch.setattr("tallyward.store.drafts.with_refusals", spy_with_refusals)
    store.apply_reviews(
        make_review_requests(
            spark,
            (1, 1, "approved", 9),
            (2, 499, "rejected", 9),
            (3, 500, "approved", 9),
        )
    )
    store.apply_reviews(make_review_requests(spark))
    assert [ids for ids, _ in scans] == [[1, 499, 500], []]
    assert "PushedFilters: [Or(" in scans[0][1]
    assert values(store.current().filter("review_count = 1"), "draft_id") == [
        1,
        499,
        500,
    ]


def test_review_raises_on_bad_status_or_unknown_draft(store):
    with pytest.raises(ValueError, match="bad status"):
        store.review(1, "Kim", "maybe")
    with pytest.raises(ValueError, match="unknown draft"):
        store.review(3, "Kim", "approved")


def test_model_failure_does_not_affect_other_drafts(spark, tmp_path):
    def complete(instructions, payload_json):
        period = json.loads(payload_json)["reporting_period"]
        if period == "2025-02":
            raise TimeoutError("no answer")
        return '{"executive_summary": "Fine."}' if period == "2025-01" else "Sorry."

    warehouse = Warehouse(spark, str(tmp_path))
    backfill(
        warehouse,
        stage(spark, roster(), roster("2025-02"), roster("2025-03")),
        make_reference_data(spark),
    )
    outcomes_df = draft_commentary(
        load_current_facts(warehouse),
        TextModel("acme", "scribe", complete),
        warehouse.drafts,
    )
    assert values(outcomes_df, "reporting_period", "outcome", "error_message") == [
        ("2025-01", "stored", None),
        ("2025-02", "model_failed", "TimeoutError: no answer"),
        ("2025-03", "invalid_response", None),
    ]


def test_recorded_responses_are_classified_by_outcome(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    backfill(
        warehouse,
        stage(spark, *(roster(f"2025-0{month}") for month in range(1, 7))),
        make_reference_data(spark),
    )
    recorded = {
        1: (VALID_RESPONSE, None),
        2: ("Sorry.", None),
        3: (None, None),
        4: (None, "timed\nout"),
        5: (VALID_RESPONSE, ""),
    }
    responses = [
        {
            "run_id": run_id,
            "model_provider": "acme",
            "model_name": "scribe",
            "response_json": text,
            "call_error": error,
        }
        for run_id, (text, error) in (recorded | {99: (VALID_RESPONSE, None)}).items()
    ]
    outcomes_df = draft_from_recorded_responses(
        load_current_facts(warehouse),
        table(spark, "model_replies", responses),
        warehouse.drafts,
    )
    assert values(outcomes_df, "run_id", "outcome", "draft_text", "error_message") == [
        (1, "stored", "Fine.", None),
        (2, "invalid_response", None, None),
        (3, "invalid_response", None, None),
        (4, "model_failed", None, "timed\nout"),
        (5, "model_failed", None, ""),
        (6, "unanswered", None, None),
    ]
