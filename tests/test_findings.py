"""Tests for audit findings, which track a listing from a failed audit until it passes."""

from dataclasses import replace

from tallyward.config import DEFAULTS
from tallyward.operators.findings import build_audit_findings
from tests.builders import audit, roster, stage, values

FINDING_INTERVAL_COLUMNS = (
    "string(opened_date)",
    "string(last_failed_date)",
    "string(closed_date)",
    "failed_rows",
    "days_open",
)


def failed(date, period="2025-01", **overrides):
    return audit(period, audit_date=date, audit_result="Failed", **overrides)


def test_finding_closes_on_first_passing_date_without_failures(spark):
    staged_df = stage(
        spark,
        failed("2025-02-20", "2025-02"),
        audit(audit_date="2025-01-01"),
        failed("2025-01-02"),
        failed("1/2/2025"),
        audit(audit_date="2025-01-05", audit_result="deferred"),
        audit(audit_date="2025-01-10"),
        audit(audit_date="2025-01-10", audit_issue_type="wrong phone"),
        audit(audit_date="2025-02-01", audit_result="PASS"),
        audit(audit_date="2025-02-03"),
        roster("2025-09"),
    )
    assert values(
        build_audit_findings(staged_df), *FINDING_INTERVAL_COLUMNS, "over_sla"
    ) == [
        ("2025-01-02", "2025-01-10", "2025-02-01", 3, 30, False),
        ("2025-02-20", "2025-02-20", None, 1, 8, False),
    ]
    stricter_sla_df = build_audit_findings(staged_df, replace(DEFAULTS, sla_days=29))
    assert values(stricter_sla_df, "days_open", "over_sla") == [(8, False), (30, True)]


def test_invalid_rows_open_no_findings_but_still_set_as_of_date(spark):
    staged_df = stage(
        spark,
        failed("2025-01-02", provider_npi=" "),
        failed("2025-01-02", market_name=None),
        failed("soon", "2025-03"),
        failed("2025-01-02"),
        audit(audit_date="2025-01-03", market_name="South"),
        failed("2025-04-02", market_name="South"),
    )
    actual = values(
        build_audit_findings(staged_df),
        "market_name",
        "closed_date",
        "days_open",
        "over_sla",
    )
    assert actual == [("North", None, 88, True), ("South", None, -2, False)]


def test_findings_are_empty_without_audits(spark):
    assert build_audit_findings(stage(spark, roster())).isEmpty()
