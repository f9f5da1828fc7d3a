"""Catalog of the data-quality rules applied by ``tallyward.operators.validation``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

ERROR = "error"
WARNING = "warning"
REQUIRED_FIELDS = ("provider_npi", "market_name", "workflow_status")


@dataclass(frozen=True)
class ReferenceData:
    """Reference tables for validation, keyed by ``market_name``, ``team_code`` and ``provider_npi`` respectively."""

    markets: DataFrame
    teams: DataFrame
    providers: DataFrame


@dataclass(frozen=True)
class Rule:
    issue_type: str
    severity: str
    description: str


RULES = (
    Rule("missing_required_field", ERROR, "A row lacks its NPI, market or status."),
    Rule("invalid_npi_format", ERROR, "An NPI is not ten ASCII digits."),
    Rule("invalid_npi_checksum", WARNING, "A ten-digit NPI has the wrong check digit."),
    Rule(
        "invalid_status_value",
        WARNING,
        "A status is neither an open nor a complete one.",
    ),
    Rule("invalid_date_sequence", ERROR, "Work was completed before it was received."),
    Rule("missing_owner_assignment", WARNING, "Nobody owns an open onboarding case."),
    Rule(
        "duplicate_provider_market",
        WARNING,
        "Rows of one feed and month share provider, market and status.",
    ),
    Rule("invalid_market_reference", ERROR, "A market is not on the list of markets."),
    Rule("invalid_team_reference", ERROR, "A team is not on the list of teams."),
    Rule(
        "invalid_market_team_mapping",
        WARNING,
        "A team does not serve the row's market.",
    ),
    Rule(
        "provider_reference_conflict",
        WARNING,
        "A row contradicts what is on record for its NPI.",
    ),
    Rule(
        "audit_onboarding_mismatch",
        WARNING,
        "A listing is published or passes its audit before onboarding ends.",
    ),
    Rule(
        "unexpected_status_transition",
        WARNING,
        "A listing is published while the roster still shows it open.",
    ),
    Rule("stale_backlog_record", WARNING, "An open work item is older than the SLA."),
)
RULE_BY_TYPE = {rule.issue_type: rule for rule in RULES}
