"""Data-quality reports: issues by rule group, the combined issue log and its summaries."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.keys import ITEM_KEY, PERIOD, SOURCE_FILE_KEY, SOURCE_ROW_KEY
from tallyward.operators import issue_reports, validation
from tallyward.operators.validation import FINDING
from tallyward.plans.intake import write_issue_log
from tallyward.plans.quarantine import quarantine_errors, compute_quarantine_impact
from tallyward.queries.inputs import Inputs
from tallyward.runtime import scratch_path

ROW_ISSUE_COLUMNS = (PERIOD, *SOURCE_ROW_KEY, *FINDING)


def required_field_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Return an error for each missing NPI, market or status."""
    return validation.find_required_field_issues(Inputs(spark, folder).staged).select(
        *ROW_ISSUE_COLUMNS
    )


def npi_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Find NPIs with an invalid format or check digit."""
    return validation.npi_issues(Inputs(spark, folder).staged).select(
        *ROW_ISSUE_COLUMNS
    )


def workflow_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Find unknown statuses, completion dates before receipt dates and unassigned open onboarding cases."""
    return validation.find_workflow_issues(Inputs(spark, folder).staged).select(
        *ROW_ISSUE_COLUMNS
    )


def duplicate_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Find all rows duplicated on provider, market and status within a feed and month."""
    return validation.find_duplicate_issues(Inputs(spark, folder).staged).select(
        *ROW_ISSUE_COLUMNS, "group_size"
    )


def market_team_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Find markets, teams and market-team pairs that are not valid in the reference tables."""
    inputs = Inputs(spark, folder)
    issues = validation.find_market_team_issues(
        inputs.staged, inputs.table("ref_markets"), inputs.table("ref_teams")
    )
    return issues.select(*ROW_ISSUE_COLUMNS)


def provider_conflict_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows whose name, market, team or specialty conflicts with the provider reference table."""
    inputs = Inputs(spark, folder)
    return validation.find_provider_conflict_issues(
        inputs.staged, inputs.table("ref_providers")
    ).select(*ROW_ISSUE_COLUMNS)


def cross_feed_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Find audit rows whose published or passing status conflicts with the onboarding or roster feed."""
    return validation.find_cross_feed_issues(Inputs(spark, folder).staged).select(
        *ROW_ISSUE_COLUMNS
    )


def stale_backlog_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Return a warning for each open work item older than the SLA."""
    issues = validation.find_stale_backlog_issues(Inputs(spark, folder).lean_events)
    return issues.select(PERIOD, *ITEM_KEY, "backlog_age_days", *FINDING)


def validation_issue_log(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the log of violations across all 14 rules."""
    logged_issues = write_issue_log(
        Inputs(spark, folder).issues, scratch_path(spark, "issues")
    )
    return logged_issues.select(
        PERIOD, *SOURCE_FILE_KEY, "row_identifier", *FINDING, "status"
    )


def error_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rows with errors and measure the impact on the overall KPIs."""
    inputs = Inputs(spark, folder)
    markets = inputs.table("ref_markets")
    teams = inputs.table("ref_teams")
    return compute_quarantine_impact(
        quarantine_errors(
            inputs.staged, markets, teams, scratch_path(spark, "screened")
        )
    )


def exception_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each month's issue counts by rule and file, with their share and running total."""
    return issue_reports.build_issue_pareto(Inputs(spark, folder).issues)


def open_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Count open errors and warnings per month."""
    return issue_reports.count_open_issues(Inputs(spark, folder).issues)


def rule_activity(spark: SparkSession, folder: str) -> DataFrame:
    """List all 14 rules with descriptions and violation counts, to help detect rules that have stopped firing."""
    return issue_reports.summarize_rule_activity(Inputs(spark, folder).issues)


def issue_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize open issues by severity and rule, across all sources and per feed."""
    return issue_reports.summarize_open_issues(Inputs(spark, folder).issues)


def recurring_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Find providers whose records violate the same rule for at least three consecutive months."""
    return issue_reports.find_recurring_issues(Inputs(spark, folder).issues)
