"""Summaries of the issue log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.dates import period_to_month_index
from tallyward.functions.numbers import percentage
from tallyward.functions.text import all_non_blank, humanize_code
from tallyward.keys import ITEM_KEY, PERIOD
from tallyward.operators.joins import lookup_join
from tallyward.operators.ranking import with_row_numbers
from tallyward.operators.runs import successful_runs, with_is_current
from tallyward.operators.validation import build_rule_catalog
from tallyward.runtime import materialize

_RULE_FILE_KEY = ("issue_type", "severity", "source_file_name")


def count_issues_by_type(issues: DataFrame) -> DataFrame:
    """Return the ``issue_count`` per period and rule."""
    return issues.groupBy(PERIOD, "issue_type").agg(F.expr("count(*) AS issue_count"))


def summarize_across_runs(issues: DataFrame, runs: DataFrame) -> DataFrame:
    """Count issues by period, file and rule, both across all successful runs and for the current run only."""
    counts_by_run = issues.groupBy("run_id", PERIOD, *_RULE_FILE_KEY).agg(
        F.expr("count(*) AS found")
    )
    run_flags = with_is_current(successful_runs(runs)).select("run_id", "is_current")
    return (
        lookup_join(
            counts_by_run, run_flags, ["run_id"], spread_by=_RULE_FILE_KEY, how="inner"
        )
        .groupBy(PERIOD, "source_file_name", "issue_type", "severity")
        .agg(
            F.expr("sum(found) AS issue_count"),
            F.expr("sum(IF(is_current, found, 0)) AS current_issue_count"),
        )
    )


def build_issue_pareto(issues: DataFrame) -> DataFrame:
    """Rank each period's failures by rule and file, with their share and running total.

    The number of groups grows with the number of files, so running totals use a window over the
    distinct counts instead of the groups. ``n`` issues yield at most ``sqrt(2n)`` distinct counts.
    """
    counts = materialize(
        issues.groupBy(PERIOD, *_RULE_FILE_KEY).agg(
            F.expr("count(*) AS occurrence_count")
        )
    )
    ranked = with_row_numbers(
        counts, [PERIOD], [F.desc("occurrence_count"), *_RULE_FILE_KEY], "pareto_rank"
    )
    cumulative_window = f"OVER (PARTITION BY {PERIOD} ORDER BY occurrence_count DESC)"
    running_totals = (
        counts.groupBy(PERIOD, "occurrence_count")
        .agg(F.expr("count(*) AS tied"))
        .selectExpr(
            PERIOD,
            "occurrence_count",
            f"sum(tied) {cumulative_window} AS last_rank",
            f"sum(tied * occurrence_count) {cumulative_window} AS volume_at_last_rank",
            f"sum(tied * occurrence_count) OVER (PARTITION BY {PERIOD}) AS period_total",
        )
    )
    return lookup_join(
        ranked, running_totals, [PERIOD, "occurrence_count"], spread_by=["pareto_rank"]
    ).selectExpr(
        *ranked.columns,
        f"{percentage('occurrence_count', 'period_total')} AS pct_of_total_exceptions",
        "volume_at_last_rank - (last_rank - pareto_rank) * occurrence_count AS cumulative_exception_volume",
    )


def count_open_issues(issues: DataFrame) -> DataFrame:
    """Count open issues by period and severity."""
    return (
        issues.filter("status = 'open'")
        .groupBy(PERIOD, "severity")
        .agg(F.expr("count(*) AS open_issue_count"))
    )


def summarize_rule_activity(issues: DataFrame) -> DataFrame:
    """Return the issue count, period count and last period of every catalog rule, including rules with no issues."""
    rule_stats = (
        count_issues_by_type(issues)
        .groupBy("issue_type")
        .agg(
            F.expr("sum(issue_count) AS issue_count"),
            F.expr("count(*) AS period_count"),
            F.expr(f"max({PERIOD}) AS last_period"),
        )
    )
    return (
        build_rule_catalog(issues.sparkSession)
        .join(rule_stats, "issue_type", "left")
        .fillna(0)
    )


def summarize_open_issues(issues: DataFrame) -> DataFrame:
    """Count open issues by severity and rule, with display labels, for all sources combined and per feed."""
    group_keys = [PERIOD, "source_filter", "severity", "issue_type"]
    return (
        issues.filter("status = 'open'")
        .selectExpr("*", "explode(array('All', source_file_type)) AS source_filter")
        .filter("source_filter IS NOT NULL")
        .groupBy(*group_keys)
        .agg(F.expr("count(*) AS issue_count"))
        .selectExpr(
            *group_keys,
            f"{humanize_code('severity')} AS severity_label",
            f"{humanize_code('issue_type')} AS control_area",
            "issue_count",
            f"sum(issue_count) OVER (PARTITION BY {PERIOD}, source_filter, severity) AS severity_total",
        )
    )


def find_recurring_issues(issues: DataFrame, min_months: int = 3) -> DataFrame:
    """Find providers that violate the same rule in a market for at least ``min_months`` consecutive months."""
    group_keys = [*ITEM_KEY, "issue_type"]
    # Gaps and islands: month index minus row number is constant across consecutive months.
    streak_id = f"{period_to_month_index(PERIOD)} - row_number() OVER (PARTITION BY {', '.join(group_keys)} ORDER BY {PERIOD})"
    return (
        issues.filter(all_non_blank(*ITEM_KEY))
        .groupBy(*group_keys, PERIOD)
        .agg(F.expr("count(*) AS found"))
        .selectExpr("*", f"{streak_id} AS streak")
        .groupBy(*group_keys, "streak")
        .agg(
            F.expr("count(*) AS months"),
            F.expr(f"min({PERIOD}) AS since"),
            F.expr("sum(found) AS found"),
        )
        .groupBy(*group_keys)
        .agg(
            F.expr("CAST(max(months) AS INT) AS longest_streak"),
            F.expr("max(struct(months, since)).since AS streak_start"),
            F.expr("sum(months) AS period_count"),
            F.expr("sum(found) AS issue_count"),
        )
        .filter(f"longest_streak >= {min_months}")
    )
