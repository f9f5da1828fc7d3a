"""Reconciliation and readiness checks for a run's reporting outputs.

The checks use the counts recorded in the run ledger and never recompute a KPI.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.catalog import HEADLINE_KPIS, kpi_attribute
from tallyward.functions.dates import period_start
from tallyward.functions.numbers import format_count
from tallyward.functions.sql import Sql, is_in, literal, record, inline_records
from tallyward.functions.text import format_template
from tallyward.keys import PERIOD
from tallyward.operators.runs import SUCCESS, current_runs, successful_runs

# Maps each SQL condition that blocks a run from being used to its message.
_BLOCKING_CONDITIONS = {
    f"run_status != '{SUCCESS}'": "the refresh did not complete successfully",
    "source_file_count = 0": "source receipt evidence is missing",
    "kpi_snapshot_count = 0": "persisted kpi snapshots are missing",
    "exported IS NULL": "the expected workbook is unavailable",
}


def check_export_parity(
    runs: DataFrame, snapshots: DataFrame, exported_summary: DataFrame
) -> DataFrame:
    """Compare each successful run's overall KPIs with the exported summary for its period."""
    runs = successful_runs(runs).select("run_id", PERIOD)
    stored_kpis = snapshots.filter("cut_type = 'overall'").selectExpr(
        "run_id",
        "kpi_code",
        f"{kpi_attribute('name')} AS kpi_name",
        "actual_value AS stored_value",
    )
    exported_kpis = exported_summary.join(runs, PERIOD).selectExpr(
        "run_id", "kpi_name", "actual_value AS exported_value", "true AS exported"
    )
    comparison = (
        runs.join(
            stored_kpis.join(exported_kpis, ["run_id", "kpi_name"], "full"),
            "run_id",
            "left",
        )
        .groupBy("run_id", PERIOD)
        .agg(
            F.expr("count(exported) > 0 AS export_available"),
            F.expr(
                f"count_if({is_in('kpi_code', [kpi.code for kpi in HEADLINE_KPIS])}) AS headlines"
            ),
            F.expr(
                "count_if(stored_value IS DISTINCT FROM exported_value) AS differences"
            ),
            F.expr("count(kpi_code) AS overall_kpi_count"),
        )
    )
    return comparison.selectExpr(
        "run_id",
        PERIOD,
        "export_available",
        f"headlines = {len(HEADLINE_KPIS)} AS headlines_present",
        "IF(export_available, differences, NULL) AS differing_kpis",
        f"export_available AND headlines = {len(HEADLINE_KPIS)} AND differences = 0 AS parity",
        "overall_kpi_count",
    )


def assess_readiness(runs: DataFrame, exports: DataFrame) -> DataFrame:
    """Add each run's readiness status, explanation and next action. ``exports`` has rows for each exported period."""
    blocker_exprs = ", ".join(
        f"IF({condition}, '{message}', NULL)"
        for condition, message in _BLOCKING_CONDITIONS.items()
    )
    not_ready = record(
        trust_label="'Not ready'",
        tone="'not-ready'",
        detail="concat(upper(left(blockers, 1)), substr(blockers, 2), '.')",
        next_action="'Restore the missing run evidence before using this reporting period.'",
    )
    reviewable = record(
        trust_label="'Ready with reviewable exceptions'",
        tone="'reviewable'",
        detail=_format_count_message(
            "Refresh completed with {count} logged validation exception(s).",
            "validation_issue_count",
        ),
        next_action="'Review the logged exceptions before the operating review.'",
    )
    ready = record(
        trust_label="'Ready'",
        tone="'ready'",
        detail="'Required sources, persisted KPI snapshots, and the workbook are available.'",
        next_action="'Use this reporting period for the monthly operating review.'",
    )
    readiness_expr = f"IF(blockers != '', {not_ready}, IF(validation_issue_count > 0, {reviewable}, {ready}))"
    return (
        runs.join(
            exports.selectExpr(PERIOD, "true AS exported").distinct(), PERIOD, "left"
        )
        .selectExpr("*", f"concat_ws('; ', {blocker_exprs}) AS blockers")
        .selectExpr(*runs.columns, inline_records([readiness_expr]))
    )


def reconcile_control_stages(
    runs: DataFrame, parity: DataFrame, source_files: DataFrame | None = None
) -> DataFrame:
    """Return one row for each of the six control stages, from source receipt to export, per run in ``parity``.

    If ``source_files`` is given, the first stage counts only those files and is marked ``Filtered`` for a subset.
    """
    if source_files is None:
        runs = runs.selectExpr(
            "*",
            "source_file_count AS selected_files",
            "staged_row_count AS selected_rows",
        )
    else:
        agg_exprs = F.expr("count(*) AS selected_files"), F.expr(
            "sum(row_count) AS selected_rows"
        )
        runs = runs.join(
            source_files.groupBy("run_id").agg(*agg_exprs), "run_id", "left"
        )
        runs = runs.fillna(0, ["selected_files", "selected_rows"])
    stages = {
        "Source receipt": (
            _format_count_message("{count} file(s)", "selected_files"),
            "IF(selected_files = source_file_count, 'Passed', 'Filtered')",
            _format_count_message("{count} source row(s) received", "selected_rows"),
        ),
        "Staging": (
            _format_count_message("{count} rows", "staged_row_count"),
            "'Passed'",
            "'Persisted refresh staging count'",
        ),
        "Canonical events": (
            _format_count_message("{count} events", "event_row_count"),
            "IF(event_row_count > 0, 'Passed', 'Incomplete')",
            "'Selected market and team context'",
        ),
        "KPI snapshot": (
            _format_count_message("{count} rows", "kpi_snapshot_count"),
            "IF(kpi_snapshot_count > 0, 'Passed', 'Incomplete')",
            _format_count_message(
                "{count} overall KPI row(s) available", "overall_kpi_count"
            ),
        ),
        "Validation": (
            _format_count_message("{count} logged", "validation_issue_count"),
            "IF(validation_issue_count > 0, 'Passed with exceptions', 'Passed')",
            "IF(validation_issue_count > 0, 'Reviewable exceptions remain visible', 'No logged exceptions')",
        ),
        "Workbook": (
            "IF(export_available, 'Exported', 'Unavailable')",
            "CASE WHEN parity THEN 'Passed' WHEN export_available THEN 'Available' ELSE 'Incomplete' END",
            "IF(parity, 'Summary values match persisted overall KPIs', 'Export availability check')",
        ),
    }
    stage_records = [
        record(
            stage_num=str(stage_num),
            stage=literal(stage),
            stage_value=value,
            status=status,
            detail=detail,
        )
        for stage_num, (stage, (value, status, detail)) in enumerate(stages.items(), 1)
    ]
    return runs.join(parity, ["run_id", PERIOD]).selectExpr(
        "run_id", PERIOD, inline_records(stage_records)
    )


def describe_current_runs(runs: DataFrame) -> DataFrame:
    """Summarize each period's current run as six human-readable rows for the review packet."""
    # Format the time manually: date_format applies the session time zone, which shifts times in a daylight saving gap.
    finished_at_expr = format_template(
        "{day} · {time}",
        day="date_format(CAST(run_finished_at AS DATE), 'MMM dd, yyyy')",
        time="format_string('%02d:%02d', hour(run_finished_at), minute(run_finished_at))",
    )
    items = {
        "Run": _format_count_message("Run {count}", "run_id"),
        "Reporting period": f"date_format({period_start(PERIOD)}, 'MMM yyyy')",
        "Refresh status": "'Successful'",
        "Refresh completed": f"coalesce({finished_at_expr}, 'Not recorded')",
        "Source files": _format_count_message("{count} file(s)", "source_file_count"),
        "Logged validation exceptions": _format_count_message(
            "{count} exception(s)", "validation_issue_count"
        ),
    }
    item_records = [
        record(item_num=str(item_num), item=literal(item), details=details)
        for item_num, (item, details) in enumerate(items.items(), 1)
    ]
    return current_runs(runs).selectExpr("run_id", PERIOD, inline_records(item_records))


def check_extracts(runs: DataFrame, extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each run's extracts and check that they all have that run's id. An empty extract passes.

    ``extract_run_id`` identifies the run that each row was extracted for.
    """
    extract_stats = [
        df.groupBy("extract_run_id")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("every(run_id <=> extract_run_id) AS is_consistent"),
        )
        .selectExpr(
            "extract_run_id AS run_id",
            f"'{name}' AS extract_name",
            "row_count",
            "is_consistent",
        )
        for name, df in extracts.items()
    ]
    return (
        runs.selectExpr(
            "run_id",
            PERIOD,
            inline_records(record(extract_name=literal(name)) for name in extracts),
        )
        .join(
            reduce(DataFrame.union, extract_stats), ["run_id", "extract_name"], "left"
        )
        .fillna({"row_count": 0, "is_consistent": True})
        .select("run_id", PERIOD, "extract_name", "row_count", "is_consistent")
    )


def _format_count_message(template: str, column: str) -> Sql:
    return format_template(template, count=format_count(column))
