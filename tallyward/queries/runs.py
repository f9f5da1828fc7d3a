"""Data marts and control reports for logged runs, each using the rows landed as of the run's start."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.keys import PERIOD, SERIES_KEY, collect_periods
from tallyward.operators import controls, runs, scorecards
from tallyward.operators.selections import reconcile_filter_selections
from tallyward.operators.series import VARIANCE_COLUMNS, with_kpi_definitions
from tallyward.plans import publish
from tallyward.plans.load import RunLoader
from tallyward.plans.refresh import collect_periods_by_run, replay_runs
from tallyward.queries.inputs import (
    CurrentRunInputs,
    Inputs,
    RunInputs,
    empty_warehouse,
)
from tallyward.runtime import run_concurrently, scratch_path
from tallyward.sinks.published import PublishedFolder
from tallyward.store.marts import create_view, read_run_extracts


def mart_provider_ops_base(spark: SparkSession, folder: str) -> DataFrame:
    """Build the view of events from all successful runs, enriched with period, market and team names."""
    inputs = RunInputs(spark, folder)
    loader = _create_run_loader(inputs)
    events = loader.store_events(inputs.staged)
    loader.extend_dimensions(events, None, inputs.table("ref_teams"))
    loader.warehouse.ledger.adopt(inputs.logged_runs)
    return create_view(loader.warehouse, "mart_provider_ops_base")


def mart_validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the view of issue counts by period, file and rule, across all runs and for the current run only."""
    inputs = RunInputs(spark, folder)
    loader = _create_run_loader(inputs)
    loader.store_issues(inputs.issues)
    loader.warehouse.ledger.adopt(inputs.logged_runs)
    return create_view(loader.warehouse, "mart_validation_summary")


def mart_kpi_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Build the view of each successful run's KPI snapshots, with prior values as of publication."""
    inputs = RunInputs(spark, folder)
    loader = _create_run_loader(inputs)
    run_concurrently(
        spark,
        lambda: loader.store_snapshots(inputs.variance),
        loader.warehouse.add_kpis,
    )
    loader.warehouse.ledger.adopt(inputs.logged_runs)
    return create_view(loader.warehouse, "mart_kpi_snapshots")


def kpi_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly time series for each KPI, using each period's current run."""
    inputs = RunInputs(spark, folder)
    trend = with_kpi_definitions(_compute_current_variance(inputs, inputs.snapshots))
    return trend.select(
        PERIOD,
        *SERIES_KEY,
        "run_id",
        "kpi_name",
        "display_format",
        "target_direction",
        "actual_value",
        *VARIANCE_COLUMNS
    )


def kpi_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Find published KPI values that changed when a month was reprocessed for late-arriving files."""
    inputs = RunInputs(spark, folder)
    return runs.find_restatements(inputs.saved_snapshots, inputs.logged_runs)


def filter_domains(spark: SparkSession, folder: str) -> DataFrame:
    """List the market, team and feed filter options for each period's current run."""
    inputs = CurrentRunInputs(spark, folder)
    filter_options = scorecards.get_filter_options(inputs.lean_events, inputs.staged)
    return filter_options.select(
        PERIOD, "run_id", "filter_name", "filter_value", "sort_order"
    )


def filtered_review(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each current run's files, events, KPIs and issues for every market, team and feed filter selection."""
    inputs = RunInputs(spark, folder, save_events=True)
    current_runs = inputs.current_runs
    snapshots = inputs.saved_snapshots
    forecasts = runs.compute_forecasts_as_of_run(
        snapshots,
        runs.filter_by_runs(
            runs.build_run_history(inputs.successful_runs), current_runs
        ),
    )
    files = runs.source_files(inputs.staged)
    return reconcile_filter_selections(
        current_runs,
        files,
        inputs.lean_events,
        snapshots,
        forecasts,
        inputs.issues_of(current_runs),
    )


def run_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each period's current run in six human-readable rows."""
    inputs = CurrentRunInputs(spark, folder)
    tables_to_count = {
        "source_file_count": runs.source_files(inputs.staged),
        "validation_issue_count": inputs.issues,
    }
    return controls.describe_current_runs(
        runs.with_row_counts(inputs.logged_runs, tables_to_count)
    )


def run_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each successful run's six stored extracts and check that none contains another run's rows."""
    inputs = Inputs(spark, folder)
    warehouse = empty_warehouse(spark)
    logged_runs = inputs.table("refresh_runs")
    run_concurrently(
        spark,
        lambda: replay_runs(warehouse, logged_runs, inputs.staged, inputs.reference),
        lambda: warehouse.drafts.add_responses(
            inputs.table("draft_responses"), logged_runs
        ),
    )
    return controls.check_extracts(
        warehouse.ledger.successful(), read_run_extracts(warehouse)
    )


def export_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each run's overall KPIs match the summary exported from its period's current run."""
    return _export_and_compare(RunInputs(spark, folder)).drop("overall_kpi_count")


def run_trust(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's reporting readiness, with the reason and recommended next action."""
    inputs = RunInputs(spark, folder, save_events=True)
    readiness = _assess_run_readiness(inputs, inputs.logged_runs)
    return readiness.select(
        "run_id", PERIOD, "trust_label", "tone", "detail", "next_action"
    )


def tie_out_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each successful run across six control stages, from source receipt to export."""
    inputs = RunInputs(spark, folder, save_events=True)
    parity = _export_and_compare(inputs)
    tables_to_count = {
        "source_file_count": runs.source_files(inputs.staged),
        "staged_row_count": inputs.staged,
        "event_row_count": inputs.lean_events,
        "validation_issue_count": inputs.issues,
        "kpi_snapshot_count": inputs.saved_snapshots,
    }
    return controls.reconcile_control_stages(
        runs.with_row_counts(inputs.logged_runs, tables_to_count), parity
    )


def operating_briefing(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize unfavorable KPI changes and recommended next actions for each month and segment."""
    inputs = RunInputs(spark, folder, save_events=True)
    readiness = _assess_run_readiness(inputs, inputs.current_runs.drop("is_current"))
    return scorecards.build_operating_briefings(
        _compute_current_variance(inputs, inputs.saved_snapshots), readiness
    )


def _create_run_loader(inputs: RunInputs) -> RunLoader:
    return RunLoader(
        empty_warehouse(inputs.spark), collect_periods_by_run(inputs.successful_runs)
    )


def _compute_current_variance(inputs: RunInputs, snapshots: DataFrame) -> DataFrame:
    run_history = runs.filter_by_runs(
        runs.build_run_history(inputs.successful_runs), inputs.current_runs
    )
    return runs.compute_variance_as_of_run(snapshots, run_history)


def _assess_run_readiness(inputs: RunInputs, selected_runs: DataFrame) -> DataFrame:
    tables_to_count = {
        "source_file_count": runs.source_files(inputs.staged),
        "validation_issue_count": inputs.issues_of(runs.successful_runs(selected_runs)),
        "kpi_snapshot_count": inputs.saved_snapshots,
    }
    return controls.assess_readiness(
        runs.with_row_counts(selected_runs, tables_to_count), _exported(inputs)
    )


def _export_and_compare(inputs: RunInputs) -> DataFrame:
    return controls.check_export_parity(
        inputs.logged_runs, inputs.saved_snapshots, _exported(inputs)
    )


def _exported(inputs: RunInputs) -> DataFrame:
    """Export each current run's summary and read the exported files back."""
    output_dir = scratch_path(inputs.spark, "published")
    summary = publish.build_summary_section(
        runs.filter_by_runs(inputs.saved_snapshots, inputs.current_runs)
    )
    PublishedFolder(inputs.spark, output_dir).publish(
        [publish.build_section_output("summary", summary)], collect_periods(summary)
    )
    return publish.read_exported_summary(inputs.spark, output_dir)
