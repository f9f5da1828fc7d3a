"""Reports on monthly KPIs, variances, forecasts and targets."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.catalog import COUNT_KPIS, HEADLINE_KPIS
from tallyward.keys import PERIOD, SERIES_KEY
from tallyward.operators import scorecards, series, sketches, targets
from tallyward.operators.kpis import compute_kpi_snapshots
from tallyward.operators.series import VARIANCE_COLUMNS
from tallyward.queries.inputs import Inputs


def kpi_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the nine monthly KPIs, overall and by market and team."""
    return Inputs(spark, folder).snapshots


def kpi_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each KPI with its latest prior value and classify the change as favorable or unfavorable."""
    variance = Inputs(spark, folder).variance
    return variance.select(
        PERIOD,
        *SERIES_KEY,
        "actual_value",
        "prior_period",
        *VARIANCE_COLUMNS,
        "variance_state"
    )


def kpi_calendar_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each KPI with its value exactly one calendar month earlier."""
    return series.compute_month_over_month_deltas(Inputs(spark, folder).snapshots)


def rolling_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast next month's volume and backlog per segment as the mean of the last three observations."""
    inputs = Inputs(spark, folder)
    return series.compute_rolling_forecasts(
        compute_kpi_snapshots(inputs.lean_events, COUNT_KPIS), inputs.periods
    )


def forecast_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest forecast, its range and the last actual value for each series."""
    inputs = Inputs(spark, folder)
    return series.build_forecast_outlook(
        compute_kpi_snapshots(inputs.lean_events, COUNT_KPIS), inputs.periods
    )


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the rolling forecast for each series against a naive last-value baseline."""
    inputs = Inputs(spark, folder)
    return series.compute_forecast_accuracy(
        compute_kpi_snapshots(inputs.lean_events, COUNT_KPIS), inputs.periods
    )


def kpi_health_status(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each KPI value against the target in effect for its month and segment."""
    inputs = Inputs(spark, folder)
    kpi_health = targets.with_health_status(
        inputs.variance, inputs.table("kpi_targets")
    )
    return kpi_health.select(
        PERIOD,
        *SERIES_KEY,
        "actual_value",
        *VARIANCE_COLUMNS,
        "target_value",
        "operational_health_status"
    )


def executive_kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the 15-row executive summary for each month, with targets and statuses."""
    inputs = Inputs(spark, folder)
    return targets.executive_summary(inputs.variance, inputs.table("kpi_targets"))


def kpi_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each KPI's current value, prior value, change and plain-language interpretation."""
    return scorecards.scorecard(Inputs(spark, folder).variance).select(
        *scorecards.SCORECARD_COLUMNS
    )


def headline_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Build the four headline cards per month and segment. Use ``scorecards.select_cut`` to filter to one segment."""
    inputs = Inputs(spark, folder)
    variance = series.with_variance(
        compute_kpi_snapshots(inputs.lean_events, HEADLINE_KPIS)
    )
    return scorecards.build_headline_cards(variance, inputs.periods)


def segment_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Rank markets and teams against their peers on each KPI."""
    return scorecards.compare_segments(Inputs(spark, folder).variance)


def approx_distinct_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct provider counts per segment for each month and the trailing year."""
    return sketches.estimate_distinct_providers(Inputs(spark, folder).lean_events)


def approx_turnaround_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail percentiles of turnaround and backlog age, since the mean hides skew."""
    return sketches.estimate_duration_percentiles(Inputs(spark, folder).lean_events)
