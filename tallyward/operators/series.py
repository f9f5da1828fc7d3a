"""KPI time series: period-over-period variance, rolling forecasts and forecast accuracy.

Windows are partitioned by series, so each partition holds at most one row per month.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.catalog import COUNT_KPIS, KPIS, LOWER_IS_BETTER, kpi_attribute
from tallyward.config import DEFAULTS, Settings
from tallyward.functions.dates import (
    period_to_month_index,
    next_period_end,
    period_start,
)
from tallyward.functions.sql import Sql, is_in, string_array
from tallyward.keys import PERIOD, SERIES_KEY

# Differences below this are floating-point noise.
TOLERANCE = "1e-9D"
VARIANCE_COLUMNS = ("prior_period_value", "variance_value", "variance_pct")
FORECAST_COLUMNS = (
    "forecast_period",
    "model_name",
    "forecast_value",
    "lower_bound",
    "upper_bound",
)

VARIANCE_STATE = f"""CASE
    WHEN variance_value IS NULL THEN 'no_prior'
    WHEN abs(variance_value) < {TOLERANCE} THEN 'neutral'
    WHEN (variance_value < 0) = ({is_in("kpi_code", [kpi.code for kpi in KPIS if kpi.target_direction == LOWER_IS_BETTER])})
        THEN 'favorable'
    ELSE 'unfavorable'
END"""
IS_FORECAST_KPI = is_in("kpi_code", [kpi.code for kpi in COUNT_KPIS])


def series_window(within: Sequence[str] = (), frame: str = "") -> Sql:
    """Return a window clause partitioned by ``within`` and the series key, and ordered by period."""
    return f"OVER (PARTITION BY {', '.join([*within, *SERIES_KEY])} ORDER BY {PERIOD} {frame})"


def periods_between(periods: Sequence[str], start: Sql, end: Sql) -> Sql:
    """Return a SQL array of ``periods`` from ``start`` (inclusive) to ``end`` (exclusive). A null bound is unbounded."""
    period_array = string_array(periods)
    start_position = f"coalesce(array_position({period_array}, {start}), 1)"
    end_position = (
        f"coalesce(array_position({period_array}, {end}), {len(periods) + 1})"
    )
    return f"slice({period_array}, CAST({start_position} AS INT), CAST({end_position} - {start_position} AS INT))"


def with_variance(snapshots: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add the variance from the previous observation in each series, regardless of any gap between them."""
    window = series_window(within)
    return (
        snapshots.selectExpr(
            "*",
            f"lag({PERIOD}) {window} AS prior_period",
            f"lag(actual_value) {window} AS prior_period_value",
        )
        .selectExpr("*", "actual_value - prior_period_value AS variance_value")
        .selectExpr(
            "*",
            "try_divide(variance_value, prior_period_value) AS variance_pct",
            f"{VARIANCE_STATE} AS variance_state",
        )
    )


def with_kpi_definitions(snapshots: DataFrame) -> DataFrame:
    """Add the KPI metadata used by charts: name, display format and target direction."""
    attributes = {
        "kpi_name": "name",
        "display_format": "display_format",
        "target_direction": "target_direction",
    }
    return snapshots.selectExpr(
        "*",
        *(f"{kpi_attribute(name)} AS {column}" for column, name in attributes.items()),
    )


def compute_month_over_month_deltas(snapshots: DataFrame) -> DataFrame:
    """Compare each value with the previous calendar month. The prior value and delta are null if that month is missing."""
    is_consecutive = (
        f"{period_to_month_index(PERIOD)} - {period_to_month_index('prior_period')} = 1"
    )
    return with_variance(snapshots).selectExpr(
        PERIOD,
        *SERIES_KEY,
        "actual_value AS current_value",
        f"IF({is_consecutive}, prior_period_value, NULL) AS prior_month_value",
        f"IF({is_consecutive}, variance_pct, NULL) AS delta_pct",
    )


def with_forecast_labels(forecasts: DataFrame, settings: Settings) -> DataFrame:
    """Add the forecast date (the end of the next period) and the model name."""
    return forecasts.selectExpr(
        "*",
        f"{next_period_end(PERIOD)} AS forecast_period",
        f"'rolling_avg_{settings.forecast_window}' AS model_name",
    )


def compute_rolling_forecasts(
    snapshots: DataFrame, periods: Sequence[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each count KPI series for the month after each of ``periods`` using a rolling average.

    ``periods`` must list every period in ``snapshots``, oldest first. The window counts observations, not
    months, so a cut that is missing from a period is still forecast from its earlier values.
    """
    return _compute_forecasts(snapshots, periods, settings).select(
        PERIOD, *SERIES_KEY, *FORECAST_COLUMNS
    )


def build_forecast_outlook(
    snapshots: DataFrame, periods: Sequence[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest forecast and last actual value for each series, both dated by month start."""
    return _format_outlook(
        _compute_forecasts(snapshots, periods, settings).filter(
            is_in(PERIOD, periods[-1:])
        )
    )


def join_last_actuals(forecasts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join stored forecasts to each series' last actual value, using the ``build_forecast_outlook`` output schema."""
    last_actuals = snapshots.groupBy(*SERIES_KEY).agg(
        F.expr(f"max({PERIOD}) AS last_period"),
        F.expr(f"max_by(actual_value, {PERIOD}) AS last_actual"),
    )
    return _format_outlook(forecasts.join(last_actuals, list(SERIES_KEY)))


def compute_forecast_accuracy(
    snapshots: DataFrame, periods: Sequence[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest each series' forecasts against next-month actuals and compare with a naive last-value baseline."""
    return (
        _compute_forecasts(snapshots, periods, settings)
        .filter(
            f"{period_to_month_index('next_period')} - {period_to_month_index(PERIOD)} = 1"
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.expr("count(*) AS forecast_count"),
            F.expr("avg(abs(forecast_value - next_actual)) AS mean_abs_error"),
            F.expr("avg(abs(last_actual - next_actual)) AS naive_mean_abs_error"),
            F.expr(
                "try_divide(sum(abs(forecast_value - next_actual)), sum(next_actual)) AS weighted_abs_pct_error"
            ),
            F.expr(
                "count_if(next_actual BETWEEN lower_bound AND upper_bound) / count(*) AS within_range_rate"
            ),
        )
    )


def _format_outlook(forecasts: DataFrame) -> DataFrame:
    return forecasts.selectExpr(
        *SERIES_KEY,
        f"{period_start('last_period')} AS last_actual_month",
        "last_actual",
        "trunc(forecast_period, 'month') AS forecast_month",
        "forecast_value",
        "lower_bound",
        "upper_bound",
    )


def _compute_forecasts(
    snapshots: DataFrame, periods: Sequence[str], settings: Settings
) -> DataFrame:
    """Compute a forecast at each observation with a full window and forward-fill it until the next observation."""
    rolling_window = series_window(
        frame=f"ROWS {settings.forecast_window - 1} PRECEDING"
    )
    forecasts = (
        snapshots.filter(IS_FORECAST_KPI)
        .selectExpr(
            *SERIES_KEY,
            f"{PERIOD} AS last_period",
            "actual_value AS last_actual",
            f"lead({PERIOD}) {series_window()} AS next_period",
            f"lead(actual_value) {series_window()} AS next_actual",
            f"count(*) {rolling_window} AS observations",
            f"avg(actual_value) {rolling_window} AS forecast_value",
            f"min(actual_value) {rolling_window} AS lower_bound",
            f"max(actual_value) {rolling_window} AS upper_bound",
        )
        .filter(f"observations = {settings.forecast_window}")
    )
    forward_fill_expr = (
        f"explode({periods_between(periods, 'last_period', 'next_period')}) AS {PERIOD}"
    )
    return with_forecast_labels(forecasts.selectExpr("*", forward_fill_expr), settings)
