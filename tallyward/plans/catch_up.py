"""Handle late-arriving files by refreshing only the months that are out of date in the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.config import DEFAULTS, Settings
from tallyward.functions.sql import is_in
from tallyward.keys import PERIOD, SERIES_KEY, collect_periods
from tallyward.operators.events import EVENT_STATE_COLUMNS, build_events, mask_free_text
from tallyward.operators.gathering import ShuffleStrategy
from tallyward.operators.kpis import compute_kpi_snapshots
from tallyward.operators.series import (
    TOLERANCE,
    compute_rolling_forecasts,
    with_variance,
)
from tallyward.operators.staging import list_event_periods
from tallyward.plans.refresh import backfill
from tallyward.rules import ReferenceData
from tallyward.runtime import materialize, scratch_folder, written
from tallyward.store.warehouse import Warehouse

UP_TO_DATE = "up_to_date"


def catch_up(
    warehouse: Warehouse,
    staged: DataFrame,
    reference: ReferenceData,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh the periods that ``assess_period_staleness`` finds outdated and return the assessment. Idempotent."""
    assessment = materialize(assess_period_staleness(warehouse, staged, settings))
    if outdated_periods := collect_periods(
        assessment.filter(f"reason != '{UP_TO_DATE}'")
    ):
        backfill(
            warehouse,
            staged.filter(is_in(PERIOD, outdated_periods)),
            reference,
            settings=settings,
        )
    return assessment


def assess_period_staleness(
    warehouse: Warehouse, staged: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return ``old_run_id``, the ``unseen_rows`` landed since that run and a ``reason`` per period with roster rows.

    A month can be outdated without late rows of its own, since its prior values and forecasts are fixed at run time.
    Its stored actuals remain valid. Events are rebuilt only for changed months (unseen rows or a blocked run) that
    precede an unchanged month, since later changed months are outdated regardless of their values.
    """
    periods = list_event_periods(staged)
    # Safe to broadcast: one row per period.
    current_runs = F.broadcast(
        warehouse.ledger.current().selectExpr(
            PERIOD, "run_id AS old_run_id", "run_started_at"
        )
    )
    unseen_counts = materialize(
        staged.filter(is_in(PERIOD, periods))
        .join(current_runs, PERIOD, "left")
        .groupBy(PERIOD, "old_run_id")
        .agg(
            F.expr(
                "count_if(old_run_id IS NULL OR landed_at > run_started_at) AS unseen_rows"
            )
        )
    )
    is_blocked = is_in("old_run_id", warehouse.blocked_run_ids())
    changed_periods = collect_periods(
        unseen_counts.filter(f"unseen_rows > 0 OR {is_blocked}")
    )
    stored_snapshots = warehouse.current(warehouse.snapshots)
    unchanged_periods = set(periods) - set(changed_periods)
    snapshots = stored_snapshots.filter(is_in(PERIOD, unchanged_periods)).select(
        PERIOD, *SERIES_KEY, "actual_value"
    )
    if lookback_periods := [
        period
        for period in changed_periods
        if period < max(unchanged_periods, default="")
    ]:
        rows = mask_free_text(staged.filter(is_in(PERIOD, lookback_periods)))
        events = build_events(rows, settings, ShuffleStrategy.of(rows)).select(
            PERIOD, *EVENT_STATE_COLUMNS
        )
        with scratch_folder(warehouse.spark, "assessment") as scratch_dir:
            restated = compute_kpi_snapshots(
                written(events, f"{scratch_dir}/events"), stored=True
            )
            snapshots = materialize(
                snapshots.union(restated.select(*snapshots.columns))
            )
    recomputed_metrics = _unpivot_published_metrics(
        with_variance(snapshots),
        compute_rolling_forecasts(snapshots, periods, settings),
    )
    staleness = (
        recomputed_metrics.union(
            _unpivot_published_metrics(
                stored_snapshots, warehouse.current(warehouse.forecasts)
            )
        )
        .groupBy(PERIOD, *SERIES_KEY, "figure")
        .agg(
            F.expr(
                f"count(value) = 1 OR max(value) - min(value) > {TOLERANCE} AS differs"
            )
        )
        .groupBy(PERIOD)
        .agg(F.expr("any(differs) AS is_stale"))
    )
    reason = f"""CASE
        WHEN old_run_id IS NULL THEN 'never_refreshed'
        WHEN unseen_rows > 0 THEN 'late_rows'
        WHEN {is_blocked} THEN 'blocked'
        WHEN is_stale THEN 'stale_history'
        ELSE '{UP_TO_DATE}'
    END"""
    return unseen_counts.join(staleness, PERIOD, "left").selectExpr(
        *unseen_counts.columns, f"{reason} AS reason"
    )


def _unpivot_published_metrics(variance: DataFrame, forecasts: DataFrame) -> DataFrame:
    prior_values = variance.unpivot(
        [PERIOD, *SERIES_KEY], ["prior_period_value"], "figure", "value"
    )
    forecast_columns = ["forecast_value", "lower_bound", "upper_bound"]
    return prior_values.union(
        forecasts.unpivot([PERIOD, *SERIES_KEY], forecast_columns, "figure", "value")
    )
