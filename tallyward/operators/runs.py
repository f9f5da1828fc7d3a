"""Period versioning. Each refresh is a run, and a period's latest successful run is its current version.

A runs table has at least ``run_id``, ``reporting_period`` and ``run_status``. It has one row per
refresh regardless of data volume, so its IDs and timestamps are safe to broadcast.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.config import DEFAULTS, Settings
from tallyward.functions.dates import period_to_month_index
from tallyward.functions.sql import literal, switch
from tallyward.keys import (
    CUT_KEY,
    PERIOD,
    SERIES_KEY,
    SOURCE_FILE_KEY,
    get_scope_columns,
)
from tallyward.operators.ranking import top_n_per_group
from tallyward.operators.series import (
    FORECAST_COLUMNS,
    IS_FORECAST_KPI,
    TOLERANCE,
    with_forecast_labels,
    with_variance,
)

RUNNING = "running"
SUCCESS = "success"
FAILED = "failed"
RUN_COUNT_COLUMNS = (
    "source_file_count",
    "staged_row_count",
    "event_row_count",
    "validation_issue_count",
    "kpi_snapshot_count",
    "forecast_count",
)
_PERIOD_WINDOW = f"OVER (PARTITION BY {PERIOD} ORDER BY run_id)"


def successful_runs(runs: DataFrame) -> DataFrame:
    """Return the successful runs, whose rows are visible to readers."""
    return runs.filter(f"run_status = '{SUCCESS}'")


def with_is_current(runs: DataFrame) -> DataFrame:
    """Flag each period's latest successful run. A later failed or unfinished run does not supersede it."""
    latest_run_id = (
        f"max(IF(run_status = '{SUCCESS}', run_id, NULL)) OVER (PARTITION BY {PERIOD})"
    )
    return runs.withColumn("is_current", F.expr(f"run_id <=> {latest_run_id}"))


def current_runs(runs: DataFrame) -> DataFrame:
    """Return each period's latest successful run."""
    return with_is_current(successful_runs(runs)).filter("is_current")


def filter_by_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep the rows that belong to the given runs. Stored partitions of other runs are pruned."""
    return df.join(F.broadcast(runs.select("run_id")), "run_id", "left_semi")


def rows_seen_by(runs: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the staged rows of each run's period that had landed by its start time, tagged with its ``run_id``."""
    joined = staged.join(
        F.broadcast(runs.select("run_id", PERIOD, "run_started_at")), PERIOD
    )
    return joined.filter("landed_at <= run_started_at").drop("run_started_at")


def filter_visible_to_any_run(runs: DataFrame, staged: DataFrame) -> DataFrame:
    """Keep the staged rows that ``rows_seen_by`` returns for at least one run, without duplicating them per run.

    Each period's latest start time is collected eagerly into a filter, since a join would rerun for every feed scan.
    """
    latest_starts = (
        runs.groupBy(PERIOD)
        .agg(F.expr("max(run_started_at) AS started"))
        .toArrow()
        .to_pylist()
    )
    cutoff_expr = switch(
        PERIOD, {row[PERIOD]: literal(row["started"]) for row in latest_starts}
    )
    return staged.filter(f"landed_at <= {cutoff_expr}")


def source_files(staged: DataFrame) -> DataFrame:
    """Return the source files of the staged rows, with the ``row_count`` of each."""
    return staged.groupBy(*get_scope_columns(staged), *SOURCE_FILE_KEY).agg(
        F.expr("count(*) AS row_count")
    )


def with_row_counts(
    df: DataFrame, tables: Mapping[str, DataFrame], key: str = "run_id"
) -> DataFrame:
    """Add one column per entry in ``tables``, holding that table's row count per ``key`` (0 if there are no rows)."""
    table_counts = [
        table_df.groupBy(key).agg(
            F.expr("count(*) AS row_count"), F.expr(f"'{name}' AS counted")
        )
        for name, table_df in tables.items()
    ]
    pivoted_counts = (
        reduce(DataFrame.union, table_counts)
        .groupBy(key)
        .agg(
            *(
                F.expr(f"sum(IF(counted = '{name}', row_count, 0)) AS {name}")
                for name in tables
            )
        )
    )
    return df.join(pivoted_counts, key, "left").fillna(0, list(tables))


def build_run_history(runs: DataFrame) -> DataFrame:
    """Map each of the given successful runs to its source runs, as ``run_id``, ``run_period`` and ``source_run_id``.

    A run's sources are the run itself and, for each earlier period, the run that was current when it was created.
    """
    source_runs = runs.selectExpr(
        "run_id AS source_run_id",
        f"{period_to_month_index(PERIOD)} AS source_month",
        f"lead(run_id) {_PERIOD_WINDOW} AS replaced_by",
    )
    last_month = runs.selectExpr(f"max({period_to_month_index(PERIOD)})").scalar()
    dependent_runs = runs.selectExpr(
        "run_id", f"{PERIOD} AS run_period", f"{period_to_month_index(PERIOD)} AS month"
    )
    return (
        source_runs.withColumn("last_month", last_month)
        .selectExpr("*", "explode(sequence(source_month, last_month)) AS month")
        .join(dependent_runs, "month")
        .filter(
            "source_run_id <= run_id AND (replaced_by IS NULL OR run_id < replaced_by)"
        )
        .select("run_id", "run_period", "source_run_id")
    )


def compute_variance_as_of_run(snapshots: DataFrame, history: DataFrame) -> DataFrame:
    """Compare the snapshots of each run in ``history`` with the prior values as of that run."""
    observations = _get_recent_observations(snapshots, history, depth=2)
    return (
        with_variance(observations, within=["run_id"])
        .filter(f"{PERIOD} = run_period")
        .drop("run_period")
    )


def compute_forecasts_as_of_run(
    snapshots: DataFrame, history: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute forecasts for each run in ``history`` from the values as of that run, skipping runs without events."""
    forecasts = (
        _get_recent_observations(
            snapshots.filter(IS_FORECAST_KPI), history, settings.forecast_window
        )
        .groupBy("run_id", F.expr(f"run_period AS {PERIOD}"), *SERIES_KEY)
        .agg(
            F.expr("count(*) AS observations"),
            F.expr("avg(actual_value) AS forecast_value"),
            F.expr("min(actual_value) AS lower_bound"),
            F.expr("max(actual_value) AS upper_bound"),
        )
        .filter(f"observations = {settings.forecast_window}")
        .join(
            snapshots.filter("cut_type = 'overall'").select("run_id").distinct(),
            "run_id",
            "left_semi",
        )
    )
    return with_forecast_labels(forecasts, settings).select(
        "run_id", PERIOD, *SERIES_KEY, *FORECAST_COLUMNS
    )


def find_restatements(snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """Find the values that each successful run added, removed or changed versus the period's previous one."""
    reruns = (
        successful_runs(runs)
        .selectExpr("run_id", f"lag(run_id) {_PERIOD_WINDOW} AS previous_run_id")
        .filter("previous_run_id IS NOT NULL")
    )
    old_values = snapshots.selectExpr(
        "run_id AS previous_run_id", PERIOD, *SERIES_KEY, "actual_value AS old_value"
    )
    new_values = snapshots.selectExpr(
        "run_id", PERIOD, *SERIES_KEY, "actual_value AS new_value"
    )
    join_keys = ["run_id", "previous_run_id", PERIOD, *SERIES_KEY]
    change_type = f"""CASE
        WHEN old_value IS NULL THEN 'added'
        WHEN new_value IS NULL THEN 'removed'
        WHEN abs(new_value - old_value) > {TOLERANCE} THEN 'changed'
    END"""
    return (
        old_values.join(reruns, "previous_run_id")
        .join(new_values.join(reruns, "run_id"), join_keys, "full")
        .selectExpr(
            *join_keys, f"{change_type} AS change_type", "old_value", "new_value"
        )
        .filter("change_type IS NOT NULL")
    )


def _get_recent_observations(
    snapshots: DataFrame, history: DataFrame, depth: int
) -> DataFrame:
    """Return the last ``depth`` values of each series as of each run.

    A cut's KPIs are always observed together, so they are shuffled as one row, bounded in size by the KPI catalog.
    """
    kpi_struct = "struct(kpi_code, snapshot_date, actual_value, numerator_value, denominator_value)"
    kpis_by_cut = snapshots.groupBy(
        F.expr("run_id AS source_run_id"), PERIOD, *CUT_KEY
    ).agg(F.expr(f"collect_list({kpi_struct}) AS kpis"))
    recent = top_n_per_group(
        kpis_by_cut.join(history, "source_run_id"),
        ["run_id", *CUT_KEY],
        f"{PERIOD} DESC",
        depth,
        "recency",
    )
    return recent.selectExpr("run_id", "run_period", PERIOD, *CUT_KEY, "inline(kpis)")
