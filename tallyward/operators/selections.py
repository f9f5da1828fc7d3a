"""Reconciliation counts for every market, team and feed filter combination available when reviewing a run."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.keys import PERIOD

_RUN_KEY = ("run_id", PERIOD)
_SEGMENT_FILTERS = ("market_filter", "team_filter")


def reconcile_filter_selections(
    runs: DataFrame,
    files: DataFrame,
    events: DataFrame,
    snapshots: DataFrame,
    forecasts: DataFrame,
    issues: DataFrame,
) -> DataFrame:
    """Compute counts and control statuses for each run and filter combination. A null filter means unfiltered.

    Market and team filter the events and select the cut for snapshots and forecasts. The feed filters files and
    issues. Market and team combinations with no events are excluded.
    """
    run_window = f"OVER (PARTITION BY {', '.join(_RUN_KEY)})"
    source_counts = _count_by_source(runs, files, issues).selectExpr(
        "*",
        f"max(source_row_count) {run_window} AS staged_row_count",
        f"IF(source_file_count = max(source_file_count) {run_window}, 'Passed', 'Filtered') AS source_status",
    )
    # The join fans out by feed: each run has one source_counts row per feed, plus an unfiltered total.
    selections = _count_by_segment(runs, events, snapshots, forecasts).join(
        source_counts, list(_RUN_KEY)
    )
    return selections.join(runs.select("run_id"), "run_id", "left_semi").selectExpr(
        *_RUN_KEY,
        *_SEGMENT_FILTERS,
        "source_filter",
        *(
            f"{name}_count"
            for name in (
                "source_file",
                "source_row",
                "staged_row",
                "event",
                "snapshot",
                "forecast",
            )
        ),
        "issue_count",
        "source_status",
        "IF(event_count > 0, 'Passed', 'Incomplete') AS events_status",
        "IF(snapshot_count > 0, 'Passed', 'Incomplete') AS snapshot_status",
        "IF(issue_count > 0, 'Passed with exceptions', 'Passed') AS validation_status",
    )


def _count_by_segment(
    runs: DataFrame, events: DataFrame, snapshots: DataFrame, forecasts: DataFrame
) -> DataFrame:
    market = "nvl(market_name, '')"
    team = "nvl(team_code, '')"
    filter_combinations = f"stack(4, NULL, NULL, {market}, NULL, NULL, {team}, {market}, {team}) AS (market_filter, team_filter)"
    cut_filters = [
        f"IF(cut_type = '{cut_type}', cut_name, NULL) AS {cut_type}_filter"
        for cut_type in ("market", "team")
    ]
    count_inputs = {
        "event_count": events.selectExpr(*_RUN_KEY, filter_combinations).filter(
            "NOT (market_filter <=> '' OR team_filter <=> '')"
        ),
        "snapshot_count": snapshots.selectExpr(*_RUN_KEY, *cut_filters),
        "forecast_count": forecasts.selectExpr(*_RUN_KEY, *cut_filters),
    }
    totals = _sum_by_filters(
        runs,
        _SEGMENT_FILTERS,
        [df.withColumn(name, F.lit(1)) for name, df in count_inputs.items()],
    )
    return totals.filter(
        "event_count > 0 OR coalesce(market_filter, team_filter) IS NULL"
    )


def _count_by_source(runs: DataFrame, files: DataFrame, issues: DataFrame) -> DataFrame:
    source_filter = (
        "explode(array_distinct(array(NULL, source_file_type))) AS source_filter"
    )
    count_dfs = [
        files.selectExpr(
            *_RUN_KEY,
            source_filter,
            "1 AS source_file_count",
            "row_count AS source_row_count",
        ),
        issues.selectExpr(*_RUN_KEY, source_filter, "1 AS issue_count"),
    ]
    return _sum_by_filters(runs, ("source_filter",), count_dfs)


def _sum_by_filters(
    runs: DataFrame, filter_columns: tuple[str, ...], count_dfs: list[DataFrame]
) -> DataFrame:
    """Sum the count columns by run and ``filter_columns``. Every run gets an unfiltered row, even if all counts are zero."""
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        count_dfs,
        runs.select(*_RUN_KEY),
    )
    sum_exprs = [
        F.expr(f"nvl(sum({name}), 0) AS {name}")
        for name in combined.columns
        if name.endswith("_count")
    ]
    return combined.groupBy(*_RUN_KEY, *filter_columns).agg(*sum_exprs)
