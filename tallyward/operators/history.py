"""Track month-over-month changes to work items.

An item has at most one event per month, so every window partition here is bounded by the number of months.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.dates import period_to_month_index, month_index_to_period
from tallyward.functions.sql import Sql, is_in, record, inline_records, string_array
from tallyward.functions.text import all_non_blank
from tallyward.keys import ITEM_KEY, PERIOD

_ITEM_WINDOW = f"OVER (PARTITION BY {', '.join(ITEM_KEY)} ORDER BY {PERIOD})"
_TRACKED_FIELDS = (
    "provider_name",
    "specialty_name",
    "team_code",
    "owner_name",
    "event_status",
)


def previous_month_value(value: Sql) -> Sql:
    """Return SQL for the item's ``value`` in the previous calendar month, or null if it has no event that month."""
    month_index = period_to_month_index(PERIOD)
    return f"IF(lag({month_index}) {_ITEM_WINDOW} = {month_index} - 1, lag({value}) {_ITEM_WINDOW}, NULL)"


def next_month_value(value: Sql) -> Sql:
    """Return SQL for the item's ``value`` in the next calendar month, or null if it has no event that month."""
    month_index = period_to_month_index(PERIOD)
    return f"IF(lead({month_index}) {_ITEM_WINDOW} = {month_index} + 1, lead({value}) {_ITEM_WINDOW}, NULL)"


def detect_listing_changes(merged: DataFrame, periods: Sequence[str]) -> DataFrame:
    """Return the listings added, removed or changed between consecutive ``periods``.

    ``periods`` must list every period that has events, in order.
    """
    periods_array = string_array(periods)
    diff_exprs = ", ".join(
        f"IF({name} <=> lag({name}) {_ITEM_WINDOW}, NULL, '{name}')"
        for name in _TRACKED_FIELDS
    )
    upsert_record = record(
        changed_at="position",
        change_type="CASE WHEN NOT was_listed THEN 'added' WHEN differences != '' THEN 'changed' END",
        changed_fields="IF(was_listed, differences, NULL)",
    )
    removal_record = record(
        changed_at="position + 1",
        change_type="IF(stays_listed, NULL, 'removed')",
        changed_fields="string(NULL)",
    )
    return (
        merged.filter(all_non_blank(*ITEM_KEY))
        .selectExpr(
            "*",
            f"CAST(array_position({periods_array}, {PERIOD}) AS INT) - 1 AS position",
        )
        .selectExpr(
            *ITEM_KEY,
            "position",
            f"lag(position) {_ITEM_WINDOW} <=> position - 1 AS was_listed",
            f"lead(position) {_ITEM_WINDOW} <=> position + 1 AS stays_listed",
            f"concat_ws(',', {diff_exprs}) AS differences",
        )
        .selectExpr(*ITEM_KEY, inline_records([upsert_record, removal_record]))
        .filter(
            f"change_type IS NOT NULL AND changed_at BETWEEN 1 AND {len(periods) - 1}"
        )
        .selectExpr(
            f"get({periods_array}, changed_at) AS {PERIOD}",
            *ITEM_KEY,
            f"get({periods_array}, changed_at - 1) AS previous_period",
            "change_type",
            "changed_fields",
        )
    )


def to_monthly_intervals(events: DataFrame) -> DataFrame:
    """Convert each event with a non-blank item key to a one-month interval for ``merge_adjacent_intervals``."""
    return events.filter(all_non_blank(*ITEM_KEY)).selectExpr(
        *ITEM_KEY,
        f"{PERIOD} AS first_period",
        f"{PERIOD} AS last_period",
        "event_status",
        "team_code",
        "1 AS month_count",
    )


def merge_adjacent_intervals(intervals: DataFrame) -> DataFrame:
    """Merge an item's contiguous intervals that have the same status and team."""
    state_columns = [*ITEM_KEY, "event_status", "team_code"]
    cumulative_months = f"sum(month_count) OVER (PARTITION BY {', '.join(state_columns)} ORDER BY first_period)"
    # Gaps and islands: the month index minus the cumulative months in a state is constant while the item stays in it.
    return (
        intervals.selectExpr(
            "*",
            f"{period_to_month_index('last_period')} - {cumulative_months} AS months_elsewhere",
        )
        .groupBy(*state_columns, "months_elsewhere")
        .agg(
            F.expr("min(first_period) AS first_period"),
            F.expr("max(last_period) AS last_period"),
            F.expr("CAST(sum(month_count) AS INT) AS month_count"),
        )
        .select(*intervals.columns)
    )


def roll_backlog_forward(events: DataFrame, periods: Sequence[str]) -> DataFrame:
    """Compute the backlog roll-forward per market and period: opening + new + reopened - completed - dropped = closing."""
    current_month_record = record(
        period=PERIOD, was_open="open_before", is_open="backlog_flag"
    )
    dropped_record = record(
        period=f"IF(open_after IS NULL, {month_index_to_period(f'{period_to_month_index(PERIOD)} + 1')}, NULL)",
        was_open="backlog_flag",
        is_open="boolean(NULL)",
    )
    return (
        events.filter("market_name != ''")
        .selectExpr(
            PERIOD,
            "market_name",
            "backlog_flag",
            f"{previous_month_value('backlog_flag')} AS open_before",
            f"{next_month_value('backlog_flag')} AS open_after",
        )
        .selectExpr(
            "market_name", inline_records([current_month_record, dropped_record])
        )
        .filter(is_in("period", periods))
        .groupBy(F.expr(f"period AS {PERIOD}"), "market_name")
        .agg(
            F.expr("count_if(was_open) AS opening_backlog"),
            F.expr("count_if(is_open AND was_open IS NULL) AS new_open"),
            F.expr("count_if(is_open AND NOT was_open) AS reopened"),
            F.expr("count_if(was_open AND NOT is_open) AS completed"),
            F.expr("count_if(was_open AND is_open IS NULL) AS dropped"),
            F.expr("count_if(is_open) AS closing_backlog"),
        )
    )
