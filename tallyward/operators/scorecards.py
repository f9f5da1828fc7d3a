"""Format and rank KPI values for the monthly operating review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.catalog import COUNT_KPIS, HEADLINE_KPIS, kpi_attribute, kpi_position
from tallyward.functions.numbers import format_count, format_kpi
from tallyward.functions.sql import is_in, literal, switch
from tallyward.functions.text import format_template
from tallyward.keys import CUT_KEY, PERIOD, SERIES_KEY, get_scope_columns
from tallyward.operators.series import VARIANCE_STATE, series_window, periods_between

SCORECARD_COLUMNS = (
    PERIOD,
    *SERIES_KEY,
    "kpi_name",
    "current_text",
    "prior_text",
    "change_text",
    "interpretation",
)
_NO_PRIOR_LABEL = "'No prior period'"
_STATE_LABELS = {
    "favorable": "Favorable",
    "unfavorable": "Needs attention",
    "neutral": "No material change",
}
_CHANGE_TEXT = format_kpi(
    "variance_value", kpi_attribute("display_format"), change=True
)


def select_cut(
    rows: DataFrame, market: str | None = None, team: str | None = None
) -> DataFrame:
    """Filter KPI rows to the overall cut, one market or one team. Passing both returns no rows, as no such cut exists."""
    if market is not None and team is not None:
        return rows.limit(0)
    if market is None and team is None:
        return rows.filter("cut_type = 'overall'")
    cut_type, cut_name = ("team", team) if market is None else ("market", market)
    return rows.filter(
        (F.col("cut_type") == cut_type) & (F.col("cut_name") == cut_name)
    )


def scorecard(variance: DataFrame) -> DataFrame:
    """Add the KPI name and display text for the current value, prior value, change and interpretation."""
    display_format = kpi_attribute("display_format")
    state_label = switch(
        VARIANCE_STATE,
        {state: literal(label) for state, label in _STATE_LABELS.items()},
    )
    return variance.withColumns(
        {
            "kpi_name": F.expr(kpi_attribute("name")),
            "current_text": F.expr(format_kpi("actual_value", display_format)),
            "prior_text": F.expr(
                f"coalesce({format_kpi('prior_period_value', display_format)}, {_NO_PRIOR_LABEL})"
            ),
            "change_text": F.expr(f"coalesce({_CHANGE_TEXT}, {_NO_PRIOR_LABEL})"),
        }
    ).selectExpr("*", f"concat_ws(' · ', {state_label}, change_text) AS interpretation")


def build_headline_cards(variance: DataFrame, periods: Sequence[str]) -> DataFrame:
    """Build the four headline cards for each cut and period. ``periods`` must list every period in ``variance``.

    Periods in which a cut has no events are filled with cards marked as unavailable.
    """
    is_observed = f"{PERIOD} = observed_period"
    return (
        scorecard(
            variance.filter(is_in("kpi_code", [kpi.code for kpi in HEADLINE_KPIS]))
        )
        .selectExpr(
            "*",
            f"IF(row_number() {series_window()} > 1, {PERIOD}, NULL) AS from_period",
            f"lead({PERIOD}) {series_window()} AS next_period",
        )
        .withColumnRenamed(PERIOD, "observed_period")
        .selectExpr(
            "*",
            f"explode({periods_between(periods, 'from_period', 'next_period')}) AS {PERIOD}",
        )
        .selectExpr(
            PERIOD,
            *SERIES_KEY,
            f"{kpi_position(HEADLINE_KPIS)} AS card_num",
            f"IF({is_observed}, current_text, 'Unavailable') AS current_text",
            *(
                f"IF({is_observed}, {name}, NULL) AS {name}"
                for name in ("prior_text", "change_text", "variance_state")
            ),
        )
    )


def compare_segments(variance: DataFrame) -> DataFrame:
    """Rank markets and teams among their peers and flag the driver: the top unfavorable segment, or else rank 1."""
    peer_partition = f"PARTITION BY {PERIOD}, cut_type, kpi_code"
    rank_order = "actual_value DESC, cut_name"
    is_additive = is_in("kpi_code", [kpi.code for kpi in COUNT_KPIS])
    top_unfavorable_rank = f"min(IF(variance_state = 'unfavorable', peer_rank, NULL)) OVER ({peer_partition})"
    return (
        variance.filter("cut_type != 'overall'")
        .selectExpr(
            PERIOD,
            *SERIES_KEY,
            "actual_value",
            "variance_state",
            f"row_number() OVER ({peer_partition} ORDER BY {rank_order}) AS peer_rank",
        )
        .selectExpr(
            "*",
            f"peer_rank = coalesce({top_unfavorable_rank}, 1) AS is_driver",
            f"IF({is_additive}, try_divide(actual_value, sum(actual_value) OVER ({peer_partition})), NULL) AS share_of_total",
        )
    )


def build_operating_briefings(snapshots: DataFrame, readiness: DataFrame) -> DataFrame:
    """Summarize each run and cut with its first two unfavorable KPI changes, in catalog order, and two next actions.

    ``readiness`` is the output of ``controls.assess_readiness`` for the runs that the snapshots belong to.
    """
    change_message = format_template(
        "**{name}** moved {change} versus the prior period.",
        name=kpi_attribute("name"),
        change=_CHANGE_TEXT,
    )
    unfavorable_change = f"IF({VARIANCE_STATE} = 'unfavorable', struct({kpi_position()} AS position, {change_message} AS text), NULL)"
    no_unfavorable_message = "'Headline persisted KPIs showed no unfavorable period-over-period movement for this cut.'"
    review_issues_action = format_template(
        "Use QA & tie-outs to review {count} logged validation exception(s) and their source context.",
        count=format_count("validation_issue_count"),
    )
    review_trends_action = (
        "'Use the trend and segment views to confirm where the period changed.'"
    )
    return (
        snapshots.groupBy("run_id", PERIOD, *CUT_KEY)
        .agg(F.expr(f"sort_array(collect_list({unfavorable_change})).text AS changes"))
        .join(
            readiness.select("run_id", "next_action", "validation_issue_count"),
            "run_id",
        )
        .selectExpr(
            PERIOD,
            *CUT_KEY,
            f"coalesce(get(changes, 0), {no_unfavorable_message}) AS change_1",
            "get(changes, 1) AS change_2",
            "next_action AS action_1",
            f"IF(validation_issue_count > 0, {review_issues_action}, {review_trends_action}) AS action_2",
        )
    )


def get_filter_options(events: DataFrame, sources: DataFrame) -> DataFrame:
    """Return distinct market, team and feed filter values with a sort order. ``sources`` holds staged rows or source files."""
    scope_columns = get_scope_columns(events)
    unpivot_segments = "stack(2, 'market', market_name, 'team', team_code) AS (filter_name, filter_value)"
    sort_order = f"row_number() OVER (PARTITION BY {', '.join(scope_columns)}, filter_name ORDER BY filter_value)"
    return (
        events.selectExpr(*scope_columns, unpivot_segments)
        .union(sources.selectExpr(*scope_columns, "'source'", "source_file_type"))
        .filter("filter_value != ''")
        .distinct()
        .selectExpr("*", f"{sort_order} AS sort_order")
    )
