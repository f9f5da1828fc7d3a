"""Project how each market's backlog will clear, as a Markov chain over workflow states."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.config import DEFAULTS, Settings
from tallyward.functions.sql import literal, switch
from tallyward.functions.text import all_non_blank
from tallyward.keys import ITEM_KEY, PERIOD
from tallyward.operators.history import next_month_value

# State indices: these three come first, followed by the configured open statuses.
_DONE, _DROPPED, _OTHER = range(3)


def project_backlog(
    events: DataFrame,
    latest_period: str | None,
    months: int = 12,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Project expected open, done and dropped counts of the latest period's backlog for each of the next ``months``.

    Assumes that no new work arrives. Spark aggregates each market's historical state transitions into
    one small transition matrix, whose size depends only on the number of statuses.
    """
    open_states = {
        status: index for index, status in enumerate(settings.open_statuses, _OTHER + 1)
    }
    states = f"sequence(0, {_OTHER + len(open_states)})"
    # A state with no observed outgoing transitions is treated as absorbing.
    transition_prob = "coalesce(try_divide(seen[source].moves_to[target], seen[source].moves), IF(source = target, 1D, 0D))"
    inflow = f"aggregate({states}, 0D, (items, source) -> items + path[month - 1][source] * {transition_prob})"
    initial_counts = (
        f"transform({states}, state -> double(coalesce(seen[state].backlog, 0)))"
    )
    monthly_counts = f"""aggregate(sequence(1, {months}), array({initial_counts}),
        (path, month) -> concat(path, array(transform({states}, target -> {inflow}))))"""
    return (
        _count_transitions_by_market(events, latest_period, open_states)
        .filter("starting_backlog > 0")
        .selectExpr(
            "market_name",
            "starting_backlog",
            f"posexplode({monthly_counts}) AS (months_ahead, expected)",
        )
        .filter("months_ahead > 0")
        .selectExpr(
            "market_name",
            "months_ahead",
            "starting_backlog",
            " + ".join(
                f"expected[{state}]" for state in (_OTHER, *open_states.values())
            )
            + " AS expected_open",
            f"expected[{_DONE}] AS expected_done",
            f"expected[{_DROPPED}] AS expected_dropped",
        )
    )


def _count_transitions_by_market(
    events: DataFrame, latest_period: str | None, open_states: dict[str, int]
) -> DataFrame:
    """Build each market's ``seen`` map from state to current backlog and transition counts (total and by target)."""
    open_state_expr = switch(
        "event_status", {status: str(index) for status, index in open_states.items()}
    )
    target_states = (_DONE, _DROPPED, _OTHER, *open_states.values())
    transition_counts = ", ".join(
        f"count_if(NOT is_newest AND next_state = {target})" for target in target_states
    )
    return (
        events.filter(all_non_blank(*ITEM_KEY))
        .selectExpr(
            PERIOD,
            *ITEM_KEY,
            f"IF(completion_flag, {_DONE}, coalesce({open_state_expr}, {_OTHER})) AS state",
            f"{PERIOD} <=> {literal(latest_period)} AS is_newest",
        )
        .selectExpr(
            "*", f"coalesce({next_month_value('state')}, {_DROPPED}) AS next_state"
        )
        .filter(f"state != {_DONE}")
        .groupBy("market_name", "state")
        .agg(
            F.expr("count_if(is_newest) AS backlog"),
            F.expr("count_if(NOT is_newest) AS moves"),
            F.expr(f"array({transition_counts}) AS moves_to"),
        )
        .groupBy("market_name")
        .agg(
            F.expr("sum(backlog) AS starting_backlog"),
            F.expr(
                "map_from_entries(collect_list(struct(state, struct(backlog, moves, moves_to)))) AS seen"
            ),
        )
    )
