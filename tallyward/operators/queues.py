"""Work item views: open queues, aging and each provider's latest state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.config import DEFAULTS, Settings
from tallyward.functions.dates import period_end, period_start
from tallyward.functions.numbers import percentage
from tallyward.functions.sql import literal
from tallyward.functions.text import all_non_blank, humanize_code
from tallyward.keys import ITEM_KEY, PERIOD
from tallyward.operators.dimensions import with_team_names
from tallyward.operators.ranking import top_n_per_group

NO_FILTER = "All"

# Either column can serve as an open item's age. Most open items have only a backlog age.
_UNPIVOT_AGES = "stack(2, 'turnaround_days', turnaround_days, 'backlog_age_days', backlog_age_days) AS (age_basis, age)"
_YEAR_TO_DATE_WINDOW = "OVER (PARTITION BY year(calendar_date) ORDER BY calendar_date)"
# Column name, label and range predicate of each aging bucket.
_AGING_BUCKETS = (
    ("aging_under_30_days", "< 30 Days", "<= 30"),
    ("aging_31_to_60_days", "31-60 Days", "BETWEEN 31 AND 60"),
    ("aging_61_to_90_days", "61-90 Days", "BETWEEN 61 AND 90"),
    ("aging_over_90_days", "90+ Days", "> 90"),
)


def compute_queue_aging(events: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute aging buckets, SLA breaches and SLA compliance for open items by period, market and team name."""
    count_exprs = {
        "total_active_cases": "count(*)",
        **{
            column: f"count_if(age {predicate})"
            for column, _, predicate in _AGING_BUCKETS
        },
        "total_sla_breaches": "count_if(backlog_over_sla_flag)",
    }
    counts_by_team_code = (
        events.filter(f"backlog_flag AND {all_non_blank('market_name', 'team_code')}")
        .selectExpr("*", _UNPIVOT_AGES)
        .groupBy(PERIOD, "market_name", "team_code", "age_basis")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()))
    )
    compliance_pct = percentage(
        "total_active_cases - total_sla_breaches", "total_active_cases"
    )
    return (
        with_team_names(counts_by_team_code, teams)
        .groupBy(PERIOD, "market_name", "team_name", "age_basis")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in count_exprs))
        .selectExpr("*", f"{compliance_pct} AS sla_compliance_pct")
    )


def get_oldest_open_items(
    events: DataFrame, limit: int = 25, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the oldest open items per period and age basis, with aging bucket and SLA status."""
    open_items = events.filter("backlog_flag AND market_name != ''").selectExpr(
        "*", _UNPIVOT_AGES
    )
    oldest = top_n_per_group(
        open_items,
        [PERIOD, "age_basis"],
        "age DESC, provider_npi, market_name",
        limit,
        "queue_rank",
    )
    when_clauses = " ".join(
        f"WHEN age_days {predicate} THEN '{label}'"
        for _, label, predicate in _AGING_BUCKETS
    )
    return oldest.selectExpr("*", "coalesce(age, 0) AS age_days").selectExpr(
        PERIOD,
        "age_basis",
        "queue_rank",
        "provider_npi",
        "provider_name",
        "specialty_name",
        "market_name",
        "event_status",
        "age_days",
        f"CASE {when_clauses} END AS aging_bucket",
        f"IF(backlog_over_sla_flag OR age_days > {settings.sla_days}, 'SLA BREACH', 'WITHIN SLA') AS sla_status",
    )


def get_latest_provider_states(events: DataFrame) -> DataFrame:
    """Return the latest event per NPI by event date. Ties go to the later period and then the later roster row."""
    latest_event = f"""max(struct(
        event_date, {PERIOD}, roster_file, roster_row,
        market_name, provider_name, specialty_name, event_status, source_system))"""
    return (
        events.filter("provider_npi IS NOT NULL AND event_date IS NOT NULL")
        .groupBy("provider_npi")
        .agg(F.expr(f"{latest_event} AS newest"))
        .selectExpr(
            "provider_npi",
            *(
                f"newest.{name}"
                for name in (
                    PERIOD,
                    "market_name",
                    "provider_name",
                    "specialty_name",
                    "event_status",
                )
            ),
            "newest.event_date AS effective_date",
            "newest.source_system",
        )
    )


def filter_events(
    events: DataFrame, market: str = NO_FILTER, team: str = NO_FILTER
) -> DataFrame:
    """Filter events by market, team or both. ``All`` disables a filter."""
    for column, value in (("market_name", market), ("team_code", team)):
        if value != NO_FILTER:
            events = events.filter(F.col(column) == value)
    return events


def build_drilldown(
    events: DataFrame, market: str = NO_FILTER, team: str = NO_FILTER
) -> DataFrame:
    """Format work items for display, with a status label and Yes/No flags."""
    flags = {
        "completed": "completion_flag",
        "open_backlog": "backlog_flag",
        "qa_flag": "qa_issue_flag",
    }
    return filter_events(events, market, team).selectExpr(
        PERIOD,
        *ITEM_KEY,
        "provider_name",
        "team_code",
        f"{humanize_code('event_status')} AS status_label",
        *(f"IF({flag}, 'Yes', 'No') AS {name}" for name, flag in flags.items()),
    )


def count_daily_events(events: DataFrame, periods: Sequence[str]) -> DataFrame:
    """Count events per day and year to date, from January 1 of the first period's year to the last period's end."""
    first_period = literal(min(periods, default=None))
    last_period = literal(max(periods, default=None))
    date_range = f"sequence(trunc({period_start(first_period)}, 'year'), {period_end(last_period)})"
    calendar = events.sparkSession.sql(f"SELECT explode({date_range}) AS calendar_date")
    daily_counts = events.groupBy(F.expr("event_date AS calendar_date")).agg(
        F.expr("count(*) AS event_count")
    )
    return (
        calendar.join(daily_counts, "calendar_date", "left")
        .fillna(0, "event_count")
        .selectExpr("*", f"sum(event_count) {_YEAR_TO_DATE_WINDOW} AS events_ytd")
    )
