"""Training and scoring datasets for the operational models.

Features are point-in-time correct: they use only data that was available in each case's month.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.config import DEFAULTS, ROSTER, Settings
from tallyward.functions.dates import (
    period_to_month_index,
    next_period_end,
    period_start,
)
from tallyward.functions.identifiers import normalize_phone
from tallyward.functions.text import all_non_blank
from tallyward.keys import ITEM_KEY, PERIOD
from tallyward.models.linear import DurationModel, RiskModel
from tallyward.operators.history import next_month_value
from tallyward.operators.joins import lookup_join
from tallyward.operators.ranking import top_n_per_group
from tallyward.operators.staging import filter_by_feed
from tallyward.runtime import materialize

# Attributes with a historical turnaround feature, and the number of completions at which it is shrunk by half.
_PACE_FEATURES = {
    "specialty_name": "specialty_pace",
    "team_code": "team_pace",
    "owner_name": "owner_pace",
}
_PACE_PRIOR_CASES = 5

SLA_BREACH_MODEL = RiskModel(
    "breached_next",
    "risk",
    ("event_status", "age_weeks", "status_at_age", "can_breach"),
    numbers=("log_age", *_PACE_FEATURES.values()),
    shrinkage=1.0,
)
TURNAROUND_MODEL = DurationModel(
    "turnaround_days",
    "predicted_days",
    ("specialty_name", "market_name", "team_code", "owner_name", "received_weekday"),
)
AUDIT_FAILURE_MODEL = RiskModel(
    "audit_flagged",
    "risk",
    (
        "market_name",
        "has_usable_phone",
        "has_address",
        "flagged_last_time",
        "times_flagged",
        "times_passed",
    ),
)


def build_sla_breach_cases(
    events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return open items within the SLA, labelled by whether they breach it in the next month (``label_month``)."""
    completed_in_period = (
        f"completion_flag AND completed_date >= {period_start(PERIOD)}"
    )
    items_df = materialize(
        events.filter(all_non_blank(*ITEM_KEY))
        .selectExpr(
            PERIOD,
            *ITEM_KEY,
            *_PACE_FEATURES,
            "event_status",
            "backlog_age_days",
            f"IF({completed_in_period}, log2((turnaround_days + 1) / {settings.sla_days + 1}), NULL) AS slowness",
            f"{next_month_value('backlog_over_sla_flag')} AS breached_next",
        )
        .filter(f"backlog_age_days <= {settings.sla_days} OR slowness IS NOT NULL")
    )
    open_items_df = items_df.filter("backlog_age_days IS NOT NULL")
    for attribute, feature_name in _PACE_FEATURES.items():
        open_items_df = lookup_join(
            open_items_df,
            _compute_pace_feature(items_df, attribute, feature_name),
            [attribute, PERIOD],
            spread_by=ITEM_KEY,
        )
    return open_items_df.selectExpr(
        PERIOD,
        *ITEM_KEY,
        "backlog_age_days",
        "breached_next",
        f"{period_to_month_index(PERIOD)} + 1 AS label_month",
        "event_status",
        "floor(greatest(backlog_age_days, -1) / 7) AS age_weeks",
        "concat(event_status, '/', floor(greatest(backlog_age_days, -1) / 14)) AS status_at_age",
        f"backlog_age_days + day({next_period_end(PERIOD)}) > {settings.sla_days} AS can_breach",
        "log2(greatest(backlog_age_days, 0) + 1) AS log_age",
        *_PACE_FEATURES.values(),
    )


def build_turnaround_cases(events: DataFrame) -> DataFrame:
    """Return completed onboarding cases, deduplicated to the first month in which each was reported."""
    completed_df = events.filter(
        f"completion_flag AND turnaround_days IS NOT NULL AND {all_non_blank(*ITEM_KEY)}"
    )
    return (
        top_n_per_group(
            completed_df, [*ITEM_KEY, "received_date"], PERIOD, 1, "report_num"
        )
        .selectExpr(
            "*",
            "weekday(received_date) AS received_weekday",
            f"{period_to_month_index(PERIOD)} AS label_month",
        )
        .select(
            PERIOD,
            "provider_npi",
            TURNAROUND_MODEL.label,
            "label_month",
            *TURNAROUND_MODEL.categories,
        )
    )


def build_audit_cases(events: DataFrame, staged: DataFrame) -> DataFrame:
    """Return all listings with contact and audit history features, labelled if they were audited that month."""
    contact_details_df = filter_by_feed(staged, ROSTER).selectExpr(
        PERIOD,
        "source_file_name AS roster_file",
        "source_row_num AS roster_row",
        f"{normalize_phone('phone_number')} IS NOT NULL AS has_usable_phone",
        f"{all_non_blank('address_line')} AS has_address",
    )
    history_window = f"""OVER (PARTITION BY {", ".join(ITEM_KEY)} ORDER BY {PERIOD}
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return (
        events.filter(all_non_blank(*ITEM_KEY))
        .join(contact_details_df.hint("merge"), [PERIOD, "roster_file", "roster_row"])
        .selectExpr("*", "IF(audit_file IS NULL, NULL, qa_issue_flag) AS audit_flagged")
        .selectExpr(
            "*",
            f"last(audit_flagged) IGNORE NULLS {history_window} AS flagged_last_time",
            f"least(count_if(audit_flagged) {history_window}, 3) AS times_flagged",
            f"least(count_if(NOT audit_flagged) {history_window}, 3) AS times_passed",
            f"{period_to_month_index(PERIOD)} AS label_month",
        )
        .select(
            PERIOD,
            "provider_npi",
            AUDIT_FAILURE_MODEL.label,
            "label_month",
            *AUDIT_FAILURE_MODEL.categories,
        )
    )


def _compute_pace_feature(
    items_df: DataFrame, attribute: str, feature_name: str
) -> DataFrame:
    """Compute the smoothed cumulative mean log ratio of turnaround to SLA, per ``attribute`` value and month."""
    cumulative_window = f"OVER (PARTITION BY {attribute} ORDER BY {PERIOD})"
    return (
        items_df.groupBy(attribute, PERIOD)
        .agg(F.expr("sum(slowness) AS slowness"), F.expr("count(slowness) AS cases"))
        .selectExpr(
            attribute,
            PERIOD,
            f"sum(slowness) {cumulative_window} / ({_PACE_PRIOR_CASES} + sum(cases) {cumulative_window}) AS {feature_name}",
        )
    )
