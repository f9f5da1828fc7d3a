"""Build one canonical work item (an "event") per provider, market and month from staged rows.

The feeds are merged without joins. Each row becomes a candidate struct whose leading fields are its
sort key, and one aggregation keeps the maximum candidate per feed. This needs a single shuffle, and
skewed items are pre-aggregated to one row per task before it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.config import AUDIT, DEFAULTS, ONBOARDING, ROSTER, Settings
from tallyward.functions.dates import period_end
from tallyward.functions.sql import Sql, is_in_null_safe, record, switch
from tallyward.keys import ITEM_KEY, PERIOD, SOURCE_ROW_KEY, get_scope_columns
from tallyward.operators.gathering import ShuffleStrategy, aggregate_max_by_item
from tallyward.operators.joins import lookup_join

# Maps each feed to the struct column that holds its deduplicated record for an item.
FEED_RECORD_COLUMNS = {ROSTER: "roster", ONBOARDING: "onboarding", AUDIT: "audit"}

EVENT_STATE_COLUMNS = (
    *ITEM_KEY,
    "provider_name",
    "specialty_name",
    "team_code",
    "event_status",
    "event_date",
    "completion_flag",
    "turnaround_days",
    "backlog_flag",
    "backlog_age_days",
    "backlog_over_sla_flag",
    "qa_issue_flag",
    "required_field_complete_flag",
)
EVENT_COLUMNS = (*EVENT_STATE_COLUMNS, "event_type", "source_system")


def _date_rank_nulls_last(date: str) -> Sql:
    return f"coalesce(unix_date({date}), {2**31 - 1}) AS {date}_rank"


_CANDIDATE_STRUCTS = {
    ROSTER: """struct(
        source_file_name, source_row_num,
        provider_name, specialty_name, team_code, workflow_status, effective_date)""",
    ONBOARDING: f"""struct(
        {_date_rank_nulls_last("received_date")}, {_date_rank_nulls_last("completed_date")}, source_file_name, source_row_num,
        team_code, workflow_status, owner_name, received_date, completed_date)""",
    AUDIT: f"""struct(
        {_date_rank_nulls_last("audit_date")}, source_file_name, source_row_num,
        workflow_status, audit_date, audit_result, audit_issue_type)""",
}


def build_events(
    staged: DataFrame,
    settings: Settings = DEFAULTS,
    gathering: ShuffleStrategy | None = None,
) -> DataFrame:
    """Build one event per item on the roster, with its merged fields, lineage and flags.

    Pass a shuffle strategy as ``gathering`` if the output will be partitioned by month, or if several runs share rows.
    """
    return with_flags(
        merge_feed_records(deduplicate_feeds(staged, gathering)), settings
    )


def mask_free_text(staged: DataFrame) -> DataFrame:
    """Mask free-text columns for callers that only need counts, preserving just the null checks that flags use.

    The resulting flags are unchanged, while far fewer bytes are scanned and shuffled.
    """
    return _mask_text_columns(
        mask_owner_and_finding(staged),
        presence_only="provider_name",
        unused="specialty_name",
    )


def mask_owner_and_finding(staged: DataFrame) -> DataFrame:
    """Mask the owner and audit issue text for callers that select only ``EVENT_STATE_COLUMNS``.

    Those columns exclude the owner and record an audit issue only as a flag.
    """
    return _mask_text_columns(
        staged, presence_only="audit_issue_type", unused="owner_name"
    )


def _mask_text_columns(staged: DataFrame, presence_only: str, unused: str) -> DataFrame:
    presence_marker = F.expr(f"IF({presence_only} IS NULL, NULL, '')")
    return staged.withColumns(
        {presence_only: presence_marker, unused: F.expr("CAST(NULL AS STRING)")}
    )


def deduplicate_feeds(
    staged: DataFrame, gathering: ShuffleStrategy | None = None
) -> DataFrame:
    """Return one row per item with each feed's top-ranked record, or null if the feed has none. Null keys compare equal.

    The last roster row in file order is kept. Onboarding rows rank by received date then completed date,
    and audit rows by audit date. A null date outranks any other date, and ties go to the last row in file order.
    """
    if gathering is None:
        return select_best_candidates(to_candidates(staged))
    return gathering.greatest(
        staged, FEED_RECORD_COLUMNS.values(), lambda df: df.selectExpr("*", *_entries())
    )


def to_candidates(staged: DataFrame) -> DataFrame:
    """Project staged rows to the output schema of ``deduplicate_feeds`` without deduplicating them."""
    return staged.selectExpr(*get_scope_columns(staged), *ITEM_KEY, *_entries())


def _entries() -> list[Sql]:
    return [
        f"{candidate_expr(feed)} AS {column}"
        for feed, column in FEED_RECORD_COLUMNS.items()
    ]


def candidate_expr(feed: str) -> Sql:
    """Return SQL for a row's candidate struct, or null if it is not from ``feed``. Deduplication keeps the maximum."""
    return f"IF(source_file_type = '{feed}', {_CANDIDATE_STRUCTS[feed]}, NULL)"


def select_best_candidates(candidates: DataFrame) -> DataFrame:
    """Keep the top-ranked candidate per item and feed. Streams update incrementally by including earlier results."""
    return aggregate_max_by_item(candidates, FEED_RECORD_COLUMNS.values())


def merge_feed_records(deduplicated: DataFrame) -> DataFrame:
    """Flatten each item's feed records into columns, dropping items that are not on the roster."""
    return deduplicated.filter("roster IS NOT NULL").selectExpr(
        *get_scope_columns(deduplicated), *ITEM_KEY, *merged_field_exprs()
    )


def merged_field_exprs() -> list[Sql]:
    """Return the expressions that merge an item's feed records. Precedence is onboarding, then roster, then audit."""
    lineage_exprs = [
        f"{column}.{field} AS {column}_{suffix}"
        for column in FEED_RECORD_COLUMNS.values()
        for field, suffix in (("source_file_name", "file"), ("source_row_num", "row"))
    ]
    return [
        "roster.provider_name",
        "roster.specialty_name",
        "coalesce(onboarding.team_code, roster.team_code) AS team_code",
        "coalesce(onboarding.workflow_status, roster.workflow_status, audit.workflow_status) AS event_status",
        "onboarding.owner_name",
        "roster.effective_date",
        "onboarding.received_date",
        "onboarding.completed_date",
        "audit.audit_date",
        "audit.audit_result",
        "audit.audit_issue_type",
        *lineage_exprs,
    ]


def fails_audit(settings: Settings = DEFAULTS) -> Sql:
    """Return a null-safe predicate for rows that have a failing audit result or an audit issue type."""
    return f"({is_in_null_safe('lower(audit_result)', settings.failing_audit_results)} OR audit_issue_type IS NOT NULL)"


def with_flags(merged: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add completion, turnaround, backlog, SLA and quality columns to merged items. Flags are never null."""
    is_complete = f"""{is_in_null_safe("event_status", settings.complete_statuses)}
        OR (completed_date IS NOT NULL AND NOT {is_in_null_safe("event_status", settings.open_statuses)})"""
    has_required_fields = " AND ".join(
        f"{name} IS NOT NULL" for name in ("provider_name", *ITEM_KEY, "event_status")
    )
    backlog_age = (
        f"IF(completion_flag, NULL, datediff({period_end(PERIOD)}, received_date))"
    )
    return merged.selectExpr("*", f"{is_complete} AS completion_flag").selectExpr(
        "*",
        "coalesce(completed_date, effective_date, received_date, audit_date) AS event_date",
        "IF(completed_date >= received_date, datediff(completed_date, received_date), NULL) AS turnaround_days",
        "NOT completion_flag AS backlog_flag",
        f"{backlog_age} AS backlog_age_days",
        f"coalesce({backlog_age} > {settings.sla_days}, false) AS backlog_over_sla_flag",
        f"{fails_audit(settings)} AS qa_issue_flag",
        f"{has_required_fields} AS required_field_complete_flag",
        "'provider_work_item' AS event_type",
        "'provider_ops_v1' AS source_system",
    )


def classify_row_dispositions(staged: DataFrame) -> DataFrame:
    """Classify each staged row as used, superseded by another row, or having no matching roster row."""
    scope_columns = get_scope_columns(staged)
    lineage_exprs = [
        record(file=f"{column}.source_file_name", row=f"{column}.source_row_num")
        + f" AS {column}"
        for column in FEED_RECORD_COLUMNS.values()
    ]
    deduplicated = deduplicate_feeds(mask_free_text(staged)).filter(
        "roster IS NOT NULL"
    )
    joined = lookup_join(
        staged,
        deduplicated.selectExpr(*scope_columns, *ITEM_KEY, *lineage_exprs),
        [*ITEM_KEY, *scope_columns],
        spread_by=SOURCE_ROW_KEY,
        match_nulls=True,
    )
    return joined.selectExpr(
        "*", f"{switch('source_file_type', FEED_RECORD_COLUMNS)} AS winner"
    ).selectExpr(
        *scope_columns,
        *SOURCE_ROW_KEY,
        """CASE
            WHEN winner.file IS NULL THEN 'no_roster_row'
            WHEN winner.file = source_file_name AND winner.row = source_row_num THEN 'used'
            ELSE 'superseded'
        END AS disposition""",
        "winner.file AS winner_file",
        "winner.row AS winner_row",
    )
