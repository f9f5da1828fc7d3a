"""Apply the data-quality rules. Issues are logged; the offending rows are not filtered or modified.

The issue functions return one row per violation with the scope columns and ``ISSUE_COLUMNS``.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyward.config import AUDIT, DEFAULTS, ONBOARDING, ROSTER, Settings
from tallyward.functions.identifiers import has_valid_check_digit, npi_number
from tallyward.functions.sql import Sql, is_in, is_in_null_safe, record, inline_records
from tallyward.functions.text import (
    all_non_blank,
    is_blank,
    format_template,
    strip_whitespace,
)
from tallyward.keys import ITEM_KEY, SOURCE_ROW_KEY, get_scope_columns
from tallyward.operators.events import (
    FEED_RECORD_COLUMNS,
    candidate_expr,
    merged_field_exprs,
    with_flags,
)
from tallyward.operators.gathering import (
    MONTHLY_ITEM_KEY,
    ShuffleStrategy,
    PerRunTransform,
    aggregate_max_by_item,
    may_be_skewed,
    uncopied,
)
from tallyward.operators.hot_keys import (
    HotKeys,
    KeySummary,
    summarize_keys,
    with_duplicate_flag,
)
from tallyward.operators.joins import lookup_join
from tallyward.operators.staging import filter_by_feed
from tallyward.rules import ERROR, REQUIRED_FIELDS, RULE_BY_TYPE, RULES, ReferenceData
from tallyward.runtime import repartition_by, fits_broadcast, create_local_df

FINDING = ("issue_type", "severity", "issue_message")
ISSUE_COLUMNS = (*SOURCE_ROW_KEY, *ITEM_KEY, *FINDING)
DUPLICATE_KEY = (*ITEM_KEY, "workflow_status", "source_file_type")
_PROVIDER_FIELDS = ("provider_name", "market_name", "team_code", "specialty_name")
_STALE_BACKLOG = "stale_backlog_record"
_NO_SAY_IN_BACKLOG = (
    "provider_name",
    "specialty_name",
    "team_code",
    "owner_name",
    "audit_issue_type",
)
_LAST_AUDIT_ROW = dict(
    zip(
        SOURCE_ROW_KEY,
        (f"'{AUDIT}'", "last_audit.source_file_name", "last_audit.source_row_num"),
    )
)


def build_rule_catalog(spark: SparkSession) -> DataFrame:
    """Return every rule with its severity and description."""
    return create_local_df(
        spark,
        map(asdict, RULES),
        "issue_type string, severity string, description string",
    )


def issue_log(
    staged: DataFrame,
    events: DataFrame | None,
    reference: ReferenceData | None,
    settings: Settings = DEFAULTS,
    per_run: PerRunTransform = uncopied,
) -> DataFrame:
    """Return all rule violations as open issues, identified by ``file:row`` or, for an event, by its NPI.

    Without ``reference`` data, the market, team, provider, owner and cross-feed rules are skipped. When several
    runs share the same input rows, ``per_run`` replicates the rows for each run after the shuffle.

    Nothing is persisted. Pass ``events`` only if already computed; otherwise the item-level checks also detect stale
    backlog. A small input is shuffled once for row-level checks and once for item-level checks. A large input first
    gets an eager scan for hot keys, which shuffles no input rows. One shuffle then serves both kinds of checks, and
    only items with a hot or blank key need the second.
    """
    is_large = may_be_skewed(staged)
    summary, onboarding_months = _profile_staged_rows(
        per_run(staged),
        _get_shuffle_join_keys(reference) + [MONTHLY_ITEM_KEY] * is_large,
    )
    gathering = ShuffleStrategy.from_summary(staged.sparkSession, summary, per_run)

    item_checks = [_stale_backlog_check(settings)] if events is None else []
    if reference is not None:
        item_checks += _cross_feed_checks(settings)

    regular_rows, skewed_rows = gathering.divided(staged)
    colocate_by = ITEM_KEY if is_large else DUPLICATE_KEY
    rows, row_checks = _apply_row_checks(
        regular_rows, reference, settings, summary, gathering, colocate_by
    )
    if is_large:
        issue_dfs = [
            _find_row_and_item_issues(
                rows, row_checks, item_checks, onboarding_months, settings
            )
        ]
    else:
        issue_dfs = [
            _find_row_issues(
                rows,
                row_checks,
                HotKeys(_get_colocated_group_keys(rows, DUPLICATE_KEY), {}),
            )
        ]
    if skewed_rows is not None:
        skewed_per_run = per_run(skewed_rows)
        (hot_duplicates,) = summarize_keys(
            skewed_per_run,
            [(*DUPLICATE_KEY, *get_scope_columns(skewed_per_run))],
            note=None,
        ).hot.values()
        issue_dfs.append(
            _find_row_issues(
                *_apply_row_checks(
                    skewed_rows, reference, settings, summary, gathering
                ),
                hot_duplicates,
            )
        )
    if item_checks:
        if is_large:
            items = _items(
                gathering.crowded_or(staged, f"NOT {all_non_blank(*ITEM_KEY)}"),
                settings,
                gathering,
            )
        else:
            items = _items(per_run(staged), settings)
        issue_dfs.append(
            _find_item_issues(items, onboarding_months, item_checks, settings)
        )
    if events is not None:
        issue_dfs.append(
            find_stale_backlog_issues(events, settings).drop("backlog_age_days")
        )
    return reduce(DataFrame.unionByName, issue_dfs).selectExpr(
        "*",
        f"coalesce({format_template('{source_file_name}:{source_row_num}')}, provider_npi) AS row_identifier",
        "'open' AS status",
    )


def find_single_row_issues(
    staged: DataFrame,
    markets: DataFrame,
    teams: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply the required field, NPI, workflow, market and team rules in a single pass."""
    return _issues(
        _with_npi_number(_with_market_and_team(staged, markets, teams)),
        _single_row_checks(settings),
    )


def with_error_types(
    staged: DataFrame,
    markets: DataFrame,
    teams: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add ``error_types``: the distinct error-severity rules that each row violates."""
    error_exprs = [
        f"IF({check.condition}, '{check.issue_type}', NULL)"
        for check in _single_row_checks(settings)
        if check.severity == ERROR
    ]
    enriched = _with_npi_number(_with_market_and_team(staged, markets, teams))
    return enriched.selectExpr(
        *staged.columns,
        f"array_except(array({', '.join(error_exprs)}), array(CAST(NULL AS STRING))) AS error_types",
    )


def find_required_field_issues(staged: DataFrame) -> DataFrame:
    """Return one error per blank NPI, market or status."""
    return _issues(staged, _required_field_checks())


def npi_issues(staged: DataFrame) -> DataFrame:
    """Return an error for each NPI that is not ten digits, or a warning if only its check digit is wrong."""
    return _issues(_with_npi_number(staged), _npi_checks())


def find_workflow_issues(staged: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find unknown statuses, completion dates before receipt and open onboarding work without an owner."""
    return _issues(staged, _workflow_checks(settings))


def find_market_team_issues(
    staged: DataFrame, markets: DataFrame, teams: DataFrame
) -> DataFrame:
    """Find unknown markets, unknown teams and teams that are not allowed in their market."""
    return _issues(_with_market_and_team(staged, markets, teams), _market_team_checks())


def find_provider_conflict_issues(staged: DataFrame, providers: DataFrame) -> DataFrame:
    """Return one warning per row that conflicts with its NPI's reference record, listing the non-blank mismatches."""
    return _issues(_with_conflicts(staged, providers, "inner"), [_CONFLICT])


def find_duplicate_issues(staged: DataFrame) -> DataFrame:
    """Return a warning, with ``group_size``, for every row with a duplicate feed, provider, market and status."""
    sizes = staged.groupBy(*DUPLICATE_KEY, *get_scope_columns(staged)).agg(
        F.expr("count(*) AS group_size")
    )
    return flag_duplicates(staged, sizes)


def flag_duplicates(staged: DataFrame, sizes: DataFrame) -> DataFrame:
    """Flag the rows whose ``DUPLICATE_KEY`` has a ``group_size`` above one in ``sizes``.

    Group sizes are joined rather than counted in a window, which would put a whole group into one task.
    """
    duplicate_groups = sizes.filter("group_size > 1")
    keys = [*DUPLICATE_KEY, *get_scope_columns(staged)]
    duplicate_rows = lookup_join(
        staged,
        duplicate_groups,
        keys,
        spread_by=SOURCE_ROW_KEY,
        how="inner",
        match_nulls=True,
    )
    return _issues(duplicate_rows, [_DUPLICATE], keep=["group_size"])


def find_cross_feed_issues(
    staged: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Warn when an item's last audit row shows more progress than its last onboarding or roster row.

    "Last" is based on file order only, unlike record selection for events. Months without any
    onboarding rows are skipped, since every published listing would look premature.
    """
    items = _items(staged, settings)
    return _find_item_issues(
        items,
        _get_months_with_onboarding(staged),
        _cross_feed_checks(settings),
        settings,
    )


def find_stale_backlog_issues(
    events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a warning, with ``backlog_age_days`` and no source row, for each open event older than the SLA."""
    return _issues(
        _with_null_source_row(events),
        [_stale_backlog_check(settings)],
        keep=["backlog_age_days"],
    )


@dataclass(frozen=True)
class _RuleCheck:
    """A single check for a rule: the SQL condition that detects a violation and the message to log."""

    issue_type: str
    condition: Sql
    message: Sql

    @property
    def severity(self) -> str:
        return RULE_BY_TYPE[self.issue_type].severity


_CONFLICT = _RuleCheck(
    "provider_reference_conflict",
    "conflicts != ''",
    format_template("Known provider reference mismatch detected: {conflicts}"),
)
_DUPLICATE = _RuleCheck(
    "duplicate_provider_market",
    "group_size > 1",
    format_template(
        "Duplicate provider-market-workflow combination detected within the same source type."
    ),
)


def _profile_staged_rows(
    staged: DataFrame, key_sets: Sequence[Sequence[str]]
) -> tuple[KeySummary, DataFrame]:
    """Return the hot key summary and the months with onboarding rows, sharing one scan if keys are counted."""
    if not key_sets:
        return KeySummary({}, []), _get_months_with_onboarding(staged)
    month_field = staged.schema[get_scope_columns(staged)[0]]
    summary = summarize_keys(
        staged,
        key_sets,
        note=f"IF(source_file_type = '{ONBOARDING}', {month_field.name}, NULL)",
    )
    months = ({month_field.name: value} for value in summary.noted)
    return summary, create_local_df(
        staged.sparkSession, months, StructType([month_field])
    )


def _get_months_with_onboarding(staged: DataFrame) -> DataFrame:
    """Return one row per month or run with onboarding data, so the result is small regardless of feed size."""
    return (
        filter_by_feed(staged, ONBOARDING)
        .select(get_scope_columns(staged)[0])
        .distinct()
    )


def _get_shuffle_join_keys(reference: ReferenceData | None) -> list[tuple[str]]:
    """Return the join keys of the reference tables that are too large to broadcast."""
    if reference is None:
        return []
    tables = {
        "market_name": reference.markets,
        "team_code": reference.teams,
        "provider_npi": reference.providers,
    }
    return [(key,) for key, table in tables.items() if not fits_broadcast(table)]


def _apply_row_checks(
    staged: DataFrame,
    reference: ReferenceData | None,
    settings: Settings,
    summary: KeySummary,
    gathering: ShuffleStrategy,
    colocate_by: Sequence[str] = (),
) -> tuple[DataFrame, list[_RuleCheck]]:
    """Return each run's rows with the row-level check results, and the checks that read those results.

    Single-row checks run first, so only their results are shuffled. The provider join's shuffle co-locates rows with
    equal ``colocate_by`` columns, which must include the item key. If none are given, rows are spread across
    partitions. The caller must add the ``repeats`` duplicate flag.
    """
    rows, checks = _with_npi_number(
        staged
    ), _required_field_checks() + _npi_checks() + _status_checks(settings)
    if reference is not None:
        rows = _with_market_and_team(rows, reference.markets, reference.teams, summary)
        checks = _single_row_checks(settings)
    bitmask_expr = " + ".join(
        f"IF({check.condition}, {1 << bit}, 0)" for bit, check in enumerate(checks)
    )
    rows = rows.selectExpr("*", f"{bitmask_expr} AS broken_rules")
    row_checks = [
        replace(check, condition=f"getbit(broken_rules, {bit}) = 1")
        for bit, check in enumerate(checks)
    ]

    if reference is not None:
        spread_by = (
            ("market_name", *get_scope_columns(staged))
            if colocate_by
            else SOURCE_ROW_KEY
        )
        rows = _with_conflicts(
            rows, reference.providers, "left", summary, spread_by, gathering.partitions
        )
        row_checks.append(_CONFLICT)
    if not colocate_by:
        rows = rows.drop("_piece")
    elif reference is None or fits_broadcast(
        _prepare_provider_lookup(reference.providers)
    ):
        rows = repartition_by(
            rows, [*colocate_by, *get_scope_columns(rows)], gathering.partitions
        )
    return gathering.per_run(rows), [
        *row_checks,
        replace(_DUPLICATE, condition="repeats"),
    ]


def _get_colocated_group_keys(rows: DataFrame, keys: Sequence[str]) -> tuple[str, ...]:
    """Return the columns that group the output of ``_apply_row_checks`` by ``keys`` without another shuffle."""
    return (*keys, *get_scope_columns(rows), *({"_piece"} & set(rows.columns)))


def _find_row_issues(
    rows: DataFrame, checks: Sequence[_RuleCheck], hot_duplicates: HotKeys
) -> DataFrame:
    return _issues(
        with_duplicate_flag(rows, hot_duplicates, SOURCE_ROW_KEY, "repeats"), checks
    )


def _find_row_and_item_issues(
    rows: DataFrame,
    row_checks: Sequence[_RuleCheck],
    item_checks: Sequence[_RuleCheck],
    onboarding_months: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Apply row-level and item-level checks in one window over the output of ``_apply_row_checks``.

    Rows must be co-located by item and contain no hot keys. Item-level issues are emitted on each item's first row.
    Item-level checks skip items with a blank key, since those depend on each other's rows.
    """
    item_window = f"PARTITION BY {', '.join(_get_colocated_group_keys(rows, ITEM_KEY))} ORDER BY workflow_status, source_file_type"
    unbounded_window = (
        f"{item_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    result_columns = [
        name for name in ("broken_rules", "conflicts") if name in rows.columns
    ]
    items = _mask_non_backlog_columns(
        rows.selectExpr("*", "team_code AS sent_team")
    ).selectExpr(
        *(
            *get_scope_columns(rows),
            *SOURCE_ROW_KEY,
            *ITEM_KEY,
            "workflow_status",
            "sent_team",
            *result_columns,
        ),
        f"count(*) OVER ({item_window} RANGE BETWEEN CURRENT ROW AND CURRENT ROW) > 1 AS repeats",
        f"row_number() OVER ({item_window}) = 1 AND {all_non_blank(*ITEM_KEY)} AS reports_item",
        *(
            f"max({expr}) OVER ({unbounded_window}) AS {name}"
            for name, expr in _item_candidate_exprs(settings).items()
        ),
    )
    first_row_checks = [
        replace(check, condition=f"reports_item AND {check.condition}")
        for check in item_checks
    ]
    enriched = _with_item_check_columns(items, onboarding_months, settings).withColumn(
        "team_code", F.col("sent_team")
    )
    return _assign_source_rows(
        _issues(enriched, [*row_checks, *first_row_checks], keep=["last_audit"]),
        item_checks,
    )


def _prepare_provider_lookup(providers: DataFrame) -> DataFrame:
    return providers.filter("provider_npi != ''").selectExpr(
        "provider_npi",
        *(f"{strip_whitespace(field)} AS known_{field}" for field in _PROVIDER_FIELDS),
    )


def _with_conflicts(
    staged: DataFrame,
    providers: DataFrame,
    how: str,
    summary: KeySummary | None = None,
    spread_by: Sequence[str] = SOURCE_ROW_KEY,
    partitions: int | None = None,
) -> DataFrame:
    mismatch_exprs = [
        f"""IF({field} != known_{field} AND {field} != '' AND known_{field} != '',
            {format_template(field + ": `{sent}` != `{known}`", sent=field, known=f"known_{field}")}, NULL)"""
        for field in _PROVIDER_FIELDS
    ]
    join_options = {
        "spread_by": spread_by,
        "summary": summary,
        "keep_piece": True,
        "partitions": partitions,
    }
    joined = lookup_join(
        staged,
        _prepare_provider_lookup(providers),
        ["provider_npi"],
        how=how,
        **join_options,
    )
    return joined.selectExpr(
        "*", f"concat_ws('; ', {', '.join(mismatch_exprs)}) AS conflicts"
    )


def _issues(
    rows: DataFrame, checks: Sequence[_RuleCheck], keep: Sequence[str] = ()
) -> DataFrame:
    issue_exprs = []
    for check in checks:
        issue = record(
            issue_type=f"'{check.issue_type}'",
            severity=f"'{check.severity}'",
            issue_message=check.message,
        )
        issue_exprs.append(f"IF({check.condition}, {issue}, NULL)")
    return rows.selectExpr(
        *get_scope_columns(rows),
        *SOURCE_ROW_KEY,
        *ITEM_KEY,
        inline_records(issue_exprs),
        *keep,
    ).filter("issue_type IS NOT NULL")


def _single_row_checks(settings: Settings) -> list[_RuleCheck]:
    return (
        _required_field_checks()
        + _npi_checks()
        + _workflow_checks(settings)
        + _market_team_checks()
    )


def _required_field_checks() -> list[_RuleCheck]:
    return [
        _RuleCheck(
            "missing_required_field",
            is_blank(field),
            format_template(f"Required field `{field}` is missing."),
        )
        for field in REQUIRED_FIELDS
    ]


def _with_npi_number(staged: DataFrame) -> DataFrame:
    return staged.selectExpr("*", f"{npi_number('provider_npi')} AS npi_number")


def _npi_checks() -> list[_RuleCheck]:
    return [
        _RuleCheck(
            "invalid_npi_format",
            "provider_npi != '' AND npi_number IS NULL",
            format_template("NPI `{provider_npi}` must contain exactly 10 digits."),
        ),
        _RuleCheck(
            "invalid_npi_checksum",
            f"NOT {has_valid_check_digit('npi_number')}",
            format_template("NPI `{provider_npi}` failed checksum validation."),
        ),
    ]


def _status_checks(settings: Settings) -> list[_RuleCheck]:
    return [
        _RuleCheck(
            "invalid_status_value",
            f"NOT {is_in('workflow_status', ('', *settings.open_statuses, *settings.complete_statuses))}",
            format_template(
                "Status `{workflow_status}` is not in the configured status set."
            ),
        ),
        _RuleCheck(
            "invalid_date_sequence",
            "completed_date < received_date",
            format_template("Completed date cannot be earlier than received date."),
        ),
    ]


def _workflow_checks(settings: Settings) -> list[_RuleCheck]:
    return [
        *_status_checks(settings),
        _RuleCheck(
            "missing_owner_assignment",
            f"""source_file_type = '{ONBOARDING}' AND {is_blank("owner_name")}
                AND {is_in("workflow_status", settings.open_statuses)}""",
            format_template("Open onboarding work item is missing an assigned owner."),
        ),
    ]


def _with_market_and_team(
    staged: DataFrame,
    markets: DataFrame,
    teams: DataFrame,
    summary: KeySummary | None = None,
) -> DataFrame:
    known_markets = markets.selectExpr(
        "market_name", "allowed_teams", "true AS market_known"
    )
    known_teams = teams.selectExpr("team_code", "true AS team_known")
    with_market = lookup_join(
        staged,
        known_markets,
        ["market_name"],
        spread_by=SOURCE_ROW_KEY,
        summary=summary,
    )
    return lookup_join(
        with_market,
        known_teams,
        ["team_code"],
        spread_by=SOURCE_ROW_KEY,
        summary=summary,
    )


def _market_team_checks() -> list[_RuleCheck]:
    return [
        _RuleCheck(
            "invalid_market_reference",
            "market_name != '' AND market_known IS NULL",
            format_template(
                "Market `{market_name}` is not present in the repo-owned reference data."
            ),
        ),
        _RuleCheck(
            "invalid_team_reference",
            "team_code != '' AND team_known IS NULL",
            format_template(
                "Team `{team_code}` is not present in the repo-owned reference data."
            ),
        ),
        _RuleCheck(
            "invalid_market_team_mapping",
            "team_code != '' AND size(allowed_teams) > 0 AND array_contains(allowed_teams, team_code) IS NOT TRUE",
            format_template(
                "Team `{team_code}` is not an allowed team for market `{market_name}`."
            ),
        ),
    ]


def _stale_backlog_check(settings: Settings) -> _RuleCheck:
    return _RuleCheck(
        _STALE_BACKLOG,
        f"backlog_age_days > {settings.sla_days}",
        format_template(
            "Provider `{npi}` backlog age is {backlog_age_days} days, which exceeds the SLA threshold of {sla}.",
            npi="coalesce(provider_npi, 'None')",
            sla=str(settings.sla_days),
        ),
    )


def _cross_feed_checks(settings: Settings) -> list[_RuleCheck]:
    return [
        _RuleCheck(
            "audit_onboarding_mismatch",
            "last_audit.published AND last_onboarding.onboarded IS NOT TRUE AND is_checked",
            format_template(
                "Directory audit shows `published` before onboarding is completed."
            ),
        ),
        _RuleCheck(
            "audit_onboarding_mismatch",
            "last_audit.passed AND last_onboarding.onboarded IS FALSE",
            format_template(
                "Passing audit result found while onboarding is still incomplete."
            ),
        ),
        _RuleCheck(
            "unexpected_status_transition",
            f"last_audit.published AND {is_in('last_roster.status', settings.open_statuses)} AND is_checked",
            format_template(
                "Audit status `published` conflicts with upstream open roster status `{roster_status}`.",
                roster_status="last_roster.status",
            ),
        ),
    ]


def _find_item_issues(
    items: DataFrame,
    onboarding_months: DataFrame,
    checks: Sequence[_RuleCheck],
    settings: Settings,
) -> DataFrame:
    """Apply cross-feed and backlog rules after one shuffle. Aggregates that ``checks`` do not read are pruned."""
    enriched = _with_null_source_row(
        _with_item_check_columns(items, onboarding_months, settings)
    )
    return _assign_source_rows(_issues(enriched, checks, keep=["last_audit"]), checks)


def _with_item_check_columns(
    items: DataFrame, onboarding_months: DataFrame, settings: Settings
) -> DataFrame:
    """Add the columns that item-level checks read. Backlog age is null for items not on the roster."""
    items = with_flags(items.selectExpr("*", *merged_field_exprs()), settings)
    items = items.join(
        F.broadcast(onboarding_months.selectExpr("*", "true AS is_checked")),
        onboarding_months.columns,
        "left",
    )
    return items.withColumn(
        "backlog_age_days", F.expr("IF(roster IS NULL, NULL, backlog_age_days)")
    )


def _with_null_source_row(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "*",
        "CAST(NULL AS STRING) AS source_file_type",
        "CAST(NULL AS STRING) AS source_file_name",
        "CAST(NULL AS BIGINT) AS source_row_num",
    )


def _assign_source_rows(
    issues: DataFrame, item_checks: Sequence[_RuleCheck]
) -> DataFrame:
    """Set the source row to the item's last audit row for cross-feed issues, and to null for backlog issues."""
    is_cross_feed = is_in(
        "issue_type",
        sorted({check.issue_type for check in item_checks} - {_STALE_BACKLOG}),
    )
    source_row_columns = {
        name: F.expr(
            f"CASE WHEN {is_cross_feed} THEN {value} WHEN issue_type != '{_STALE_BACKLOG}' THEN {name} END"
        )
        for name, value in _LAST_AUDIT_ROW.items()
    }
    return issues.withColumns(source_row_columns).drop("last_audit")


def _items(
    staged: DataFrame, settings: Settings, gathering: ShuffleStrategy | None = None
) -> DataFrame:
    """Aggregate the maximum of each ``_item_candidate_exprs`` expression per item.

    For matching, a null in an audit row's key is treated as an empty string, and other rows with a null key never
    match. The few rows with an empty key field are therefore also copied to the item that has null in that field,
    which avoids a join.
    """
    rows = _mask_non_backlog_columns(staged)
    for name in ITEM_KEY:
        rows = rows.selectExpr(
            "*",
            f"explode(IF({name} = '', array(false, true), array(false))) AS {name}_lent",
        )
    candidate_exprs = _item_candidate_exprs(
        settings, is_own=" AND ".join(f"NOT {name}_lent" for name in ITEM_KEY)
    )
    candidates = rows.selectExpr(
        *get_scope_columns(staged),
        *(f"IF({name}_lent, NULL, {name}) AS {name}" for name in ITEM_KEY),
        *(f"{expr} AS {name}" for name, expr in candidate_exprs.items()),
        *(["landed_at"] if gathering else []),
    )
    return (
        gathering.greatest(candidates, candidate_exprs)
        if gathering
        else aggregate_max_by_item(candidates, candidate_exprs)
    )


def _mask_non_backlog_columns(staged: DataFrame) -> DataFrame:
    return staged.withColumns(
        {name: F.expr("string(NULL)") for name in _NO_SAY_IN_BACKLOG}
    )


def _item_candidate_exprs(settings: Settings, is_own: Sql = "true") -> dict[str, Sql]:
    """Build expressions whose per-item maximum gives each feed's selected record and the state of its last row."""

    def last_row_expr(feed: str, condition: Sql, **state: Sql) -> Sql:
        row = record(
            source_file_name="source_file_name",
            source_row_num="source_row_num",
            **state,
        )
        return f"IF(source_file_type = '{feed}' AND {condition}, {row}, NULL)"

    has_non_null_key = " AND ".join(f"{name} IS NOT NULL" for name in ITEM_KEY)
    onboarded = f"completed_date IS NOT NULL OR {is_in_null_safe('workflow_status', settings.complete_statuses)}"
    audit_state = {
        "published": "workflow_status = 'published'",
        "passed": "lower(audit_result) = 'pass'",
    }
    return {
        "last_roster": last_row_expr(
            ROSTER, has_non_null_key, status="workflow_status"
        ),
        "last_onboarding": last_row_expr(
            ONBOARDING, has_non_null_key, onboarded=onboarded
        ),
        "last_audit": last_row_expr(AUDIT, is_own, **audit_state),
        **{
            name: f"IF({is_own}, {candidate_expr(feed)}, NULL)"
            for feed, name in FEED_RECORD_COLUMNS.items()
        },
    }
