"""DDL schemas for the stored tables.

Fact tables keep their business keys alongside the surrogate keys. Parquet dictionary encoding makes this
nearly free, and it distinguishes null from the empty string, neither of which has a dimension row.
"""

from tallyward.config import DATE_FIELDS, FIELDS

RUN_LEDGER = """run_id bigint, reporting_period string, run_status string, run_started_at timestamp_ntz,
    run_finished_at timestamp_ntz, operator_name string, reason string, notes string, source_file_count bigint,
    staged_row_count bigint, event_row_count bigint, validation_issue_count bigint, kpi_snapshot_count bigint,
    forecast_count bigint"""

VERIFICATION = """run_id bigint, reporting_period string, table_name string, expected_rows bigint, stored_rows bigint,
    missing_rows bigint, extra_rows bigint, trust_status string, verification_id string, verified_at timestamp_ntz"""

UNMATCHED_ROW = """run_id bigint, reporting_period string, side string, copies bigint, row_json string,
    verification_id string, table_name string"""

MANIFEST = """file_id bigint, reporting_period string, source_file_name string, source_file_type string,
    file_state string, byte_count bigint, row_count bigint, problem string, landed_at timestamp_ntz,
    loaded_at timestamp_ntz"""

SOURCE_FILE = """reporting_period string, source_file_type string, source_file_name string, row_count bigint,
    loaded_at timestamp_ntz"""

STAGED = f"""reporting_period string, source_file_type string, source_file_name string, source_row_num bigint,
    landed_at timestamp_ntz, {", ".join(f"{name} {'date' if name in DATE_FIELDS else 'string'}" for name in FIELDS)},
    raw_payload_json string"""

EVENT_STATE = """reporting_period string, provider_npi string, market_name string, provider_name string,
    specialty_name string, team_code string, event_status string, event_date date, completion_flag boolean,
    turnaround_days int, backlog_flag boolean, backlog_age_days int, backlog_over_sla_flag boolean,
    qa_issue_flag boolean, required_field_complete_flag boolean"""

EVENT = f"""{EVENT_STATE}, event_type string, source_system string, event_date_key int, market_id bigint,
    team_id bigint, roster_file string, roster_row bigint, onboarding_file string, onboarding_row bigint,
    audit_file string, audit_row bigint"""

ROW_ISSUE = """reporting_period string, source_file_type string, source_file_name string, source_row_num bigint,
    issue_type string, severity string, issue_message string"""

ISSUE = f"""{ROW_ISSUE}, row_identifier string, provider_npi string, market_name string, status string,
    created_at timestamp_ntz"""

_SERIES_FIELDS = """reporting_period string, cut_type string, cut_name string, kpi_code string, kpi_id bigint,
    market_id bigint, team_id bigint"""

SNAPSHOT = f"""{_SERIES_FIELDS}, snapshot_date_key int, snapshot_date date, actual_value double, numerator_value double,
    denominator_value double, prior_period string, prior_period_value double, variance_value double,
    variance_pct double, variance_state string"""

FORECAST = f"""{_SERIES_FIELDS}, forecast_date_key int, forecast_period date, model_name string, forecast_value double,
    lower_bound double, upper_bound double"""

DIM_MARKET = """market_id bigint, market_name string, state_code string, region_name string, active_flag boolean,
    first_period string"""

DIM_TEAM = """team_id bigint, team_code string, team_name string, manager_name string, active_flag boolean,
    first_period string"""

DIM_DATE = """date_key int, calendar_date date, year_num int, quarter_num int, month_num int, month_name string,
    week_num int, is_month_end boolean"""

DIM_KPI = """kpi_id bigint, kpi_code string, kpi_order int, kpi_name string, display_format string,
    target_direction string, owner_role string, formula_text string, kpi_description string"""

_RESPONSE_FIELDS = """draft_id bigint, run_id bigint, reporting_period string, model_provider string, model_name string,
    prompt_payload_json string, response_json string, created_at timestamp_ntz"""

DRAFT = f"""{_RESPONSE_FIELDS}, draft_type string, draft_text string, review_status string, reviewer_name string,
    review_notes string, reviewed_at timestamp_ntz, review_count bigint"""

REFUSED_RESPONSE = f"{_RESPONSE_FIELDS}, outcome string, error_message string"

REVIEW_REQUEST = """review_id bigint, draft_id bigint, reviewer_name string, review_status string,
    review_notes string, reviewed_at timestamp_ntz"""
