WITH winners AS (
    SELECT *, [run_id::VARCHAR, reporting_period, provider_npi, market_name] AS item
    FROM versioned_rows
    QUALIFY row_number() OVER (
        PARTITION BY item, source_file_type
        ORDER BY received_date DESC NULLS FIRST, completed_date DESC NULLS FIRST, audit_date DESC NULLS FIRST,
            source_file_name DESC, source_row_num DESC) = 1
), merged AS (
    SELECT r.run_id, r.reporting_period, r.provider_npi, r.market_name, r.provider_name, r.specialty_name,
        coalesce(o.team_code, r.team_code) AS team_code,
        coalesce(o.workflow_status, r.workflow_status, a.workflow_status) AS event_status,
        o.owner_name, r.effective_date, o.received_date, o.completed_date,
        a.audit_date, a.audit_result, a.audit_issue_type,
        r.source_file_name AS roster_file, r.source_row_num AS roster_row,
        o.source_file_name AS onboarding_file, o.source_row_num AS onboarding_row,
        a.source_file_name AS audit_file, a.source_row_num AS audit_row
    FROM (FROM winners WHERE source_file_type = 'provider_roster') r
    LEFT JOIN (FROM winners WHERE source_file_type = 'onboarding_tracker') o ON o.item IS NOT DISTINCT FROM r.item
    LEFT JOIN (FROM winners WHERE source_file_type = 'directory_audit') a ON a.item IS NOT DISTINCT FROM r.item
)
SELECT *,
    (reporting_period || '-01')::DATE AS month_start,
    coalesce(completed_date, effective_date, received_date, audit_date) AS event_date,
    CASE
        WHEN event_status IN ('completed', 'ready_for_directory', 'published') THEN true
        WHEN event_status IN ('pending', 'received', 'in_review', 'onboarding') THEN false
        ELSE completed_date IS NOT NULL
    END AS completion_flag,
    CASE WHEN completed_date >= received_date THEN completed_date - received_date END::INT AS turnaround_days,
    NOT completion_flag AS backlog_flag,
    CASE WHEN backlog_flag THEN last_day(month_start) - received_date END::INT AS backlog_age_days,
    coalesce(backlog_age_days > 30, false) AS backlog_over_sla_flag,
    coalesce(lower(audit_result) IN ('fail', 'failed', 'issue', 'error'), false)
        OR audit_issue_type IS NOT NULL AS qa_issue_flag,
    (provider_name || provider_npi || market_name || event_status) IS NOT NULL AS required_field_complete_flag
FROM merged
