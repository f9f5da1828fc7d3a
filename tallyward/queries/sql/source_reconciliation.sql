WITH contributions AS (
    SELECT reporting_period, completion_flag, qa_issue_flag,
        unnest(['provider_roster', 'onboarding_tracker', 'directory_audit']) AS source_file_type,
        unnest([roster_file, onboarding_file, audit_file]) AS source_file_name,
        unnest([roster_row, onboarding_row, audit_row]) AS source_row_num
    FROM versioned_events
    WHERE run_id IS NULL
)
SELECT reporting_period, source_file_type, source_file_name, count(*) AS raw_input_count,
    count(completion_flag) AS processed_event_count, count(*) FILTER (completion_flag) AS clean_completed_count,
    count(*) FILTER (qa_issue_flag) AS exception_quarantine_count,
    raw_input_count - processed_event_count AS reconciliation_variance,
    if(reconciliation_variance = 0, 'TIED_OUT', 'VARIANCE_FLAGGED') AS audit_tie_out_status
FROM staged_records LEFT JOIN contributions USING (reporting_period, source_file_type, source_file_name, source_row_num)
GROUP BY reporting_period, source_file_type, source_file_name
