SELECT reporting_period, source_file_type, source_file_name,
    if(issue_type = 'stale_backlog_record', provider_npi, source_file_name || ':' || source_row_num) AS row_identifier,
    issue_type, severity, issue_message, 'open' AS status
FROM versioned_issues
WHERE run_id IS NULL
