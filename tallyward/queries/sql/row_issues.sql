SELECT reporting_period, source_file_type, source_file_name, source_row_num, issue_type, severity, issue_message
FROM versioned_issues
WHERE run_id IS NULL AND source_file_name IS NOT NULL
