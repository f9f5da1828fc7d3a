SELECT * FROM row_issues
WHERE issue_type IN ('invalid_status_value', 'invalid_date_sequence', 'missing_owner_assignment')
