SELECT * FROM row_issues WHERE issue_type = 'provider_reference_conflict'
