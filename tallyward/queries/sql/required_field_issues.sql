SELECT * FROM row_issues WHERE issue_type = 'missing_required_field'
