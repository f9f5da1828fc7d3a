SELECT reporting_period, provider_npi, market_name, backlog_age_days, issue_type, severity, issue_message
FROM versioned_issues
WHERE run_id IS NULL AND issue_type = 'stale_backlog_record'
