SELECT reporting_period, provider_npi, market_name, provider_name, specialty_name, team_code, event_status, owner_name,
    effective_date, received_date, completed_date, audit_date, audit_result, audit_issue_type,
    roster_file, roster_row, onboarding_file, onboarding_row, audit_file, audit_row
FROM versioned_events
WHERE run_id IS NULL
