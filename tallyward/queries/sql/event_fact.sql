SELECT reporting_period, provider_npi, market_name, provider_name, specialty_name, team_code, event_status, event_date,
    completion_flag, turnaround_days, backlog_flag, backlog_age_days, backlog_over_sla_flag, qa_issue_flag,
    required_field_complete_flag, 'provider_work_item' AS event_type, 'provider_ops_v1' AS source_system
FROM versioned_events
WHERE run_id IS NULL
