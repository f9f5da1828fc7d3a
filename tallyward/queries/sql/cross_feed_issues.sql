SELECT * FROM row_issues WHERE issue_type IN ('audit_onboarding_mismatch', 'unexpected_status_transition')
