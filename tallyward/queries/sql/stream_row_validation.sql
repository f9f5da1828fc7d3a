SELECT * FROM row_issues WHERE issue_type NOT IN ('audit_onboarding_mismatch', 'unexpected_status_transition')
