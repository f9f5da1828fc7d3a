SELECT * FROM row_issues
WHERE issue_type IN ('invalid_market_reference', 'invalid_team_reference', 'invalid_market_team_mapping')
