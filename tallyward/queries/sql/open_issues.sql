SELECT reporting_period, severity, count(*) AS open_issue_count FROM validation_issue_log GROUP BY ALL
