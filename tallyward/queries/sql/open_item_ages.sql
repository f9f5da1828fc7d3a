SELECT *, unnest(['turnaround_days', 'backlog_age_days']) AS age_basis,
    unnest([turnaround_days, backlog_age_days]) AS age
FROM event_fact
WHERE backlog_flag AND market_name <> ''
