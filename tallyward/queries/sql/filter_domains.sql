WITH choices AS (
    SELECT reporting_period, run_id, 'market' AS filter_name, market_name AS filter_value FROM versioned_events
    UNION SELECT reporting_period, run_id, 'team', team_code FROM versioned_events
    UNION SELECT reporting_period, run_id, 'source', source_file_type FROM versioned_rows
)
SELECT *, row_number() OVER (PARTITION BY run_id, filter_name ORDER BY filter_value)::INT AS sort_order
FROM choices
WHERE filter_value <> '' AND run_id IN (SELECT run_id FROM current_runs)
