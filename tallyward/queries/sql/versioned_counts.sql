WITH stored AS (
    SELECT run_id, reporting_period, 'file' AS kind
    FROM (SELECT DISTINCT run_id, reporting_period, source_file_type, source_file_name FROM versioned_rows)
    UNION ALL SELECT run_id, reporting_period, 'row' FROM versioned_rows
    UNION ALL SELECT run_id, reporting_period, 'event' FROM versioned_events
    UNION ALL SELECT run_id, reporting_period, 'issue' FROM versioned_issues
    UNION ALL SELECT run_id, reporting_period, 'snapshot' FROM versioned_snapshots
    UNION ALL SELECT run_id, reporting_period, 'forecast' FROM versioned_forecasts
    UNION ALL SELECT run_id, reporting_period, 'run' FROM refresh_runs
)
SELECT run_id, reporting_period,
    count(*) FILTER (kind = 'file') AS source_file_count, count(*) FILTER (kind = 'row') AS staged_row_count,
    count(*) FILTER (kind = 'event') AS event_row_count, count(*) FILTER (kind = 'issue') AS validation_issue_count,
    count(*) FILTER (kind = 'snapshot') AS kpi_snapshot_count, count(*) FILTER (kind = 'forecast') AS forecast_count
FROM stored
GROUP BY ALL
