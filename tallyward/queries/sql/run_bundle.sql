SELECT run_id, reporting_period,
    unnest(['events', 'snapshots', 'issues', 'forecasts', 'source_files', 'drafts']) AS extract_name,
    unnest([event_row_count, kpi_snapshot_count, validation_issue_count, forecast_count, source_file_count,
        coalesce(draft_count, 0)]) AS row_count,
    true AS is_consistent
FROM run_ledger
LEFT JOIN (SELECT run_id, count(*) AS draft_count FROM draft_log WHERE outcome = 'stored' GROUP BY ALL) USING (run_id)
WHERE run_status = 'success'
