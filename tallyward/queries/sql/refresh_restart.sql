WITH periods AS (
    SELECT *, reporting_period = max(reporting_period) OVER () AS is_drilled FROM history_backfill
)
SELECT phase, reporting_period, if(is_drilled, successes, 1)::BIGINT AS successful_runs,
    is_drilled::BIGINT AS failed_runs,
    least(successful_runs, 1) * event_row_count AS visible_events,
    least(successful_runs, 1) * validation_issue_count AS visible_issues,
    least(successful_runs, 1) * kpi_snapshot_count AS visible_snapshots,
    least(successful_runs, 1) * forecast_count AS visible_forecasts
FROM periods, (VALUES ('stopped', 0), ('restarted', 1), ('repeated', 2)) phases (phase, successes)
