WITH kpis AS (
    SELECT reporting_period, sum(actual_value) FILTER (cut_type = 'overall') AS overall, sum(actual_value) AS detail,
        coalesce(sum(abs(variance_value)), 0) AS movement
    FROM kpi_variance
    GROUP BY ALL
), forecasts AS (
    SELECT reporting_period, sum(forecast_value) AS expected FROM rolling_forecast GROUP BY ALL
), errors AS (
    SELECT reporting_period, count(*) AS error_count FROM validation_issue_log WHERE severity = 'error' GROUP BY ALL
)
SELECT reporting_period,
    unnest(['summary', 'kpi_detail', 'variance', 'forecast', 'audit_tie_out', 'validation_exceptions']) AS section,
    unnest([9, kpi_snapshot_count, kpi_snapshot_count, forecast_count, 7 + source_file_count, validation_issue_count])
        AS row_count,
    unnest([overall, detail, movement, coalesce(expected, 0), staged_row_count, coalesce(error_count, 0)])
        AS control_total
FROM history_backfill
JOIN kpis USING (reporting_period)
LEFT JOIN forecasts USING (reporting_period)
LEFT JOIN errors USING (reporting_period)
