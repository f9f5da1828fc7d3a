WITH reruns AS (
    SELECT r.run_id, max(p.run_id) AS previous_run_id
    FROM refresh_runs r JOIN refresh_runs p ON p.reporting_period = r.reporting_period AND p.run_id < r.run_id
    WHERE r.run_status = 'success' AND p.run_status = 'success'
    GROUP BY ALL
), paired AS (
    SELECT r.run_id, previous_run_id, reporting_period, cut_type, cut_name, kpi_code,
        max(actual_value) FILTER (s.run_id = previous_run_id) AS old_value,
        max(actual_value) FILTER (s.run_id = r.run_id) AS new_value
    FROM reruns r JOIN versioned_snapshots s ON s.run_id IN (r.run_id, previous_run_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (old_value, new_value),
    CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    old_value, new_value
FROM paired
WHERE coalesce(abs(new_value - old_value) > 1e-9, true)
