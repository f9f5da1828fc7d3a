SELECT run_id, reporting_period, run_status,
    run_status = 'success' AND run_id = max(run_id) OVER (PARTITION BY reporting_period, run_status) AS is_current,
    counts.* EXCLUDE (run_id, reporting_period)
FROM refresh_runs JOIN versioned_counts counts USING (run_id, reporting_period)
