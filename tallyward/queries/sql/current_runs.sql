SELECT * FROM refresh_runs
WHERE run_status = 'success'
QUALIFY run_id = max(run_id) OVER (PARTITION BY reporting_period)
