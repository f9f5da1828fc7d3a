SELECT reporting_period, cut_type, cut_name, kpi_code, run_id, kpi_name, display_format, target_direction,
    actual_value, prior_period_value, variance_value, variance_pct
FROM versioned_variance
WHERE run_id IN (SELECT run_id FROM current_runs)
