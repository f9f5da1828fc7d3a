SELECT reporting_period, cut_type, cut_name, kpi_code, actual_value, prior_period, prior_period_value,
    variance_value, variance_pct, variance_state
FROM versioned_variance
WHERE run_id IS NULL
