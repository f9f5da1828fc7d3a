SELECT cut_type, cut_name, kpi_code, (last_period || '-01')::DATE AS last_actual_month, last_actual,
    date_trunc('month', forecast_period)::DATE AS forecast_month, forecast_value, lower_bound, upper_bound
FROM versioned_forecasts
WHERE run_id IS NULL AND reporting_period = (SELECT max(reporting_period) FROM event_fact)
