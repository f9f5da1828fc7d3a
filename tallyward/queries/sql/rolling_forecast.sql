SELECT reporting_period, cut_type, cut_name, kpi_code, forecast_period, 'rolling_avg_3' AS model_name,
    forecast_value, lower_bound, upper_bound
FROM versioned_forecasts
WHERE run_id IS NULL
