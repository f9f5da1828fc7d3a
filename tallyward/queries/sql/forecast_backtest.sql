SELECT cut_type, cut_name, kpi_code, count(*) AS forecast_count,
    avg(abs(forecast_value - actual_value)) AS mean_abs_error,
    avg(abs(last_actual - actual_value)) AS naive_mean_abs_error,
    sum(abs(forecast_value - actual_value)) / nullif(sum(actual_value), 0) AS weighted_abs_pct_error,
    avg((actual_value BETWEEN lower_bound AND upper_bound)::INT) AS within_range_rate
FROM versioned_forecasts JOIN kpi_snapshot USING (cut_type, cut_name, kpi_code)
WHERE run_id IS NULL AND snapshot_date = forecast_period
GROUP BY ALL
