SELECT run_id, reporting_period, cut_type, cut_name, kpi_code,
    last_day(month_start + INTERVAL 1 MONTH) AS forecast_period,
    avg(actual_value) AS forecast_value, min(actual_value) AS lower_bound, max(actual_value) AS upper_bound,
    max(source_period) AS last_period, arg_min(actual_value, recency) AS last_actual
FROM versioned_observations
WHERE display_format = 'integer' AND recency <= 3
GROUP BY ALL
HAVING count(*) = 3
