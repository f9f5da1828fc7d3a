SELECT reporting_period,
    row_number() OVER (
        PARTITION BY reporting_period ORDER BY kpi_code, cut_type <> 'overall', cut_type, cut_name)::INT AS line_num,
    kpi_code, kpi_name, cut_type, cut_name, if(cut_type = 'market', cut_name, 'All Markets') AS market_label,
    actual_value, target_value, prior_period_value, variance_pct,
    CASE
        WHEN actual_value <= target_value THEN 'ON TARGET'
        WHEN actual_value > target_value THEN 'SLA RISK'
        ELSE 'INFORMATIONAL'
    END AS operational_status
FROM kpi_health_status JOIN kpi_definitions USING (kpi_code)
QUALIFY line_num <= 15
