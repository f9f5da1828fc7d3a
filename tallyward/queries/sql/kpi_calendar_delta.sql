SELECT s.reporting_period, s.cut_type, s.cut_name, s.kpi_code, s.actual_value AS current_value,
    p.actual_value AS prior_month_value, (s.actual_value - p.actual_value) / nullif(p.actual_value, 0) AS delta_pct
FROM kpi_snapshot s
LEFT JOIN kpi_snapshot p ON p.cut_type = s.cut_type AND p.cut_name = s.cut_name AND p.kpi_code = s.kpi_code
    AND last_day(p.snapshot_date + 1) = s.snapshot_date
