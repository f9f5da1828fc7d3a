SELECT reporting_period, cut_type, cut_name, kpi_code, last_day(month_start) AS snapshot_date,
    actual_value, numerator_value, denominator_value
FROM versioned_snapshots
WHERE run_id IS NULL
