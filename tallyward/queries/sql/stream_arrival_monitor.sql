WITH daily AS (
    SELECT landed_at::DATE AS landing_date, source_file_type, reporting_period,
        count(*) FILTER (source_row_num = 1) AS file_count, count(*) AS row_count,
        count(*) FILTER ((provider_npi <> '' AND market_name <> '' AND workflow_status <> '') IS NOT true)
            AS incomplete_rows
    FROM staged_records
    GROUP BY ALL
)
SELECT *, (landing_date - last_day((reporting_period || '-01')::DATE))::INT AS days_after_period,
    days_after_period > 5 AS is_late
FROM daily
