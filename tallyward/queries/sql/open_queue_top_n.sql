SELECT reporting_period, age_basis,
    row_number() OVER (
        PARTITION BY reporting_period, age_basis ORDER BY age DESC NULLS LAST, provider_npi NULLS FIRST, market_name
    )::INT AS queue_rank,
    provider_npi, provider_name, specialty_name, market_name, event_status, coalesce(age, 0) AS age_days,
    CASE
        WHEN age > 90 THEN '90+ Days' WHEN age > 60 THEN '61-90 Days' WHEN age > 30 THEN '31-60 Days' ELSE '< 30 Days'
    END AS aging_bucket,
    if(backlog_over_sla_flag OR age > 30, 'SLA BREACH', 'WITHIN SLA') AS sla_status
FROM open_item_ages
QUALIFY queue_rank <= 25
