WITH targeted AS (
    SELECT * EXCLUDE (prior_period, variance_state), (
        SELECT if(isnan(target_value), NULL, target_value)
        FROM kpi_targets t
        WHERE t.kpi_code = v.kpi_code AND t.cut_type = v.cut_type AND t.cut_name = v.cut_name
            AND t.from_period <= v.reporting_period
        ORDER BY from_period DESC, target_id DESC
        LIMIT 1
    ) AS target_value
    FROM kpi_variance v
)
SELECT *, CASE
    WHEN actual_value <= target_value THEN 'ON_TARGET'
    WHEN actual_value > target_value AND variance_pct <= 0.05 THEN 'WITHIN_TOLERANCE'
    ELSE 'SLA_RISK_ACTION_REQUIRED'
END AS operational_health_status
FROM targeted
