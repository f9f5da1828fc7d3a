WITH compared AS (
    SELECT s.*, o.source_period AS prior_period, o.actual_value AS prior_period_value,
        s.actual_value - o.actual_value AS variance_value
    FROM versioned_snapshots s
    LEFT JOIN (FROM versioned_observations WHERE recency = 2) o
        ON o.run_id IS NOT DISTINCT FROM s.run_id AND o.reporting_period = s.reporting_period
        AND o.cut_type = s.cut_type AND o.cut_name = s.cut_name AND o.kpi_code = s.kpi_code
)
SELECT *, variance_value / nullif(prior_period_value, 0) AS variance_pct,
    CASE
        WHEN prior_period IS NULL THEN 'no_prior'
        WHEN abs(variance_value) < 1e-9 THEN 'neutral'
        WHEN variance_value * if(target_direction = 'lower_is_better', -1, 1) > 0 THEN 'favorable'
        ELSE 'unfavorable'
    END AS variance_state,
    CASE display_format
        WHEN 'percent' THEN printf('%+.0f pp', variance_value * 100)
        WHEN 'days' THEN printf('%+.1f days', variance_value)
        ELSE if(variance_value < 0, '-', '+') || format('{:,}', abs(variance_value)::BIGINT)
    END AS change_text
FROM compared
