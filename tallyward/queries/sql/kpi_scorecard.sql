WITH worded AS (
    SELECT *, list_transform([actual_value, prior_period_value], lambda amount: CASE display_format
        WHEN 'percent' THEN printf('%.0f%%', amount * 100)
        WHEN 'days' THEN printf('%.1f days', amount)
        ELSE format('{:,}', amount::BIGINT)
    END) AS texts
    FROM versioned_variance
    WHERE run_id IS NULL
)
SELECT reporting_period, cut_type, cut_name, kpi_code, kpi_name, texts[1] AS current_text,
    coalesce(texts[2], 'No prior period') AS prior_text, coalesce(change_text, 'No prior period') AS change_text,
    CASE variance_state
        WHEN 'favorable' THEN 'Favorable · ' || change_text
        WHEN 'unfavorable' THEN 'Needs attention · ' || change_text
        WHEN 'neutral' THEN 'No material change · ' || change_text
        ELSE 'No prior period'
    END AS interpretation
FROM worded
