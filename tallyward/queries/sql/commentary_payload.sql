WITH overall AS (
    SELECT reporting_period,
        list(struct_pack(kpi_name, actual_value, prior_period_value, variance_value, variance_pct) ORDER BY kpi_name)
            AS overall_kpis
    FROM kpi_variance JOIN kpi_definitions USING (kpi_code)
    WHERE cut_type = 'overall'
    GROUP BY ALL
), forecasts AS (
    SELECT reporting_period, list(
        struct_pack(kpi_name, forecast_value, lower_bound, upper_bound,
            market_name := if(cut_type = 'market', cut_name, NULL), team_code := if(cut_type = 'team', cut_name, NULL))
        ORDER BY kpi_name, list_position(['overall', 'team', 'market'], cut_type), cut_name)[:10] AS highlights
    FROM rolling_forecast JOIN kpi_definitions USING (kpi_code)
    GROUP BY ALL
), issues AS (
    SELECT reporting_period, list(struct_pack(issue_type, issue_count) ORDER BY issue_count DESC, issue_type) AS counts
    FROM (SELECT reporting_period, issue_type, count(*) AS issue_count FROM validation_issue_log GROUP BY ALL)
    GROUP BY ALL
), markets AS (
    SELECT reporting_period, list(
        struct_pack(market_name := cut_name, qa_issue_rate := actual_value) ORDER BY actual_value DESC, cut_name
    )[:5] AS outliers
    FROM kpi_variance
    WHERE cut_type = 'market' AND kpi_code = 'qa_issue_rate'
    GROUP BY ALL
)
SELECT reporting_period, c.commentary AS deterministic_commentary, overall_kpis,
    coalesce(highlights, []) AS forecast_highlights, coalesce(counts, []) AS validation_counts,
    coalesce(outliers, []) AS top_market_outliers
FROM commentary c
JOIN overall USING (reporting_period)
LEFT JOIN forecasts USING (reporting_period)
LEFT JOIN issues USING (reporting_period)
LEFT JOIN markets USING (reporting_period)
