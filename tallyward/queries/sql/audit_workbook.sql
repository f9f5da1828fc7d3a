WITH kpis AS (
    SELECT *, if(cut_type = 'overall', NULL, cut_name) AS segment,
        format('Computed for {} cut `{}`.', reporting_period,
            if(cut_type = 'overall', 'overall', cut_type || '::' || cut_name)) AS notes
    FROM versioned_variance
    WHERE run_id IS NULL
), cells AS (
    SELECT reporting_period, 'summary' AS section, [kpi_name, notes] AS texts,
        [actual_value, numerator_value, denominator_value] AS numbers
    FROM kpis WHERE cut_type = 'overall'
    UNION ALL
    SELECT reporting_period, 'kpi_detail', [reporting_period, cut_type, cut_name, kpi_code, kpi_name, notes],
        [actual_value, prior_period_value, variance_value, variance_pct, numerator_value, denominator_value]
    FROM kpis
    UNION ALL
    SELECT reporting_period, 'variance', [segment, kpi_name],
        [actual_value, prior_period_value, variance_value, variance_pct]
    FROM kpis
    UNION ALL
    SELECT reporting_period, 'forecast', [kpi_name, if(cut_type = 'overall', NULL, cut_name), model_name],
        [forecast_value, lower_bound, upper_bound]
    FROM rolling_forecast JOIN kpi_definitions USING (kpi_code)
    UNION ALL
    SELECT reporting_period, 'audit_tie_out', [source_file_name, source_file_type], [count(*)::DOUBLE]
    FROM staged_records GROUP BY reporting_period, source_file_name, source_file_type
    UNION ALL
    SELECT reporting_period, 'validation_exceptions',
        [reporting_period, source_file_type, source_file_name, row_identifier, issue_type, severity, issue_message,
            status], []
    FROM validation_issue_log
), sections (section, header) AS (
    VALUES ('summary', ['kpi_name', 'actual_value', 'numerator_value', 'denominator_value', 'notes']),
        ('kpi_detail', ['reporting_period', 'cut_type', 'cut_name', 'kpi_code', 'kpi_name', 'actual_value',
            'target_value', 'prior_period_value', 'variance_value', 'variance_pct', 'numerator_value',
            'denominator_value', 'notes']),
        ('variance', ['market_name', 'team_code', 'kpi_name', 'actual_value', 'target_value', 'prior_period_value',
            'variance_value', 'variance_pct']),
        ('forecast', ['kpi_name', 'market_name', 'team_code', 'forecast_value', 'lower_bound', 'upper_bound',
            'model_name']),
        ('audit_tie_out', ['source_file_name', 'source_file_type', 'row_count']),
        ('validation_exceptions', ['reporting_period', 'source_file_type', 'source_file_name', 'row_identifier',
            'issue_type', 'severity', 'issue_message', 'status'])
)
SELECT reporting_period, section, header, count(texts) AS row_count,
    coalesce(sum(list_sum(list_transform(numbers, lambda number: abs(number)))), 0) AS number_total,
    coalesce(sum(list_sum(list_transform(texts, lambda text: length(text)))), 0)::BIGINT AS text_length
FROM (SELECT DISTINCT reporting_period FROM kpis) CROSS JOIN sections LEFT JOIN cells USING (reporting_period, section)
GROUP BY ALL
