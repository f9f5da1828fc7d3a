WITH records AS (
    SELECT 'kpi' AS dataset, reporting_period,
        row_number() OVER (PARTITION BY reporting_period ORDER BY cut_type <> 'overall', cut_type, cut_name, kpi_code)
            AS record_num,
        [reporting_period, cut_type, cut_name, kpi_code, kpi_name]
            || list_transform(
                [actual_value, NULL, prior_period_value, variance_value, variance_pct, numerator_value,
                    denominator_value], lambda amount: printf('%.12g', amount))
            || [format('Computed for {} cut `{}`.', reporting_period,
                if(cut_type = 'overall', 'overall', cut_type || '::' || cut_name))] AS fields
    FROM versioned_variance
    WHERE run_id IS NULL
    UNION ALL
    SELECT 'forecast', reporting_period,
        row_number() OVER (PARTITION BY reporting_period ORDER BY cut_type <> 'overall', cut_type, cut_name, kpi_code),
        [reporting_period, forecast_period::VARCHAR, cut_type, cut_name, kpi_code, kpi_name, model_name]
            || list_transform([forecast_value, lower_bound, upper_bound], lambda amount: printf('%.12g', amount))
    FROM rolling_forecast JOIN kpi_definitions USING (kpi_code)
    UNION ALL
    SELECT 'validation', reporting_period,
        row_number() OVER (
            PARTITION BY reporting_period ORDER BY severity, issue_type, row_identifier NULLS LAST, issue_message),
        [reporting_period, row_identifier, issue_type, severity, issue_message, status]
    FROM validation_issue_log
)
SELECT dataset, reporting_period, record_num, array_to_string(list_transform(fields, lambda field:
    if(regexp_matches(field, '[,"\r\n]'), '"' || replace(field, '"', '""') || '"', coalesce(field, ''))), ',')
    AS record_text
FROM records
