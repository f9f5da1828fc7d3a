SELECT reporting_period, cut_type, cut_name, kpi_code, actual_value, variance_state,
    row_number() OVER (peers ORDER BY actual_value DESC, cut_name)::INT AS peer_rank,
    row_number() OVER (peers ORDER BY variance_state <> 'unfavorable', actual_value DESC, cut_name) = 1 AS is_driver,
    if(display_format = 'integer', actual_value / nullif(sum(actual_value) OVER peers, 0), NULL) AS share_of_total
FROM kpi_variance JOIN kpi_definitions USING (kpi_code)
WHERE cut_type IN ('market', 'team')
WINDOW peers AS (PARTITION BY reporting_period, cut_type, kpi_code)
