WITH cuts AS (
    SELECT 'overall' AS cut_type, 'All' AS cut_name, * FROM versioned_events
    UNION ALL SELECT 'market', market_name, * FROM versioned_events WHERE market_name <> ''
    UNION ALL SELECT 'team', team_code, * FROM versioned_events WHERE team_code <> ''
), measured AS (
    SELECT run_id, reporting_period, month_start, cut_type, cut_name, [
        count(*), count(*) FILTER (completion_flag), count(*) FILTER (completion_flag),
        coalesce(sum(turnaround_days) FILTER (completion_flag) / count(turnaround_days) FILTER (completion_flag), 0),
        count(*) FILTER (backlog_flag), count(*) FILTER (backlog_over_sla_flag), count(*) FILTER (qa_issue_flag),
        count(*) FILTER (required_field_complete_flag), count(DISTINCT provider_npi)
    ]::DOUBLE[] AS measures
    FROM cuts
    GROUP BY ALL
)
SELECT * EXCLUDE (measures),
    measures[kpi_order] AS numerator_value,
    if(display_format = 'percent', measures[1], NULL) AS denominator_value,
    numerator_value / coalesce(denominator_value, 1) AS actual_value
FROM kpi_definitions, measured
