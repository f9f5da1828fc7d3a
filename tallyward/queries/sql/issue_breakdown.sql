WITH filtered AS (
    SELECT 'All' AS source_filter, * FROM validation_issue_log
    UNION ALL SELECT source_file_type, * FROM validation_issue_log WHERE source_file_type IS NOT NULL
)
SELECT reporting_period, source_filter, severity, issue_type,
    if(severity = 'error', 'Error', 'Warning') AS severity_label,
    array_to_string(list_transform(string_split(issue_type, '_'),
        lambda word: if(word = 'npi', 'NPI', upper(word[1]) || word[2:])), ' ') AS control_area,
    count(*) AS issue_count,
    (sum(count(*)) OVER (PARTITION BY reporting_period, source_filter, severity))::BIGINT AS severity_total
FROM filtered
GROUP BY reporting_period, source_filter, severity, issue_type
