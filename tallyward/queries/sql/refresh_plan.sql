WITH expected AS (
    SELECT *
    FROM (SELECT DISTINCT reporting_period FROM feed_files),
        (VALUES ('provider_roster', '.csv'), ('onboarding_tracker', '.xlsx'), ('directory_audit', '.csv'))
            feeds (source_file_type, extension)
)
SELECT e.reporting_period, source_file_type, count(file_id) AS file_count, min(source_file_name) AS first_file,
    max(source_file_name) AS last_file, count(file_id) = 0 AS is_missing,
    min(count(file_id)) OVER (PARTITION BY e.reporting_period) > 0 AS period_ready
FROM expected e
LEFT JOIN feed_files f ON f.reporting_period = e.reporting_period AND octet_length(content) > 0
    AND starts_with(source_file_name, source_file_type || '_') AND ends_with(source_file_name, extension)
GROUP BY e.reporting_period, source_file_type
