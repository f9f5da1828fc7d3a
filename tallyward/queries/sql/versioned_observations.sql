-- For each version of a period that has events: every value that it can see, numbered from the newest.
WITH versions AS (
    SELECT DISTINCT run_id, reporting_period, month_start FROM versioned_snapshots
), sources AS (
    SELECT v.*, r.reporting_period AS source_period, max(r.run_id) AS source_run_id
    FROM versions v JOIN refresh_runs r
        ON r.run_status = 'success' AND r.run_id <= v.run_id AND r.reporting_period <= v.reporting_period
    GROUP BY ALL
    UNION ALL
    SELECT v.*, earlier.reporting_period, NULL
    FROM versions v JOIN versions earlier ON earlier.reporting_period <= v.reporting_period
    WHERE v.run_id IS NULL AND earlier.run_id IS NULL
)
SELECT sources.*, cut_type, cut_name, kpi_code, display_format, actual_value,
    row_number() OVER (
        PARTITION BY sources.run_id, sources.reporting_period, cut_type, cut_name, kpi_code ORDER BY source_period DESC
    ) AS recency
FROM sources JOIN versioned_snapshots s
    ON s.reporting_period = source_period AND s.run_id IS NOT DISTINCT FROM source_run_id
