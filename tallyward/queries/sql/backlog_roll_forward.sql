WITH items AS (
    SELECT * FROM versioned_events WHERE run_id IS NULL AND market_name <> ''
), matched AS (
    SELECT strftime(coalesce(later.month_start, earlier.month_start + INTERVAL 1 MONTH), '%Y-%m') AS reporting_period,
        coalesce(later.market_name, earlier.market_name) AS market_name,
        earlier.backlog_flag AS was_open, later.backlog_flag AS is_open
    FROM items later
    FULL JOIN items earlier ON earlier.month_start + INTERVAL 1 MONTH = later.month_start
        AND earlier.market_name = later.market_name AND earlier.provider_npi IS NOT DISTINCT FROM later.provider_npi
)
SELECT reporting_period, market_name, count(*) FILTER (was_open) AS opening_backlog,
    count(*) FILTER (is_open AND was_open IS NULL) AS new_open, count(*) FILTER (is_open AND NOT was_open) AS reopened,
    count(*) FILTER (was_open AND NOT is_open) AS completed, count(*) FILTER (was_open AND is_open IS NULL) AS dropped,
    count(*) FILTER (is_open) AS closing_backlog
FROM matched
WHERE reporting_period IN (SELECT reporting_period FROM event_fact)
GROUP BY ALL
