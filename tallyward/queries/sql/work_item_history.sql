WITH marked AS (
    SELECT *, (lag(month_start) OVER months, lag(event_status) OVER months, lag(team_code) OVER months)
        IS DISTINCT FROM ((month_start - INTERVAL 1 MONTH)::DATE, event_status, team_code) AS starts_spell
    FROM versioned_events
    WHERE run_id IS NULL AND provider_npi <> '' AND market_name <> ''
    WINDOW months AS (PARTITION BY provider_npi, market_name ORDER BY month_start)
), spells AS (
    SELECT *, max(reporting_period) FILTER (starts_spell)
        OVER (PARTITION BY provider_npi, market_name ORDER BY month_start) AS first_period
    FROM marked
)
SELECT provider_npi, market_name, first_period, max(reporting_period) AS last_period, event_status, team_code,
    count(*)::INT AS month_count, last_period = (SELECT max(reporting_period) FROM event_fact) AS is_current
FROM spells
GROUP BY provider_npi, market_name, first_period, event_status, team_code
