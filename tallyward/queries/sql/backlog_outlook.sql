WITH RECURSIVE states AS (
    SELECT provider_npi, market_name, month_start,
        month_start = (SELECT max(month_start) FROM versioned_events) AS newest,
        CASE
            WHEN completion_flag THEN 'done'
            WHEN event_status IN ('pending', 'received', 'in_review', 'onboarding') THEN event_status
            ELSE 'other'
        END AS state
    FROM versioned_events
    WHERE run_id IS NULL AND provider_npi <> '' AND market_name <> ''
), chances AS (
    SELECT s.market_name, s.state, coalesce(n.state, 'dropped') AS next_state,
        count(*) / sum(count(*)) OVER (PARTITION BY s.market_name, s.state) AS chance
    FROM states s
    LEFT JOIN states n ON n.provider_npi = s.provider_npi AND n.market_name = s.market_name
        AND n.month_start = s.month_start + INTERVAL 1 MONTH
    WHERE s.state <> 'done' AND NOT s.newest
    GROUP BY s.market_name, s.state, next_state
), projected AS (
    SELECT market_name, 0 AS months_ahead, state, count(*)::DOUBLE AS items
    FROM states
    WHERE newest AND state <> 'done'
    GROUP BY market_name, state
    UNION ALL
    SELECT market_name, months_ahead + 1, coalesce(next_state, state), sum(items * coalesce(chance, 1))
    FROM projected LEFT JOIN chances USING (market_name, state)
    WHERE months_ahead < 12
    GROUP BY ALL
)
SELECT market_name, months_ahead, round(sum(items))::BIGINT AS starting_backlog,
    sum(if(state IN ('done', 'dropped'), 0, items)) AS expected_open,
    sum(if(state = 'done', items, 0)) AS expected_done,
    sum(if(state = 'dropped', items, 0)) AS expected_dropped
FROM projected
WHERE months_ahead > 0
GROUP BY ALL
