WITH calendar AS (
    SELECT unnest(range(date_trunc('year', min(month_start)), last_day(max(month_start)) + 1, INTERVAL 1 DAY))::DATE
        AS calendar_date
    FROM versioned_events
)
SELECT calendar_date, count(event_date) AS event_count,
    (sum(count(event_date)) OVER (PARTITION BY year(calendar_date) ORDER BY calendar_date))::BIGINT AS events_ytd
FROM calendar LEFT JOIN event_fact ON event_date = calendar_date
GROUP BY calendar_date
