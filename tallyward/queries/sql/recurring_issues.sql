WITH monthly AS (
    SELECT provider_npi, market_name, issue_type, (reporting_period || '-01')::DATE AS month_start, count(*) AS found
    FROM versioned_issues
    WHERE run_id IS NULL AND provider_npi <> '' AND market_name <> ''
    GROUP BY ALL
), starts AS (
    SELECT *, if(lag(month_start) OVER months = month_start - INTERVAL 1 MONTH, NULL, month_start) AS started
    FROM monthly
    WINDOW months AS (PARTITION BY provider_npi, market_name, issue_type ORDER BY month_start)
), streaks AS (
    SELECT *, max(started) OVER (PARTITION BY provider_npi, market_name, issue_type ORDER BY month_start) AS since,
        date_diff('month', since, month_start) + 1 AS streak
    FROM starts
)
SELECT provider_npi, market_name, issue_type, max(streak)::INT AS longest_streak,
    strftime(last(since ORDER BY streak, since), '%Y-%m') AS streak_start,
    count(*) AS period_count, sum(found)::BIGINT AS issue_count
FROM streaks
GROUP BY ALL
HAVING max(streak) >= 3
