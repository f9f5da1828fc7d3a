WITH dates AS (
    SELECT event_date AS calendar_date FROM event_fact WHERE event_date IS NOT NULL
    UNION SELECT last_day(month_start) FROM versioned_events
    UNION SELECT last_day(month_start + INTERVAL 1 MONTH) FROM versioned_events
)
SELECT strftime(calendar_date, '%Y%m%d')::INT AS date_key, calendar_date, year(calendar_date)::INT AS year_num,
    quarter(calendar_date)::INT AS quarter_num, month(calendar_date)::INT AS month_num,
    monthname(calendar_date) AS month_name, week(calendar_date)::INT AS week_num,
    day(calendar_date + 1) = 1 AS is_month_end
FROM dates
