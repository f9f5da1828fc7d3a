SELECT reporting_period, market_name, coalesce(team_name, team_code) AS team_name, age_basis,
    count(*) AS total_active_cases, count(*) FILTER (age <= 30) AS aging_under_30_days,
    count(*) FILTER (age > 30 AND age <= 60) AS aging_31_to_60_days,
    count(*) FILTER (age > 60 AND age <= 90) AS aging_61_to_90_days, count(*) FILTER (age > 90) AS aging_over_90_days,
    count(*) FILTER (backlog_over_sla_flag) AS total_sla_breaches,
    round(10000 * count(*) FILTER (NOT backlog_over_sla_flag) / count(*)) / 100 AS sla_compliance_pct
FROM open_item_ages LEFT JOIN ref_teams USING (team_code)
WHERE team_code <> ''
GROUP BY ALL
