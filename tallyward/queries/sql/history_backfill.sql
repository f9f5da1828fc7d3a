SELECT * EXCLUDE (run_id)
FROM versioned_counts
JOIN (SELECT reporting_period, count(prior_period) AS snapshots_with_prior FROM kpi_variance GROUP BY ALL)
    USING (reporting_period)
WHERE run_id IS NULL
