WITH summaries AS (
    SELECT run_id, list(actual_value ORDER BY kpi_order) AS amounts
    FROM versioned_snapshots
    WHERE cut_type = 'overall' AND run_id IS NOT NULL
    GROUP BY run_id
)
SELECT r.run_id, r.reporting_period, exported.amounts IS NOT NULL AS export_available,
    own.amounts IS NOT NULL AS headlines_present,
    if(export_available,
        len(list_filter(range(1, 10), lambda kpi: own.amounts[kpi] IS DISTINCT FROM exported.amounts[kpi])),
        NULL) AS differing_kpis,
    coalesce(own.amounts = exported.amounts, false) AS parity
FROM refresh_runs r
JOIN current_runs c USING (reporting_period)
LEFT JOIN summaries own ON own.run_id = r.run_id
LEFT JOIN summaries exported ON exported.run_id = c.run_id
WHERE r.run_status = 'success'
