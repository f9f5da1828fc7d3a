WITH cuts AS (
    SELECT run_id, reporting_period, cut_type, cut_name,
        list('**' || kpi_name || '** moved ' || change_text || ' versus the prior period.' ORDER BY kpi_order)
            FILTER (variance_state = 'unfavorable') AS changes
    FROM versioned_variance
    GROUP BY ALL
)
SELECT reporting_period, cut_type, cut_name,
    coalesce(changes[1], 'Headline persisted KPIs showed no unfavorable period-over-period movement for this cut.')
        AS change_1,
    changes[2] AS change_2, next_action AS action_1,
    if(validation_issue_count = 0, 'Use the trend and segment views to confirm where the period changed.',
        format('Use QA & tie-outs to review {:,} logged validation exception(s) and their source context.',
            validation_issue_count)) AS action_2
FROM cuts JOIN run_ledger USING (run_id, reporting_period) JOIN run_trust USING (run_id, reporting_period)
WHERE is_current
