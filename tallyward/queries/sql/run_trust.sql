WITH blocked AS (
    SELECT *, concat_ws('; ',
        if(run_status <> 'success', 'the refresh did not complete successfully', NULL),
        if(source_file_count = 0, 'source receipt evidence is missing', NULL),
        if(kpi_snapshot_count = 0, 'persisted kpi snapshots are missing', NULL),
        if(bool_or(is_current AND kpi_snapshot_count > 0) OVER (PARTITION BY reporting_period),
            NULL, 'the expected workbook is unavailable')) AS blockers
    FROM run_ledger
), judged AS (
    SELECT *, CASE
        WHEN blockers <> '' THEN ['Not ready', 'not-ready', upper(blockers[1]) || blockers[2:] || '.',
            'Restore the missing run evidence before using this reporting period.']
        WHEN validation_issue_count > 0 THEN ['Ready with reviewable exceptions', 'reviewable',
            format('Refresh completed with {:,} logged validation exception(s).', validation_issue_count),
            'Review the logged exceptions before the operating review.']
        ELSE ['Ready', 'ready', 'Required sources, persisted KPI snapshots, and the workbook are available.',
            'Use this reporting period for the monthly operating review.']
    END AS verdict
    FROM blocked
)
SELECT run_id, reporting_period, verdict[1] AS trust_label, verdict[2] AS tone, verdict[3] AS detail,
    verdict[4] AS next_action
FROM judged
