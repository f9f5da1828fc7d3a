WITH stages AS (
    SELECT run_id, reporting_period, unnest(range(1, 7))::INT AS stage_num, unnest([
        ['Source receipt', format('{:,} file(s)', source_file_count), 'Passed',
            format('{:,} source row(s) received', staged_row_count)],
        ['Staging', format('{:,} rows', staged_row_count), 'Passed', 'Persisted refresh staging count'],
        ['Canonical events', format('{:,} events', event_row_count), if(event_row_count = 0, 'Incomplete', 'Passed'),
            'Selected market and team context'],
        ['KPI snapshot', format('{:,} rows', kpi_snapshot_count), if(kpi_snapshot_count = 0, 'Incomplete', 'Passed'),
            format('{} overall KPI row(s) available', least(kpi_snapshot_count, 9))],
        ['Validation', format('{:,} logged', validation_issue_count),
            if(validation_issue_count = 0, 'Passed', 'Passed with exceptions'),
            if(validation_issue_count = 0, 'No logged exceptions', 'Reviewable exceptions remain visible')],
        ['Workbook', if(export_available, 'Exported', 'Unavailable'),
            if(parity, 'Passed', if(export_available, 'Available', 'Incomplete')),
            if(parity, 'Summary values match persisted overall KPIs', 'Export availability check')]
    ]) AS line
    FROM run_ledger JOIN export_parity USING (run_id, reporting_period)
)
SELECT * EXCLUDE (line), line[1] AS stage, line[2] AS stage_value, line[3] AS status, line[4] AS detail
FROM stages
