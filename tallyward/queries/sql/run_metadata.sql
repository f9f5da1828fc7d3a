SELECT run_id, reporting_period, unnest(range(1, 7))::INT AS item_num,
    unnest(['Run', 'Reporting period', 'Refresh status', 'Refresh completed', 'Source files',
        'Logged validation exceptions']) AS item,
    unnest([format('Run {:,}', run_id), strftime((reporting_period || '-01')::DATE, '%b %Y'), 'Successful',
        coalesce(strftime(run_finished_at, '%b %d, %Y · %H:%M'), 'Not recorded'),
        format('{:,} file(s)', source_file_count), format('{:,} exception(s)', validation_issue_count)]) AS details
FROM run_ledger JOIN current_runs USING (run_id, reporting_period)
