WITH feeds AS (
    SELECT *, unnest([source_file_type, 'Total Portfolio Population']) AS feed_name FROM source_reconciliation
), totals AS (
    SELECT reporting_period, feed_name, sum(raw_input_count)::BIGINT AS raw_input_count,
        sum(processed_event_count)::BIGINT AS processed_event_count,
        sum(clean_completed_count)::BIGINT AS clean_completed_count,
        sum(exception_quarantine_count)::BIGINT AS exception_quarantine_count
    FROM feeds
    GROUP BY ALL
)
SELECT *, raw_input_count - processed_event_count AS processed_variance,
    raw_input_count - (clean_completed_count + exception_quarantine_count) AS tie_out_variance,
    if(tie_out_variance = 0, 'TIED OUT (100%)', 'VARIANCE DETECTED') AS audit_status
FROM totals
