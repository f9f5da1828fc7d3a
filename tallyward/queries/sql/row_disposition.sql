WITH located AS (
    SELECT s.reporting_period, source_file_type, source_file_name, source_row_num, roster_file,
        list_position(['provider_roster', 'onboarding_tracker', 'directory_audit'], source_file_type) AS feed,
        [roster_file, onboarding_file, audit_file][feed] AS winner_file,
        [roster_row, onboarding_row, audit_row][feed] AS winner_row
    FROM staged_records s
    LEFT JOIN source_merge m ON m.reporting_period = s.reporting_period
        AND m.provider_npi IS NOT DISTINCT FROM s.provider_npi AND m.market_name IS NOT DISTINCT FROM s.market_name
)
SELECT reporting_period, source_file_type, source_file_name, source_row_num,
    CASE
        WHEN roster_file IS NULL THEN 'no_roster_row'
        WHEN (winner_file, winner_row) = (source_file_name, source_row_num) THEN 'used'
        ELSE 'superseded'
    END AS disposition,
    winner_file, winner_row
FROM located
