WITH sent AS (
    SELECT 'provider_roster' AS source_file_type, * FROM provider_roster
    UNION ALL BY NAME SELECT 'onboarding_tracker' AS source_file_type, * FROM onboarding_tracker
    UNION ALL BY NAME SELECT 'directory_audit' AS source_file_type, * FROM directory_audit
), cleaned AS (
    SELECT reporting_period, source_file_type, source_file_name, source_row_num, landed_at,
        list_transform(
            [provider_name, provider_npi, specialty_name, market_name, team_code, workflow_status, received_date,
                completed_date, effective_date, audit_date, audit_result, audit_issue_type, owner_name, phone_number,
                address_line],
            lambda cell: CASE
                WHEN NOT list_contains(
                    ['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA',
                        '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'], cell)
                THEN regexp_replace(cell, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
            END) AS cells
    FROM sent
), dated AS (
    SELECT *, list_transform(cells[7:10], lambda cell: CASE
        WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d?/\d\d?/\d{4}') AND cell NOT LIKE '%0000%'
        THEN try_strptime(cell, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y'])::DATE
    END) AS dates
    FROM cleaned
)
SELECT reporting_period, source_file_type, source_file_name, source_row_num, landed_at,
    cells[1] AS provider_name, cells[2] AS provider_npi, cells[3] AS specialty_name, cells[4] AS market_name,
    cells[5] AS team_code, cells[6] AS workflow_status, dates[1] AS received_date, dates[2] AS completed_date,
    dates[3] AS effective_date, dates[4] AS audit_date, cells[11] AS audit_result, cells[12] AS audit_issue_type,
    cells[13] AS owner_name, cells[14] AS phone_number, cells[15] AS address_line
FROM dated
