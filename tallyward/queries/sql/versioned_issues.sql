WITH checked AS (
    SELECT s.*, m.market_name IS NOT NULL AS market_known, t.team_code IS NOT NULL AS team_known, m.allowed_teams,
        count(*) OVER (
            PARTITION BY run_id, reporting_period, source_file_type, s.provider_npi, s.market_name, workflow_status
        ) AS group_size,
        regexp_full_match(s.provider_npi, '[0-9]{10}') AS well_formed,
        list_sum(list_transform(string_split('80840' || s.provider_npi, ''), lambda digit, place:
            try_cast(if(place % 2 = 0, translate(digit, '0123456789', '0246813579'), digit) AS INT))) AS luhn_sum,
        list_filter(
            list_transform(
                [['provider_name', s.provider_name, p.provider_name], ['market_name', s.market_name, p.market_name],
                    ['team_code', s.team_code, p.team_code], ['specialty_name', s.specialty_name, p.specialty_name]],
                lambda pair: [pair[1], pair[2], regexp_replace(pair[3], '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')]),
            lambda pair: pair[2] <> '' AND pair[3] <> '' AND pair[2] <> pair[3]) AS mismatches
    FROM versioned_rows s
    LEFT JOIN ref_markets m ON m.market_name = s.market_name
    LEFT JOIN ref_teams t ON t.team_code = s.team_code
    LEFT JOIN ref_providers p ON p.provider_npi = nullif(s.provider_npi, '')
), last_rows AS (
    SELECT *, [run_id::VARCHAR, reporting_period, coalesce(provider_npi, ''), coalesce(market_name, '')] AS item,
        provider_npi IS NOT NULL AND market_name IS NOT NULL AS findable,
        bool_or(source_file_type = 'onboarding_tracker') OVER (PARTITION BY run_id, reporting_period) AS checkable
    FROM versioned_rows
    QUALIFY row_number() OVER (
        PARTITION BY run_id, reporting_period, source_file_type, provider_npi, market_name
        ORDER BY source_file_name DESC, source_row_num DESC) = 1
), findings AS (
    SELECT run_id, reporting_period, source_file_type, source_file_name, source_row_num, provider_npi, market_name,
        group_size, unnest([
            if(coalesce(provider_npi, '') = '',
                ['missing_required_field', 'error', 'Required field `provider_npi` is missing.'], NULL),
            if(coalesce(market_name, '') = '',
                ['missing_required_field', 'error', 'Required field `market_name` is missing.'], NULL),
            if(coalesce(workflow_status, '') = '',
                ['missing_required_field', 'error', 'Required field `workflow_status` is missing.'], NULL),
            if(provider_npi <> '' AND NOT well_formed,
                ['invalid_npi_format', 'error', 'NPI `' || provider_npi || '` must contain exactly 10 digits.'], NULL),
            if(well_formed AND luhn_sum % 10 <> 0,
                ['invalid_npi_checksum', 'warning', 'NPI `' || provider_npi || '` failed checksum validation.'], NULL),
            if(workflow_status <> '' AND NOT is_open AND NOT is_complete, ['invalid_status_value', 'warning',
                'Status `' || workflow_status || '` is not in the configured status set.'], NULL),
            if(completed_date < received_date,
                ['invalid_date_sequence', 'error', 'Completed date cannot be earlier than received date.'], NULL),
            if(source_file_type = 'onboarding_tracker' AND is_open AND coalesce(owner_name, '') = '',
                ['missing_owner_assignment', 'warning', 'Open onboarding work item is missing an assigned owner.'],
                NULL),
            if(group_size > 1, ['duplicate_provider_market', 'warning',
                'Duplicate provider-market-workflow combination detected within the same source type.'], NULL),
            if(market_name <> '' AND NOT market_known, ['invalid_market_reference', 'error',
                'Market `' || market_name || '` is not present in the repo-owned reference data.'], NULL),
            if(team_code <> '' AND NOT team_known, ['invalid_team_reference', 'error',
                'Team `' || team_code || '` is not present in the repo-owned reference data.'], NULL),
            if(team_code <> '' AND len(allowed_teams) > 0 AND NOT list_contains(allowed_teams, team_code),
                ['invalid_market_team_mapping', 'warning',
                    'Team `' || team_code || '` is not an allowed team for market `' || market_name || '`.'], NULL),
            if(len(mismatches) > 0, ['provider_reference_conflict', 'warning',
                'Known provider reference mismatch detected: ' || array_to_string(list_transform(
                    mismatches, lambda pair: pair[1] || ': `' || pair[2] || '` != `' || pair[3] || '`'), '; ')], NULL)
        ]) AS finding
    FROM checked
    UNION ALL BY NAME
    SELECT a.run_id, a.reporting_period, a.source_file_type, a.source_file_name, a.source_row_num, a.provider_npi,
        a.market_name, unnest([
            if(a.workflow_status = 'published' AND o.completed_date IS NULL AND o.is_complete IS NOT true,
                ['audit_onboarding_mismatch', 'warning',
                    'Directory audit shows `published` before onboarding is completed.'], NULL),
            if(lower(a.audit_result) = 'pass' AND o.completed_date IS NULL AND NOT o.is_complete,
                ['audit_onboarding_mismatch', 'warning',
                    'Passing audit result found while onboarding is still incomplete.'], NULL),
            if(a.workflow_status = 'published' AND r.is_open, ['unexpected_status_transition', 'warning',
                'Audit status `published` conflicts with upstream open roster status `' || r.workflow_status || '`.'],
                NULL)
        ]) AS finding
    FROM (FROM last_rows WHERE source_file_type = 'directory_audit' AND checkable) a
    LEFT JOIN (FROM last_rows WHERE source_file_type = 'onboarding_tracker' AND findable) o
        ON o.item IS NOT DISTINCT FROM a.item
    LEFT JOIN (FROM last_rows WHERE source_file_type = 'provider_roster' AND findable) r
        ON r.item IS NOT DISTINCT FROM a.item
    UNION ALL BY NAME
    SELECT run_id, reporting_period, provider_npi, market_name, backlog_age_days, ['stale_backlog_record', 'warning',
        'Provider `' || coalesce(provider_npi, 'None') || '` backlog age is ' || backlog_age_days
            || ' days, which exceeds the SLA threshold of 30.'] AS finding
    FROM versioned_events
    WHERE backlog_age_days > 30
)
SELECT * EXCLUDE (finding), finding[1] AS issue_type, finding[2] AS severity, finding[3] AS issue_message
FROM findings
WHERE finding IS NOT NULL
