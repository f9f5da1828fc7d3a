WITH audits AS (
    SELECT provider_npi, market_name, audit_date,
        coalesce(lower(audit_result) IN ('fail', 'failed', 'issue', 'error'), false)
            OR audit_issue_type IS NOT NULL AS fails
    FROM staged_records
    WHERE source_file_type = 'directory_audit' AND provider_npi <> '' AND market_name <> '' AND audit_date IS NOT NULL
        AND (fails OR lower(audit_result) = 'pass')
), passes AS (
    SELECT provider_npi, market_name, audit_date AS closed_date FROM audits GROUP BY ALL HAVING NOT bool_or(fails)
), findings AS (
    SELECT f.provider_npi, f.market_name, min(audit_date) AS opened_date, max(audit_date) AS last_failed_date,
        closed_date, count(*) AS failed_rows
    FROM (FROM audits WHERE fails) f
    ASOF LEFT JOIN passes p
        ON p.provider_npi = f.provider_npi AND p.market_name = f.market_name AND p.closed_date > f.audit_date
    GROUP BY ALL
), horizon AS (
    SELECT last_day((max(reporting_period) || '-01')::DATE) FROM directory_audit
), aged AS (
    SELECT *, (coalesce(closed_date, (FROM horizon)) - opened_date)::INT AS days_open FROM findings
)
SELECT *, days_open > 30 AS over_sla FROM aged
