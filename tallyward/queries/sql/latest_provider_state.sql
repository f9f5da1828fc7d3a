SELECT provider_npi, reporting_period, market_name, provider_name, specialty_name, event_status,
    event_date AS effective_date, 'provider_ops_v1' AS source_system
FROM versioned_events
WHERE run_id IS NULL AND provider_npi IS NOT NULL AND event_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY provider_npi ORDER BY event_date DESC, reporting_period DESC, roster_file DESC, roster_row DESC) = 1
