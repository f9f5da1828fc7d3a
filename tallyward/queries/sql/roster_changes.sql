WITH steps AS (
    SELECT reporting_period, lag(reporting_period) OVER (ORDER BY reporting_period) AS previous_period
    FROM (SELECT DISTINCT reporting_period FROM source_merge)
    QUALIFY previous_period IS NOT NULL
), listings AS (
    SELECT reporting_period AS listed_in, provider_npi, market_name,
        [provider_name, specialty_name, team_code, owner_name, event_status] AS fields
    FROM source_merge
    WHERE provider_npi <> '' AND market_name <> ''
)
SELECT reporting_period, provider_npi, market_name, previous_period,
    CASE WHEN earlier.fields IS NULL THEN 'added' WHEN later.fields IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    if(change_type = 'changed', array_to_string(list_filter(
        ['provider_name', 'specialty_name', 'team_code', 'owner_name', 'event_status'],
        lambda field, place: earlier.fields[place] IS DISTINCT FROM later.fields[place]), ','), NULL) AS changed_fields
FROM (FROM steps JOIN listings ON listed_in = reporting_period) later
FULL JOIN (FROM steps JOIN listings ON listed_in = previous_period) earlier
    USING (reporting_period, previous_period, provider_npi, market_name)
WHERE earlier.fields IS DISTINCT FROM later.fields
