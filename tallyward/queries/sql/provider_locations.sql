WITH listed AS (
    SELECT *, regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits,
        if(length(digits) = 11 AND digits[1] = '1', digits[2:], digits) AS national,
        if(length(national) = 10 AND national <> repeat(national[1], 10), national, NULL) AS phone,
        nullif(upper(regexp_replace(address_line, '[\t-\r\x85\pZ]+', ' ', 'g')), '') AS address
    FROM staged_records
    WHERE source_file_type = 'provider_roster' AND regexp_full_match(provider_npi, '[0-9]{10}')
)
SELECT provider_npi, address, phone, min(reporting_period) AS first_period, max(reporting_period) AS last_period,
    count(*) AS row_count, count(DISTINCT address) OVER (PARTITION BY provider_npi) AS address_count
FROM listed
WHERE address IS NOT NULL OR phone IS NOT NULL
GROUP BY provider_npi, address, phone
