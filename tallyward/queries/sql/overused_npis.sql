SELECT source_file_type, provider_npi, count(*) AS estimated_rows,
    (sum(count(*)) OVER (PARTITION BY source_file_type))::BIGINT AS feed_rows
FROM staged_records
WHERE provider_npi <> ''
GROUP BY source_file_type, provider_npi
QUALIFY estimated_rows * 1000 >= feed_rows
