WITH bad AS (
    SELECT provider_npi AS bad_npi, count(*) AS row_count, list(DISTINCT nullif(provider_name, '')) AS names
    FROM staged_records SEMI JOIN flagged_npis USING (provider_npi)
    GROUP BY ALL
), pairs AS (
    SELECT *, string_split(bad_npi, '') AS sent, string_split(provider_npi, '') AS known,
        list_filter(range(1, greatest(len(sent), len(known)) + 1),
            lambda place: sent[place] IS DISTINCT FROM known[place])[1] AS slip
    FROM bad JOIN ref_providers
        ON left(bad_npi, 2) = left(provider_npi, 2) OR right(bad_npi, 2) = right(provider_npi, 2) OR length(bad_npi) < 6
    WHERE bad_npi <> provider_npi
)
SELECT bad_npi, provider_npi AS candidate_npi,
    CASE
        WHEN len(sent) = len(known) AND sent[slip + 1:] = known[slip + 1:] THEN 'substitute'
        WHEN sent[slip:] = known[slip + 1:] THEN 'insert'
        WHEN sent[slip + 1:] = known[slip:] THEN 'delete'
        WHEN sent[slip] = known[slip + 1] AND sent[slip + 1] = known[slip] AND sent[slip + 2:] = known[slip + 2:]
            THEN 'swap'
    END AS edit_type,
    row_count,
    coalesce(list_contains(names, regexp_replace(provider_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), false)
        AS name_matches
FROM pairs
WHERE edit_type IS NOT NULL
